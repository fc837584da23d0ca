"""lendspark: consumer-lending risk analytics on Apache Spark.

The package turns raw borrower, bureau, loan, installment and scoring-request
tables into curated tables, risk features, model matrices, fitted
default-prediction models, exact scorecard metrics, cost-optimal decision
thresholds and explained scores, in batch or as a stream.

Sub-packages:

* ``sources``   - declared schemas, readers and writers for the raw and curated tables
* ``functions`` - column expressions shared by the operators (bands, canonical text, money maths, ranking)
* ``operators`` - DataFrame-to-DataFrame building blocks (validation, features, metrics, decisions, explanations)
* ``models``    - fitted preprocessing stages, training, scoring and tree explanations (``pyspark.ml``)
* ``plans``     - multi-step jobs built from the operators (feature views, monitoring table, model refresh)
* ``streaming`` - Structured Streaming jobs for installments and scoring requests
"""

__version__ = "0.1.0"
