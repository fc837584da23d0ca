"""Rows of the lending tables with only the values that a test is about."""

from pyspark.sql import functions as F

from lendspark.sources.schemas import SCHEMAS


def table(spark, name, base, changes):
    """A row with the values ``base`` for each set of changes to it."""
    rows = [{**base, **change} for change in changes]
    text = spark.createDataFrame([tuple(None if r.get(c) is None else str(r[c]) for c in SCHEMAS[name].names) for r in rows],
                                 ", ".join(f"{c} string" for c in SCHEMAS[name].names))
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])
