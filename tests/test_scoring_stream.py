"""Requests scored as they arrive, with a stop in between, against scoring them all at once."""

from pyspark.sql import functions as F

from lendspark.models import serving
from lendspark.models import training as tr
from lendspark.operators.requests import validate_requests_rows
from lendspark.plans import modelling, scoring
from lendspark.sources.tables import read_table
from lendspark.streaming import requests


def test_a_stopped_stream_scores_every_request_once(spark, book, tmp_path, quick_fits):
    train = modelling.split_model_frame(spark, book).where("split = 'train'").drop("split")
    model = tr.fit_version("logistic", {"C": "0.1", "penalty": "l2"}, train, 42)
    given = read_table(spark, book, "score_requests")

    def score(arriving, loaded):
        scored = serving.score_requests_frame(validate_requests_rows(arriving).where("is_valid"), loaded)
        return scored.withColumn("top_shap_features", F.to_json("top_shap_features"))

    for rest in (0, 1, 1):  # the last part arrives twice
        given.where(F.col("application_id") % 2 == rest).repartition(2).write.mode("append").parquet(str(tmp_path / "source"))
        requests.run_scoring_stream(spark, str(tmp_path / "source"), str(tmp_path / "scored"), str(tmp_path / "state"), model, score).awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "scored"))
    at_once = score_all(spark, book, model)
    assert streamed.count() == at_once.count() > 100
    columns = ["application_id", "probability", "emi", "risk_category"]
    assert streamed.select(columns).exceptAll(at_once.select(columns)).count() == 0


def score_all(spark, book, model):
    return serving.score_requests_frame(scoring._valid_requests(spark, book), model)
