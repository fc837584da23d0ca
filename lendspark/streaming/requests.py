"""Continuous validation and scoring of incoming scoring requests.

Requests are read as a file stream in arrival order.  Copies of a request
(same ``application_id``) are dropped by streaming de-duplication, whose
state remembers every id already seen, so a copy in a later batch or after a
restart is never emitted twice.  Validation is a per-row projection.  Each
micro-batch writes valid requests to ``<sink>/valid/batch=<id>`` and rejected
ones, with their errors, to ``<sink>/quarantine/batch=<id>`` (overwriting the
batch's folders, so a replayed batch does not duplicate rows).  Requests
that arrive days after they were received are validated like any other:
no watermark drops them.

Scoring applies a model loaded once when the stream starts; the scored rows
go to an append-only Parquet sink whose commit log (with the checkpoint)
gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.requests import validate_requests_rows
from ..session import path_exists
from ..sources.schemas import SCORE_REQUESTS

STREAM_COLUMNS = ["application_id", "is_valid", "errors", "age", "annual_income", "credit_score", "loan_amount",
                  "loan_term_months", "interest_rate"]


def request_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCORE_REQUESTS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source).dropDuplicates(["application_id"]))


def _route(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("is_valid")).write.mode("overwrite").parquet(f"{sink}/valid/batch={batch_id}")
            batch.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()
    return write


def run_request_validation_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                  files_per_batch: int = 1, available_now: bool = True):
    validated = validate_requests_rows(request_stream(spark, source, files_per_batch),
                                       keep=(F.col("channel"), F.col("received_at")))
    writer = (validated.select(*STREAM_COLUMNS).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(_route(sink.rstrip("/"))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def validated_stream_output(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the validation stream wrote, valid and quarantined."""
    sink = sink.rstrip("/")
    parts = []
    for sub in ("valid", "quarantine"):
        if path_exists(spark, f"{sink}/{sub}"):  # absent before the first batch
            parts.append(spark.read.parquet(f"{sink}/{sub}").select(*STREAM_COLUMNS))
    if not parts:
        return spark.createDataFrame([], "application_id bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_scoring_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, model: PipelineModel,
                       score_fn, files_per_batch: int = 1, available_now: bool = True):
    """Score requests as they arrive with a model loaded once; append to a Parquet sink."""
    scored = score_fn(request_stream(spark, source, files_per_batch), model)
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
