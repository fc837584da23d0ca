"""Continuously maintained per-loan repayment behaviour.

Installment records are read as a file stream.  Redelivered copies are
dropped with streaming de-duplication on ``repayment_id`` (the state keeps
the ids already seen, so a copy arriving in a later batch or after a restart
is still dropped), and the per-loan behaviour is a streaming aggregation whose
state holds only decomposable sums, counts and maxima - so a record that
arrives months after its payment simply updates its loan.  No watermark is
used: late installment records are expected and must count.

Each micro-batch writes the loans it updated to ``<sink>/updates/batch=<id>``
(overwriting that batch's folder), so a batch replayed after a failure
rewrites the same files.  The current feature table is the newest update of
every loan.  Progress and state live in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import REPAYMENT_HISTORY

KEYS = ["loan_id", "customer_id"]


def behaviour_stream(records: DataFrame) -> DataFrame:
    """Streaming aggregation of per-loan behaviour from a stream of installment records."""
    dpd = F.col("days_past_due")
    deduped = records.dropDuplicates(["repayment_id"])
    agg = deduped.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("total_installments_due"),
        F.count_if(F.col("is_late")).alias("late_payment_count"),
        F.count_if((F.col("amount_paid") == 0) & F.col("payment_date").isNull()).alias("missed_payment_count"),
        F.sum(dpd.cast("long")).alias("_dpd_sum"),
        F.count(dpd).alias("_dpd_n"),
        F.max(dpd).alias("max_dpd"),
        F.sum("amount_paid").alias("_paid"),
        F.max("payment_date").alias("last_payment_date"))
    return agg.select(
        *KEYS, "total_installments_due", "late_payment_count", "missed_payment_count",
        F.when(F.col("_dpd_n") > 0, F.round(F.col("_dpd_sum") / F.col("_dpd_n"), 2)).alias("avg_dpd"),
        "max_dpd", F.round(F.col("_paid").cast("double"), 2).alias("total_amount_paid"), "last_payment_date")


def _write_updates(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{sink.rstrip('/')}/updates/batch={batch_id}")
    return write


def run_repayment_behaviour_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                   files_per_batch: int = 1, available_now: bool = True):
    """Start (or resume) the stream; with ``available_now`` it stops when the source is consumed."""
    records = (spark.readStream.schema(REPAYMENT_HISTORY).option("maxFilesPerTrigger", files_per_batch)
               .parquet(source))
    writer = (behaviour_stream(records).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_write_updates(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_repayment_features(spark: SparkSession, sink: str) -> DataFrame:
    """The feature table: the newest written update of every loan."""
    updates = spark.read.parquet(f"{sink.rstrip('/')}/updates")
    cols = [c for c in updates.columns if c not in KEYS + ["_batch", "batch"]]
    latest = updates.groupBy(*KEYS).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_v"))
    return latest.select(*KEYS, *[F.col(f"_v.{c}").alias(c) for c in cols])
