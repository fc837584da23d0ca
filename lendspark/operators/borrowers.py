"""Current borrower versions and latest bureau pulls.

Both are "latest row per key" problems.  They are solved with a grouped
``max`` over a struct whose first fields are the ordering keys: the
aggregation is partial (re-sent versions collapse before the shuffle), needs
no sort of whole partitions, and the answer does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from ..sources.schemas import BORROWERS, BUREAU_REPORTS


def current_borrowers(borrowers: DataFrame) -> DataFrame:
    """One row per ``customer_id``: the version with the greatest ``updated_at``.

    A NULL ``updated_at`` counts as ``created_at``.  Exact copies count once.
    Among different rows that tie on the time, the greatest row (by value)
    wins, so reruns and re-merges of the output with the input are stable
    (an idempotent upsert).  Values are returned unaltered.
    """
    cols = [f.name for f in BORROWERS.fields]
    others = [c for c in cols if c != "customer_id"]
    effective = F.coalesce(F.col("updated_at"), F.col("created_at"))
    latest = (borrowers
              .groupBy("customer_id")
              .agg(F.max(F.struct(effective.alias("_effective_at"), *[F.col(c) for c in others])).alias("_v")))
    return latest.select("customer_id", *[F.col(f"_v.{c}").alias(c) for c in others])


def upsert_current_borrowers(spark: SparkSession, incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge received borrower records into the stored table of current borrowers and return it.

    Each merge writes a new numbered copy below ``table_dir``, so readers of the
    last one are not disturbed.  Merging the same records again changes nothing.
    """
    number = 0
    while path_exists(spark, f"{table_dir}/merge-{number + 1}/_SUCCESS"):
        number += 1
    if number:
        incoming = spark.read.parquet(f"{table_dir}/merge-{number}").unionByName(incoming)
    current_borrowers(incoming).write.mode("overwrite").parquet(f"{table_dir}/merge-{number + 1}")
    return spark.read.parquet(f"{table_dir}/merge-{number + 1}")


def latest_bureau_pull(bureau: DataFrame) -> DataFrame:
    """One bureau row per customer: greatest ``bureau_pull_date`` (NULL dates
    oldest), ties broken by the greatest ``credit_id``."""
    cols = [f.name for f in BUREAU_REPORTS.fields if f.name in bureau.columns]
    others = [c for c in cols if c != "customer_id"]
    order = F.struct(F.col("bureau_pull_date").isNotNull().alias("_has_date"),
                     F.col("bureau_pull_date").alias("_date"), F.col("credit_id").alias("_id"))
    latest = bureau.groupBy("customer_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_v"))
    return latest.select("customer_id", *[F.col(f"_v.{c}").alias(c) for c in others])
