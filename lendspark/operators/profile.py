"""Book summaries and data-quality profiles.

All of these are single-scan aggregates: each table is read once and every
count is an aggregate expression of the same ``agg`` (``count_if``), instead
of one job per column or per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.text import canonical
from ..sources.schemas import LOAN_TYPES
from .borrowers import latest_bureau_pull
from .joins import join_customers


def lending_data_summary(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame,
                         repayments: DataFrame) -> DataFrame:
    """One row: raw row counts, distinct customers, loans by label and the default rate."""
    b = borrowers.agg(F.count(F.lit(1)).alias("borrower_rows"),
                      F.count_distinct("customer_id").alias("distinct_customers"))
    c = bureau.agg(F.count(F.lit(1)).alias("bureau_rows"))
    r = repayments.agg(F.count(F.lit(1)).alias("repayment_rows"))
    lab = F.col("is_default")
    ln = loans.agg(F.count(F.lit(1)).alias("loan_rows"),
                   F.count_if(lab).alias("defaults"),
                   F.count_if(~lab).alias("non_defaults"),
                   F.count_if(lab.isNull()).alias("unlabelled"))
    one = b.crossJoin(c).crossJoin(ln).crossJoin(r)  # four single-row aggregates
    labelled = F.col("defaults") + F.col("non_defaults")
    return one.select(
        "borrower_rows", "bureau_rows", "loan_rows", "repayment_rows", "distinct_customers",
        "defaults", "non_defaults", "unlabelled",
        F.when(labelled > 0, F.round(F.col("defaults") / labelled, 4)).alias("default_rate"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and share of every column of ``df``, in one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                           for c in df.columns])))
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.when(F.col("_rows") > 0, F.round(F.col("null_count") / F.col("_rows"), 4)).alias("null_share"))


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null profile of several tables, stacked."""
    return reduce(DataFrame.unionByName, [null_profile(df, name) for name, df in tables.items()])


def top_missing_columns(table: DataFrame, n: int = 5, exclude: tuple = ()) -> DataFrame:
    """The ``n`` columns of ``table`` with the most nulls (ties by name), nulls-free columns dropped."""
    cols = [c for c in table.columns if c not in exclude]
    prof = null_profile(table.select(*cols), "t").where(F.col("null_count") > 0)
    w = Window.orderBy(F.desc("null_count"), F.asc("column_name"))  # at most one row per column
    return (prof.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "null_count")
            .where(F.col("rank") <= n))


def _loan_with_latest_pull(bureau: DataFrame, loans: DataFrame) -> DataFrame:
    latest = latest_bureau_pull(bureau).select("customer_id", "credit_score")
    return join_customers(loans.where(F.col("is_default").isNotNull()), latest, "left")


def class_overlap(bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Per label: loans, mean and sample deviation of credit score and DTI (nulls skipped)."""
    df = _loan_with_latest_pull(bureau, loans)
    dti = F.col("dti_ratio").cast("double")
    score = F.col("credit_score").cast("double")
    return df.groupBy("is_default").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(score).alias("mean_credit_score"),
        F.stddev_samp(score).alias("sd_credit_score"),
        F.avg(dti).alias("mean_dti"),
        F.stddev_samp(dti).alias("sd_dti"))


def default_rate_by_score_tier(bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans, defaults, default rate and exposure per credit-score tier of the latest pull."""
    df = _loan_with_latest_pull(bureau, loans).withColumn(
        "credit_score_tier",
        bands.band("credit_score", bands.CREDIT_SCORE_TIER, bands.CREDIT_SCORE_TIER_DEFAULT))
    return _rate_table(df, ["credit_score_tier"])


def _rate_table(df: DataFrame, keys: list[str]) -> DataFrame:
    lab = F.col("is_default")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(lab).alias("defaults"),
        F.round(F.count_if(lab) / F.count(F.lit(1)), 4).alias("default_rate"),
        F.sum("loan_amount").alias("exposure"),
        F.coalesce(F.sum(F.when(lab, F.col("loan_amount"))),
                   F.lit(0).cast("decimal(22,2)")).alias("defaulted_exposure"))


def default_rate_by_segment(loans: DataFrame) -> DataFrame:
    """Loans, defaults, default rate and exposure per (loan type, rate tier, term band)."""
    df = loans.where(F.col("is_default").isNotNull()).select(
        canonical("loan_type", LOAN_TYPES).alias("loan_type"),
        bands.band(F.col("interest_rate"), bands.RATE_TIER, bands.RATE_TIER_DEFAULT).alias("rate_tier"),
        bands.band("loan_term_months", bands.TERM_BUCKET, bands.TERM_BUCKET_DEFAULT).alias("term_bucket"),
        "is_default", "loan_amount")
    return _rate_table(df, ["loan_type", "rate_tier", "term_bucket"]).drop("defaulted_exposure")
