"""Installment-level operators: behaviour aggregates, recent windows, late
streaks, status checks, contractual schedules and reconciliation.

The repayment table is the largest table.  Every per-loan operator starts
from :func:`by_loan`, which hash-partitions it by ``loan_id`` once; the copy
removal, the aggregates and the per-loan windows all reuse that partitioning
(their required clustering contains ``loan_id``), so the table is shuffled a
single time.  A loan has at most a few hundred installments, so per-loan
windows are bounded; the business account that owns a tenth of all rows is
spread over its many loans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import emi as emi_expr
from ..functions.text import canonical, matches
from ..sources.schemas import LOAN_STATUSES

AS_OF = dt.date(2025, 6, 30)
BOOKED_STATUSES = ["Disbursed", "Active", "Closed", "Written-Off"]
ROWS_PER_TASK = 250_000


def spread_by_loan(repayments: DataFrame) -> DataFrame:
    """Installments partitioned by ``loan_id``, about ``ROWS_PER_TASK`` to a partition.

    Installments compress so well that partitions of a given size in bytes hold
    millions of them, which sorts and windows then keep in memory unpacked.
    """
    least = repayments.sparkSession.sparkContext.defaultParallelism
    return repayments.repartition(max(least, -(-repayments.count() // ROWS_PER_TASK)), "loan_id")


def by_loan(repayments: DataFrame) -> DataFrame:
    """Installments partitioned by ``loan_id`` with redelivered copies removed.

    Copies share every column, so dropping duplicates of
    ``(loan_id, repayment_id)`` after the loan partitioning needs no
    further exchange.
    """
    return spread_by_loan(repayments).dropDuplicates(["loan_id", "repayment_id"])


def behaviour_aggregates() -> list:
    """Aggregate expressions of the per-loan repayment behaviour."""
    paid = F.col("amount_paid")
    due = F.col("amount_due")
    dpd = F.col("days_past_due")
    total = F.count(F.lit(1))
    return [
        total.alias("total_installments_due"),
        F.count_if(paid > 0).alias("installments_paid"),
        F.count_if(F.col("is_late")).alias("late_payment_count"),
        F.count_if(F.col("is_partial")).alias("partial_payment_count"),
        F.count_if((paid == 0) & F.col("payment_date").isNull()).alias("missed_payment_count"),
        F.count_if(matches("payment_method", "Auto-Debit")).alias("auto_debit_count"),
        F.avg(dpd).alias("_avg_dpd"),
        F.stddev_samp(dpd).alias("_std_dpd"),
        F.max(dpd).alias("max_dpd"),
        (F.sum(paid) / F.count(paid)).alias("_avg_paid"),
        F.sum(paid).alias("_total_paid"),
        F.avg(F.when(due > 0, paid.cast("double") / due.cast("double")).otherwise(F.lit(1.0))).alias("_pay_ratio"),
        F.max("payment_date").alias("last_payment_date"),
        F.min(F.when(F.col("is_late"), F.col("due_date"))).alias("first_late_date"),
        F.max(F.when(F.col("is_late"), F.col("due_date"))).alias("last_late_date"),
    ]


def repayment_behaviour(repayments: DataFrame) -> DataFrame:
    """One row per (loan, customer): counts, shares, DPD statistics, amounts and recency."""
    return by_loan(repayments).groupBy("loan_id", "customer_id").agg(*behaviour_aggregates()).select(
        "loan_id", "customer_id", *_behaviour_columns())


def _behaviour_columns() -> list:
    """The features that follow from ``behaviour_aggregates``."""
    total = F.col("total_installments_due")
    return [
        "total_installments_due", "installments_paid", "late_payment_count",
        "partial_payment_count", "missed_payment_count", "auto_debit_count",
        F.round(F.col("late_payment_count") / total, 4).alias("late_payment_ratio"),
        F.round(F.col("partial_payment_count") / total, 4).alias("partial_payment_ratio"),
        F.round(F.col("auto_debit_count") / total, 4).alias("auto_debit_ratio"),
        F.round("_avg_dpd", 2).alias("avg_dpd"),
        F.round("_std_dpd", 2).alias("std_dpd"),
        "max_dpd",
        F.when(F.col("max_dpd") >= 60, 1).otherwise(0).alias("ever_60_plus_dpd"),
        F.when(F.col("max_dpd") >= 90, 1).otherwise(0).alias("ever_90_plus_dpd"),
        F.round("_avg_paid", 2).cast("double").alias("avg_payment_amount"),
        F.round(F.col("_total_paid").cast("double"), 2).alias("total_amount_paid"),
        F.round("_pay_ratio", 4).alias("avg_payment_to_due_ratio"),
        "last_payment_date", "first_late_date", "last_late_date",
    ]


def recent_repayment_windows(repayments: DataFrame, windows=(3, 6, 12)) -> DataFrame:
    """Mean DPD and late counts over each loan's last 3, 6 and 12 paid installments, and the trend."""
    paid = by_loan(repayments.where(F.col("payment_date").isNotNull()))
    w = Window.partitionBy("loan_id", "customer_id").orderBy(F.desc("installment_number"), F.desc("repayment_id"))
    return paid.withColumn("_rank", F.row_number().over(w)).groupBy("loan_id", "customer_id").agg(*_recent_aggregates(windows))


def _recent_aggregates(windows) -> list:
    """Means and counts over the newest paid installments, which have ranks from 1 on in ``_rank``."""
    rank, dpd = F.col("_rank"), F.col("days_past_due")
    aggs = []
    for k in windows:
        aggs.append(F.round(F.avg(F.when(rank <= k, dpd)), 2).alias(f"avg_dpd_last_{k}"))
        aggs.append(F.count_if((rank <= k) & F.col("is_late")).alias(f"late_count_last_{k}"))
    aggs.append(F.round(F.avg(F.when(rank <= 3, dpd)) - F.avg(F.when(rank.between(4, 6), dpd)), 2)
                .alias("dpd_trend_3v6"))
    return aggs


def longest_late_streak(repayments: DataFrame) -> DataFrame:
    """Longest run of consecutive late installment numbers per loan, and where it starts."""
    late = repayments.where(F.col("is_late")).select("loan_id", "installment_number").distinct()
    w = Window.partitionBy("loan_id").orderBy("installment_number")
    islands = late.withColumn("_island", F.col("installment_number") - F.row_number().over(w))
    runs = islands.groupBy("loan_id", "_island").agg(
        F.count(F.lit(1)).alias("_length"), F.min("installment_number").alias("_start"))
    best = runs.groupBy("loan_id").agg(F.max(F.struct(F.col("_length"), (-F.col("_start")).alias("_neg_start"))).alias("_b"))
    return best.select("loan_id", F.col("_b._length").cast("bigint").alias("max_consecutive_late_payments"),
                       (-F.col("_b._neg_start")).cast("int").alias("streak_start"))


def repayment_features(repayments: DataFrame, windows=(3, 6, 12)) -> DataFrame:
    """Behaviour, recent windows and the longest late streak together, with one shuffle of the installments.

    The columns are those of ``repayment_behaviour``, ``recent_repayment_windows``
    and ``longest_late_streak`` (without its start), joined by loan: recent
    figures are null without a paid installment, the streak without a late one.
    """
    paid = F.col("payment_date").isNotNull()
    newest = Window.partitionBy("loan_id", "customer_id", paid).orderBy(F.desc("installment_number"), F.desc("repayment_id"))
    late = Window.partitionBy("loan_id", "is_late").orderBy("installment_number")
    streak = Window.partitionBy("loan_id", "is_late", "_island").orderBy("installment_number")
    # Numbers that follow each other keep their distance to their dense rank.
    rows = by_loan(repayments).withColumns({
        "_rank": F.when(paid, F.row_number().over(newest)),
        "_island": F.col("installment_number") - F.dense_rank().over(late)}).withColumn(
        "_streak", F.when(F.col("is_late"), F.dense_rank().over(streak)))
    recent = _recent_aggregates(windows)
    names = [*[f"{what}_last_{k}" for k in windows for what in ("avg_dpd", "late_count")], "dpd_trend_3v6"]
    found = rows.groupBy("loan_id", "customer_id").agg(*behaviour_aggregates(), *recent, F.max("_rank").alias("_paid"), F.max("_streak").alias("_streak"))
    longest = F.max("_streak").over(Window.partitionBy("loan_id")).cast("bigint")
    return found.select("loan_id", "customer_id", *_behaviour_columns(), *[F.when(F.col("_paid").isNotNull(), F.col(c)).alias(c) for c in names],
                        longest.alias("max_consecutive_late_payments"))


def settle_installments(repayments: DataFrame) -> DataFrame:
    """When each installment was settled if a loan's money goes to its oldest dues first, and what is still owed.

    Dues and receipts of a loan are put on one scale, the money owed and received
    so far: an installment is settled by the first receipt at or above its own
    mark.  Null and negative amounts count as 0, money without a date not at all.
    """
    money = lambda c: F.greatest(F.coalesce(F.col(c), F.lit(0).cast("decimal(10,2)")), F.lit(0).cast("decimal(10,2)"))
    dated = F.col("payment_date").isNotNull()
    loan = Window.partitionBy("loan_id")
    rows = by_loan(repayments.select("repayment_id", "loan_id", "installment_number", "due_date", "payment_date", money("amount_due").alias("due"),
                                     F.when(dated, money("amount_paid")).otherwise(F.lit(0).cast("decimal(10,2)")).alias("paid")))
    marked = rows.withColumns({
        "owed": F.sum("due").over(loan.orderBy("due_date", "installment_number", "repayment_id").rowsBetween(Window.unboundedPreceding, 0)),
        "received": F.sum("paid").over(loan.orderBy("payment_date")),
        "all_received": F.sum("paid").over(loan)})
    on_scale = marked.withColumn("is_receipt", F.explode(F.when(dated, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    mark = F.when(F.col("is_receipt"), F.col("received")).otherwise(F.col("owed"))
    receipt = F.when(F.col("is_receipt"), F.col("payment_date"))
    downwards = loan.orderBy(mark.desc(), F.desc("is_receipt"), receipt.desc()).rowsBetween(Window.unboundedPreceding, 0)
    settled = on_scale.withColumn("settled_on", F.last(receipt, ignorenulls=True).over(downwards)).where(~F.col("is_receipt"))
    short = F.greatest(F.least(F.col("due"), F.col("owed") - F.col("all_received")), F.lit(0))
    return settled.select(
        "repayment_id", "loan_id", "installment_number", "due_date", "settled_on",
        F.when(F.col("settled_on").isNotNull(), F.greatest(F.datediff("settled_on", "due_date"), F.lit(0))).alias("days_late"),
        short.cast("decimal(10,2)").alias("shortfall"))


def repayment_status_check(repayments: DataFrame) -> DataFrame:
    """Installments whose late, partial or payment-date fields disagree with the payment facts.

    Checks run row by row; only the (few) failing rows are de-duplicated, so
    the whole table is never shuffled.
    """
    dpd, paid, due = F.col("days_past_due"), F.col("amount_paid"), F.col("amount_due")
    pay_date = F.col("payment_date")
    checks = [
        ("late_flag", F.col("is_late") != (dpd > 0)),
        ("partial_flag", F.col("is_partial") != (paid.cast("double") < 0.95 * due.cast("double"))),
        ("payment_gap", pay_date.isNotNull() & (F.datediff(pay_date, F.col("due_date")) != dpd)),
        ("unpaid_amount", pay_date.isNull() & (paid > 0)),
    ]
    failed = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))
    return (repayments.select("repayment_id", "loan_id", failed.alias("failed_checks"))
            .where(F.size("failed_checks") > 0)
            .dropDuplicates(["repayment_id"]))


def loan_emi(loans: DataFrame) -> DataFrame:
    """Recomputed monthly installment per loan, and whether the stored one agrees within 0.01."""
    computed = emi_expr("loan_amount", "interest_rate", "loan_term_months")
    out = loans.select("loan_id", computed.alias("computed_emi"), "emi_amount")
    diff = F.abs(F.col("emi_amount").cast("double") - F.col("computed_emi"))
    return out.withColumn("emi_matches", F.when(F.col("emi_amount").isNotNull() & F.col("computed_emi").isNotNull(),
                                                diff <= 0.01 + 1e-9))


def installment_schedule(loans: DataFrame) -> DataFrame:
    """One row per loan and installment 1..term with due date, installment and outstanding balance."""
    term = F.col("loan_term_months")
    base = loans.select("loan_id", "application_date", term.alias("_term"),
                        emi_expr("loan_amount", "interest_rate", "loan_term_months").alias("_emi"))
    exploded = base.where(F.col("_term") >= 1).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_term"))).alias("installment_number"))
    emi_col = F.col("_emi")
    outstanding = F.when(emi_col.isNull(), F.lit(None).cast("double")).otherwise(
        F.round(F.greatest(emi_col * (F.col("_term") - F.col("installment_number")), F.lit(0.0)), 2))
    return exploded.select(
        "loan_id", F.col("installment_number").cast("int").alias("installment_number"),
        F.add_months("application_date", F.col("installment_number")).alias("due_date"),
        emi_col.alias("amount_due"), outstanding.alias("outstanding_balance"))


def expected_installments(application_date="application_date", term="loan_term_months", as_of: dt.date = AS_OF):
    """Number of installments i in 1..term with ``add_months(application_date, i) <= as_of``."""
    d = F.col(application_date)
    as_of_col = F.lit(as_of).cast("date")
    k = (F.year(as_of_col) - F.year(d)) * 12 + (F.month(as_of_col) - F.month(d))
    due_k = F.when(F.add_months(d, k) <= as_of_col, k).otherwise(k - 1)
    t = F.col(term)
    return F.when(t < 1, F.lit(0)).otherwise(F.least(F.greatest(due_k, F.lit(0)), t)).cast("int")


def schedule_reconciliation(loans: DataFrame, repayments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Compare each booked loan's due installments with the recorded ones."""
    status = canonical("status", LOAN_STATUSES)
    booked = loans.where(status.isin(BOOKED_STATUSES)).select(
        "loan_id", expected_installments(as_of=as_of).alias("expected"),
        F.col("emi_amount").cast("double").alias("_emi"))
    recorded = by_loan(repayments).select("loan_id", "installment_number", "amount_due")
    joined = booked.join(recorded, "loan_id", "left")
    n = F.col("installment_number")
    in_range = (n >= 1) & (n <= F.col("expected"))
    mismatch = F.abs(F.col("amount_due").cast("double") - F.col("_emi")) > 0.01 + 1e-9
    # By number first: several distinct counts at once would copy the installments and shuffle them again.
    loan = ("loan_id", "expected", "_emi")
    numbers = joined.groupBy(*loan, "installment_number").agg(F.count_if(n.isNotNull() & mismatch).alias("_mismatches"))
    agg = numbers.groupBy(*loan).agg(
        F.count(n).alias("recorded"),
        F.count_if(in_range).alias("_recorded_in_range"),
        F.count_if(n.isNotNull() & ~in_range).alias("unexpected"),
        F.sum("_mismatches").alias("_mismatches"))
    return agg.select(
        "loan_id", "expected", F.col("recorded").cast("bigint").alias("recorded"),
        (F.col("expected") - F.col("_recorded_in_range")).cast("bigint").alias("missing"),
        F.col("unexpected").cast("bigint").alias("unexpected"),
        F.when(F.col("_emi").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("_mismatches"))
        .cast("bigint").alias("amount_mismatches"))
