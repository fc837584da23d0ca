"""Repayment features of one pass against the separate queries, and by hand."""

import datetime as dt

from pyspark.sql import functions as F

from lendspark.operators import repayment
from lendspark.sources.tables import read_table


def test_one_pass_equals_three_queries(spark, book):
    history = read_table(spark, book, "repayment_history")
    together = repayment.repayment_features(history)
    apart = repayment.repayment_behaviour(history).join(repayment.recent_repayment_windows(history), ["loan_id", "customer_id"], "left").join(
        repayment.longest_late_streak(history).drop("streak_start"), "loan_id", "left").select(together.columns)
    together, apart = (sorted(map(tuple, df.collect()), key=lambda row: row[:2]) for df in (together, apart))
    assert together == apart and len(apart) > 100


def test_installments_are_shuffled_once(spark, book):
    plan = repayment.repayment_features(read_table(spark, book, "repayment_history"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_streak_of_installments_delivered_twice(spark):
    # Made-up installments: all but number 3 are late; the last one was delivered twice and never paid.
    history = spark.range(1, 8).select(F.least("id", F.lit(6)).cast("int").alias("installment_number")).selectExpr(
        "cast(installment_number as long) repayment_id", "1L loan_id", "9L customer_id", "installment_number",
        "make_date(2024, installment_number, 10) due_date", "if(installment_number = 6, null, make_date(2024, installment_number, 20)) payment_date",
        "10.0bd amount_due", "if(installment_number = 6, 0.0bd, 10.0bd) amount_paid", "if(installment_number = 3, 0, 10) days_past_due",
        "installment_number <> 3 is_late", "false is_partial", "'UPI' payment_method")
    found = repayment.repayment_features(history).first()
    assert (found.total_installments_due, found.max_consecutive_late_payments, found.late_count_last_3, found.late_count_last_6) == (6, 3, 2, 4)
    assert (found.missed_payment_count, found.last_payment_date, found.avg_dpd_last_3) == (1, dt.date(2024, 5, 20), 6.67)
