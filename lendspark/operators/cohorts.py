"""How loans age: default vintages and moves between overdue bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import canonical
from ..sources.schemas import LOAN_STATUSES
from .repayment import AS_OF, BOOKED_STATUSES, spread_by_loan

DAYS_TO_BAD = 90


def _months_between(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to the month of ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def default_vintages(loans: DataFrame, repayments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each application quarter's booked loans that were ever 90 days overdue, by months on book.

    A cohort is followed while all of its loans have reached the age.  Each
    loan counts once, in the month in which it turns bad; running sums over
    these few counts give the curve.
    """
    bad_day = F.date_add("due_date", DAYS_TO_BAD)
    turned = repayments.where(F.col("payment_date").isNull() | (F.col("payment_date") >= bad_day)).groupBy("loan_id").agg(
        F.min(bad_day).alias("bad_day"))
    applied, day = F.col("application_date"), F.col("bad_day")
    months = _months_between(applied, day)
    bad_month = F.greatest(F.lit(1), F.when(F.add_months(applied, months) >= day, months).otherwise(months + 1))
    booked = loans.where(canonical("status", LOAN_STATUSES).isin(BOOKED_STATUSES)).select("loan_id", "application_date")
    counts = booked.join(turned, "loan_id", "left").groupBy(
        F.trunc("application_date", "quarter").alias("cohort"), bad_month.alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("n"), F.count("bad_day").alias("turned_bad"))

    last_day = F.date_sub(F.add_months("cohort", 3), 1)
    age = _months_between(last_day, F.lit(as_of))
    age = F.when(F.add_months(last_day, age) <= F.lit(as_of), age).otherwise(age - 1)
    cohorts = counts.groupBy("cohort").agg(F.sum("n").alias("loans")).withColumn("age", age).where("age >= 1")
    curve = cohorts.select("cohort", "loans", F.explode(F.sequence(F.lit(1), F.col("age"))).alias("months_on_book"))
    so_far = Window.partitionBy("cohort").orderBy("months_on_book")  # one row a month
    bad = F.sum(F.coalesce("turned_bad", F.lit(0))).over(so_far)
    return curve.join(counts.where("turned_bad > 0").drop("n"), ["cohort", "months_on_book"], "left").select(
        "cohort", F.col("months_on_book").cast("int").alias("months_on_book"), "loans", bad.alias("bad_loans"),
        (bad / F.col("loans")).alias("bad_rate"))


def overdue_band(days: Column) -> Column:
    return (F.when(days >= 90, "90+").when(days >= 60, "60-89").when(days >= 30, "30-59").when(days >= 1, "1-29")
            .otherwise("Current"))


def month_end_bands(repayments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """(loan_id, month_end, band) for every month end at which a loan is on the book.

    Each installment stands for the months up to the next one, and for those in
    which it is open.  The table is shuffled once, by loan.  Copies of a record
    change nothing, as only minima are taken.
    """
    month = lambda day: F.trunc(day, "month")
    # The last month that has ended by as_of.
    newest = F.add_months(month(F.date_add(F.lit(as_of), 1)), -1)
    following = Window.partitionBy("loan_id").orderBy("due_date")
    rows = spread_by_loan(repayments.select("loan_id", "due_date", "payment_date")).select("loan_id", "due_date", "payment_date", F.lead("due_date").over(following).alias("next_due"))
    due = month(F.col("due_date"))
    open_to = F.when(F.col("payment_date").isNull(), newest).otherwise(F.add_months(month(F.col("payment_date")), -1))
    rows = rows.select("loan_id", "due_date", due.alias("from"), F.least(open_to, newest).alias("open_to"),
                       F.least(F.greatest(due, F.add_months(month(F.col("next_due")), -1), open_to), newest).alias("to"))
    months = rows.where(F.col("from") <= F.col("to")).select(
        "loan_id", "due_date", "open_to", F.explode(F.expr("sequence(`from`, `to`, interval 1 month)")).alias("month"))
    oldest_open = F.min(F.when(F.col("month") <= F.col("open_to"), F.col("due_date")))
    states = months.groupBy("loan_id", "month").agg(oldest_open.alias("oldest"))
    month_end = F.last_day("month")
    return states.select("loan_id", month_end.alias("month_end"), overdue_band(F.datediff(month_end, "oldest")).alias("band"))


def delinquency_roll_rates(repayments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans that moved from each overdue band to each other one between two month ends, and their share of the first band."""
    months = Window.partitionBy("loan_id").orderBy("month_end")
    moves = month_end_bands(repayments, as_of).select(
        "month_end", F.col("band").alias("to_band"), F.lag("band").over(months).alias("from_band"),
        F.lag("month_end").over(months).alias("earlier"))
    counts = moves.where(F.col("earlier") == F.last_day(F.add_months("month_end", -1))).groupBy(
        "month_end", "from_band", "to_band").agg(F.count(F.lit(1)).alias("loans"))
    total = F.sum("loans").over(Window.partitionBy("month_end", "from_band"))
    return counts.withColumn("roll_rate", F.col("loans") / total)
