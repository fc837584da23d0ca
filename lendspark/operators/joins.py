"""Joins of loans to their customers that survive very large accounts.

A business account may own a large share of all loans.  A plain join on
``customer_id`` sends all of them to one task, and adaptive execution cannot
split that task when the customer side ends in an aggregate.  Here the few
accounts above a share of all rows are found first and spread over many join
keys; every other customer keeps a single one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Accounts with more than one in this many rows are split; there are fewer of them than this number.
LARGE_SHARE = 500
PARTS = 64


def large_accounts(loans: DataFrame, key: str = "customer_id") -> DataFrame:
    """Accounts with more than 1/LARGE_SHARE of all rows: fewer than LARGE_SHARE rows, whatever the size of the book."""
    sizes = loans.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = loans.agg(F.count(F.lit(1)).alias("_total"))
    return sizes.crossJoin(F.broadcast(total)).where(F.col("_rows") * LARGE_SHARE > F.col("_total")).select(
        F.col(key).alias("_large"))


def join_customers(loans: DataFrame, customers: DataFrame, how: str = "inner", row_key: str = "loan_id") -> DataFrame:
    """``loans`` joined to ``customers`` on customer_id (inner, left or left_semi).

    ``row_key`` names the column that spreads the loans of a large account; a
    hash of it, not a random number, so that a repeated task repeats its rows.
    """
    large = F.broadcast(large_accounts(loans))
    is_large = F.col("_large").isNotNull()
    spread = loans.join(large, F.col("customer_id") == F.col("_large"), "left").withColumn(
        "_part", F.when(is_large, F.pmod(F.xxhash64(row_key), F.lit(PARTS))).otherwise(F.lit(0)).cast("int")).drop("_large")
    copies = F.when(is_large, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    copied = customers.join(large, F.col("customer_id") == F.col("_large"), "left").withColumn(
        "_part", F.explode(copies)).drop("_large")
    return spread.join(copied, ["customer_id", "_part"], how).drop("_part")
