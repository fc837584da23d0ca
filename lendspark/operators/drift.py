"""Drift of incoming scoring requests against the loan book.

Both sides are counted per feature and distinct value first.  The book's
deciles come from running sums over these counts, so no task holds the values
of a whole feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import preceding_sums
from .borrowers import current_borrowers, latest_bureau_pull
from .joins import join_customers

CUSTOMER_FEATURES = ["age", "dependents", "annual_income", "credit_score"]
LOAN_FEATURES = ["loan_amount", "loan_term_months", "interest_rate"]
FEATURES = CUSTOMER_FEATURES + LOAN_FEATURES
BINS = 10
LEAST_SHARE = 0.0001


def _value_counts(rows: DataFrame, features: list[str], weight: str) -> DataFrame:
    """(feature, value, n) of every value that is not null."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return rows.select(weight, F.inline(pairs)).where("value is not null").groupBy("feature", "value").agg(F.sum(weight).alias("n"))


def book_value_counts(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Value counts over all loans with a known borrower; facts of a customer count once for each loan."""
    customers = current_borrowers(borrowers)
    owned = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("weight"))
    owners = customers.join(owned, "customer_id").join(
        latest_bureau_pull(bureau).select("customer_id", "credit_score"), "customer_id", "left")
    known = join_customers(loans.select("loan_id", "customer_id", *LOAN_FEATURES), customers.select("customer_id"))
    return _value_counts(owners, CUSTOMER_FEATURES, "weight").unionAll(
        _value_counts(known.withColumn("weight", F.lit(1)), LOAN_FEATURES, "weight"))


def request_drift(book: DataFrame, requests: DataFrame) -> DataFrame:
    """Size, mean and population stability index per feature.

    ``book`` has (feature, value, n); ``requests`` are valid requests.  Ten bins
    are cut at the deciles of the book.
    """
    asked = _value_counts(requests.withColumn("weight", F.lit(1)), FEATURES, "weight")
    sizes = book.groupBy("feature").agg(F.sum("n").alias("total"))
    upto = preceding_sums(book, "value", ["n"], group_by=("feature",)).join(F.broadcast(sizes), "feature").withColumn(
        "upto", F.col("n_before") + F.col("n"))
    edges = upto.groupBy("feature").agg(F.array(*[
        F.min(F.when(F.col("upto") * BINS >= F.col("total") * k, F.col("value"))) for k in range(1, BINS)]).alias("edges"))

    both = book.withColumn("side", F.lit("book")).unionByName(asked.withColumn("side", F.lit("request")))
    binned = both.join(F.broadcast(edges), "feature", "left").withColumn(
        "bin", F.coalesce(F.size(F.filter("edges", lambda edge: edge < F.col("value"))), F.lit(0)))
    of = lambda side, value: F.sum(F.when(F.col("side") == side, value))
    in_bin = binned.groupBy("feature", "bin").agg(*[of(side, F.col("n")).alias(side) for side in ("book", "request")],
                                                  *[of(side, F.col("n") * F.col("value")).alias(f"{side}_sum") for side in ("book", "request")])
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    totals = in_bin.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", F.struct("book", "request")))).alias("counts"),  # at most BINS entries
        *[F.coalesce(F.sum(side), F.lit(0)).alias(f"{side}_values") for side in ("book", "request")],
        *[F.sum(f"{side}_sum").alias(f"{side}_sum") for side in ("book", "request")])

    def share(i, side):
        count = F.coalesce(F.try_element_at("counts", i)[side], F.lit(0))
        return F.greatest(count / F.col(f"{side}_values"), F.lit(LEAST_SHARE))

    def step(total, i):
        b, r = share(i, "book"), share(i, "request")
        return total + (r - b) * F.log(r / b)

    psi = F.when((F.col("book_values") > 0) & (F.col("request_values") > 0), F.aggregate(bins, F.lit(0.0), step))
    every = requests.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    mean = lambda side: F.when(F.col(f"{side}_values") > 0, F.col(f"{side}_sum") / F.col(f"{side}_values")).alias(f"{side}_mean")
    return every.join(totals, "feature", "left").select(
        "feature", *[F.coalesce(f"{side}_values", F.lit(0)).cast("bigint").alias(f"{side}_values") for side in ("book", "request")],
        mean("book"), mean("request"), psi.alias("psi"))
