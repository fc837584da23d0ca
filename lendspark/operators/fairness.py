"""Approvals and errors of the scorecard, compared between groups of borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import demographic_features
from .joins import join_customers
from .scorecards import logit_scorecard_columns, scorecard_inputs

ATTRIBUTES = ["gender", "age_group", "marital_status"]


def fair_lending_audit(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame, declined_from: float = 0.5) -> DataFrame:
    """Approval and error rates of each group of borrowers, by attribute.

    Loans with a probability of ``declined_from`` or more count as declined.
    ``approval_ratio`` compares a group with the largest known group of its
    attribute.  Loans without a score are left out; unknown values are a group
    of their own, with a null name.
    """
    scored = logit_scorecard_columns(scorecard_inputs(borrowers, bureau, loans)).where("probability is not null")
    people = demographic_features(borrowers).select("customer_id", *ATTRIBUTES)
    rows = join_customers(scored.select("loan_id", "customer_id", "is_default", (F.col("probability") >= declined_from).alias("declined")), people)
    named = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in ATTRIBUTES])
    repaid, defaulted, declined = ~F.col("is_default"), F.col("is_default"), F.col("declined")
    share = lambda some, of: F.try_divide(F.count_if(some).cast("double"), F.count_if(of))
    groups = rows.select("is_default", "declined", F.explode(named).alias("g")).groupBy("g.attribute", "g.group_value").agg(
        F.count(F.lit(1)).alias("loans"), share(~declined, F.lit(True)).alias("approval_rate"),
        share(defaulted, F.col("is_default").isNotNull()).alias("default_rate"), share(repaid & declined, repaid).alias("repaid_declined_rate"),
        share(defaulted & ~declined, defaulted).alias("defaulted_approved_rate"))
    largest = groups.where("group_value is not null").groupBy("attribute").agg(
        F.min_by("approval_rate", F.struct(-F.col("loans"), "group_value")).alias("usual"))
    return groups.join(F.broadcast(largest), "attribute", "left").select(  # one row an attribute
        "attribute", "group_value", "loans", "approval_rate", F.try_divide("approval_rate", "usual").alias("approval_ratio"),
        "default_rate", "repaid_declined_rate", "defaulted_approved_rate")
