"""Per-loan explanations: linear contributions, reason codes and display names.

Reason codes are built per row from a wide row of contributions with array
functions (``filter``, ``array_sort``, ``slice``), so explaining a loan never
needs a shuffle: every loan is explained where it is scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scorecards import LOGIT_TERMS, logit_contribution_terms

CATEGORY_GROUPS = ["gender", "marital_status", "employment_type", "loan_type"]


def python_title(c: Column) -> Column:
    """Title case where a letter is upper-cased after any non-letter ("6m" becomes "6M")."""
    s = c
    return F.when(s.isNull() | (F.length(s) == 0), s).otherwise(F.array_join(F.transform(
        F.sequence(F.lit(1), F.length(s)),
        lambda i: F.when((i == 1) | ~F.substring(s, i - 1, 1).rlike("[A-Za-z]"), F.upper(F.substring(s, i, 1)))
        .otherwise(F.lower(F.substring(s, i, 1)))), ""))


def display_name(c: Column) -> Column:
    """Reader-facing label of a feature name.

    ``x_is_missing`` becomes ``X (Missing)``; a one-hot name such as
    ``loan_type_Credit Card`` becomes ``Loan Type: Credit Card``; anything
    else has underscores turned into spaces and is title-cased.
    """
    def spaced(x):
        return python_title(F.regexp_replace(x, "_", " "))

    expr = F.when(c.endswith("_is_missing"),
                  F.concat(spaced(F.regexp_replace(c, "_is_missing$", "")), F.lit(" (Missing)")))
    for g in CATEGORY_GROUPS:
        expr = expr.when(c.startswith(g + "_"),
                         F.concat(F.lit(g.replace("_", " ").title() + ": "), F.substring(c, len(g) + 2, 1 << 20)))
    return expr.otherwise(spaced(c))


def label(name: str) -> str:
    """``display_name`` of one name that is known beforehand, so that no row has to work it out."""
    spaced = lambda x: x.replace("_", " ").title()
    if name.endswith("_is_missing"):
        return f"{spaced(name.removesuffix('_is_missing'))} (Missing)"
    group = next((g for g in CATEGORY_GROUPS if name.startswith(f"{g}_")), None)
    return f"{spaced(group)}: {name[len(group) + 1:]}" if group else spaced(name)


def once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out a single time, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def centred_contributions(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Wide rows: each scorecard term minus its mean over all scored loans, plus ``logit``."""
    terms = logit_contribution_terms(borrowers, bureau, loans).where(F.col("logit").isNotNull())
    means = terms.agg(*[F.avg(t).alias(f"_mean_{t}") for t in LOGIT_TERMS])
    j = terms.crossJoin(F.broadcast(means))
    return j.select("loan_id", "logit", *[(F.col(t) - F.col(f"_mean_{t}")).alias(t) for t in LOGIT_TERMS])


def linear_contributions(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per (loan, term): the term's log-odds contribution relative to the book average."""
    wide = centred_contributions(borrowers, bureau, loans)
    return wide.select("loan_id", F.inline(F.array(*[
        F.struct(F.lit(t).alias("feature"), F.col(t).alias("contribution")) for t in LOGIT_TERMS])))


def reason_code_array(features: list[str], n: int = 5, min_abs: float = 0.001) -> Column:
    """Per-row array of the top ``n`` reason codes from wide contribution columns ``features``."""
    items = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(f).alias("feature"),
                               F.col(f).cast("double").alias("c")) for i, f in enumerate(features)])
    m = F.array_max(F.transform(items, lambda x: F.abs(x["c"])))
    kept = F.filter(items, lambda x: F.abs(x["c"]) > min_abs)
    shaped = F.transform(kept, lambda x: F.struct(
        x["pos"].alias("pos"), x["feature"].alias("feature"),
        F.round(x["c"], 6).alias("contribution"),
        F.when(x["c"] > 0, "increases_risk").otherwise("decreases_risk").alias("direction"),
        F.when(m > 0, F.round(100.0 * F.sqrt(F.abs(x["c"]) / m), 2)).otherwise(F.lit(0.0)).alias("impact_pct")))
    ordered = F.array_sort(shaped, lambda a, b: F.when(F.abs(a["contribution"]) > F.abs(b["contribution"]), -1)
                           .when(F.abs(a["contribution"]) < F.abs(b["contribution"]), 1)
                           .when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))
    return F.slice(ordered, 1, n)


def reason_codes_from_wide(wide: DataFrame, key: str, features: list[str], n: int = 5) -> DataFrame:
    """Long reason codes (key, rank, feature, display_name, contribution, direction, impact_pct)."""
    codes = wide.select(key, F.posexplode(reason_code_array(features, n)).alias("_r", "_code"))
    return codes.select(key, (F.col("_r") + 1).cast("int").alias("rank"), F.col("_code.feature").alias("feature"),
                        display_name(F.col("_code.feature")).alias("display_name"),
                        F.col("_code.contribution").alias("contribution"),
                        F.col("_code.direction").alias("direction"), F.col("_code.impact_pct").alias("impact_pct"))


def reason_codes(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` scorecard reason codes per loan (5 for the API view, 10 for the form)."""
    wide = centred_contributions(borrowers, bureau, loans)
    return reason_codes_from_wide(wide, "loan_id", LOGIT_TERMS, n)


def importance_explanations(features: DataFrame, key: str, importances: dict[str, float]) -> DataFrame:
    """Fallback explanation: every feature with positive model importance, most important first, with the
    row's value and the feature's share of total importance, direction ``risk_factor``."""
    positive = sorted(((f, float(v)) for f, v in importances.items() if v and v > 0 and f in features.columns),
                      key=lambda kv: (-kv[1], kv[0]))
    total = sum(v for _, v in positive) or 1.0
    items = F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(f).alias("feature"),
                               F.lit(label(f)).alias("display_name"), F.col(f).cast("double").alias("value"),
                               F.lit(round(100.0 * v / total, 2)).alias("importance_pct"))
                      for i, (f, v) in enumerate(positive)])
    return features.select(key, F.inline(items)).select(
        key, "rank", "feature", "display_name", "value", "importance_pct",
        F.lit("risk_factor").alias("direction"))
