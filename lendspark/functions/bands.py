"""Ordered cut-off bands.

A band rule set is a list of ``(operator, bound, label)`` tried in order; the
first match wins and everything else (NULL included) takes the default label.
Built as one ``CASE WHEN`` chain, so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    "<": lambda c, b: c < b,
    "<=": lambda c, b: c <= b,
    ">": lambda c, b: c > b,
    ">=": lambda c, b: c >= b,
    "between": lambda c, b: c.between(b[0], b[1]),
}


def band(c, rules, default: str | None) -> Column:
    """Label ``c`` by the first matching rule; unmatched and NULL take ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for op, bound, label in rules:
        cond = _OPS[op](col, bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Training bands (the feature tables).  Each entry: operator, bound, label.
AGE_GROUP = [("between", (18, 25), "Young"), ("between", (26, 35), "Early_Career"),
             ("between", (36, 50), "Mid_Career"), ("between", (51, 60), "Pre_Retirement")]
AGE_GROUP_DEFAULT = "Senior"

CREDIT_SCORE_TIER = [(">=", 750, "Excellent"), (">=", 700, "Good"), (">=", 650, "Fair"), (">=", 550, "Poor")]
CREDIT_SCORE_TIER_DEFAULT = "Very_Poor"

UTILIZATION_BUCKET = [("<=", 0.30, "Low"), ("<=", 0.60, "Moderate"), ("<=", 0.80, "High")]
UTILIZATION_BUCKET_DEFAULT = "Critical"

TERM_BUCKET = [("<=", 12, "Short"), ("<=", 60, "Medium"), ("<=", 120, "Long")]
TERM_BUCKET_DEFAULT = "Very_Long"

RATE_TIER = [("<=", 10, "Prime"), ("<=", 15, "Near_Prime"), ("<=", 20, "Subprime")]
RATE_TIER_DEFAULT = "Deep_Subprime"

# Serving bands (features computed from a scoring request).
SERVING_AGE_GROUP = [("<", 25, "Young"), ("<", 35, "Adult"), ("<", 50, "Middle-Aged")]
SERVING_AGE_GROUP_DEFAULT = "Senior"
SERVING_CREDIT_SCORE_TIER = [("<", 580, "Poor"), ("<", 670, "Fair"), ("<", 740, "Good"), ("<", 800, "Very Good")]
SERVING_CREDIT_SCORE_TIER_DEFAULT = "Excellent"
SERVING_UTILIZATION_BUCKET = [("<", 30, "Low"), ("<", 50, "Moderate"), ("<", 75, "High")]
SERVING_UTILIZATION_BUCKET_DEFAULT = "Critical"
SERVING_TERM_BUCKET = [("<=", 12, "Short"), ("<=", 36, "Medium")]
SERVING_TERM_BUCKET_DEFAULT = "Long"
SERVING_RATE_TIER = [("<", 10, "Low"), ("<", 15, "Medium"), ("<", 20, "High")]
SERVING_RATE_TIER_DEFAULT = "Very High"

# Zero-based orders of the ordinal band columns (training variant).
ORDINAL_ORDERS = {
    "age_group": ["Young", "Early_Career", "Mid_Career", "Pre_Retirement", "Senior"],
    "credit_score_tier": ["Very_Poor", "Poor", "Fair", "Good", "Excellent"],
    "utilization_bucket": ["Low", "Moderate", "High", "Critical"],
    "term_bucket": ["Short", "Medium", "Long", "Very_Long"],
    "rate_tier": ["Prime", "Near_Prime", "Subprime", "Deep_Subprime"],
    "education": ["Other", "High School", "Bachelor", "Master", "PhD"],
}

# Default-probability grades: strict upper bounds for A to E, F above.
RISK_GRADE_BOUNDS = [0.08, 0.15, 0.25, 0.40, 0.55]
RISK_GRADE_BOUNDS_ALT = [0.10, 0.20, 0.35, 0.50, 0.65]


def grade(p, bounds=RISK_GRADE_BOUNDS) -> Column:
    """Letter grade A-F of probability ``p`` (NULL stays NULL)."""
    col = F.col(p) if isinstance(p, str) else p
    rules = [("<", b, letter) for b, letter in zip(bounds, "ABCDE")]
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(band(col, rules, "F"))
