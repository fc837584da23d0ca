"""Fixed scorecards of the loan book and the loan-level formulas around them.

The two scorecards are closed-form column expressions over loans joined to
the current borrower and the latest bureau pull, so they score any number
of loans without a fitted model.  Calibration shifts the logits by a scalar
found with a few distributed aggregates (only scalars reach the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.hashing import uniform
from ..functions.numeric import clip, logit_value, sigmoid
from ..functions.text import canonical, matches, trimmed
from ..sources.schemas import EMPLOYMENT_TYPES, LOAN_TYPES
from .borrowers import current_borrowers, latest_bureau_pull
from .joins import join_customers


def scorecard_inputs(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans with a current borrower, joined to the customer's latest bureau pull."""
    cur = current_borrowers(borrowers).select(
        "customer_id", "age", F.col("annual_income").cast("double").alias("annual_income"),
        F.col("years_employed").cast("double").alias("years_employed"),
        canonical("employment_type", EMPLOYMENT_TYPES).alias("employment_type"))
    pull = latest_bureau_pull(bureau).select("customer_id", "credit_score", "overdue_30_count", "overdue_90_count")
    customer_side = cur.join(pull, "customer_id", "left")
    scored = loans.select("loan_id", "customer_id", F.col("dti_ratio").cast("double").alias("dti_ratio"),
                          canonical("loan_type", LOAN_TYPES).alias("loan_type"), "is_default",
                          "interest_rate", "risk_grade")
    return join_customers(scored, customer_side)


def _logit_terms() -> dict:
    """Per-feature terms of the logistic scorecard (NULL where an input is NULL)."""
    s, d = F.col("credit_score").cast("double"), F.col("dti_ratio")
    i, a = F.col("annual_income"), F.col("age").cast("double")
    emp, years, lt = F.col("employment_type"), F.col("years_employed"), F.col("loan_type")
    # A null category or length of employment meets no condition.
    e = F.when(emp == "Unemployed", 2.0).when(emp == "Freelance", 0.8).when(years < 1, 0.5).otherwise(0.0)
    t = (F.when(lt == "Personal", 0.5).when(lt == "Credit Card", 0.4)
         .when(lt == "Business", 0.3).when(lt == "Home", -0.3).otherwise(0.0))
    o = clip(0.12 * F.col("overdue_30_count") + 0.25 * F.col("overdue_90_count"), 0.0, 1.5)
    income_term = F.when(i > 0, -0.5 * (F.log(i) - 13.0) / 1.5)
    return {
        "score": -(s - 600.0) / 150.0,
        "dti": 0.8 * (d - 0.3) / 0.15,
        "income": income_term,
        "employment": 0.5 * e,
        "product": 0.35 * t,
        "bureau_overdue": 0.45 * o,
        "age": -0.15 * (a - 35.0) / 12.0,
    }


LOGIT_TERMS = ["score", "dti", "income", "employment", "product", "bureau_overdue", "age"]
LOGIT_INTERCEPT = -1.0


def logit_scorecard_columns(df: DataFrame) -> DataFrame:
    """Add ``logit`` and ``probability`` of the logistic scorecard to scorecard inputs."""
    terms = _logit_terms()
    z = F.lit(LOGIT_INTERCEPT)
    for name in LOGIT_TERMS:
        z = z + terms[name]
    return df.withColumn("logit", z).withColumn("probability", sigmoid("logit"))


def logit_scorecard(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Default probability of every loan under the fixed logistic scorecard."""
    scored = logit_scorecard_columns(scorecard_inputs(borrowers, bureau, loans))
    return scored.select("loan_id", "logit", "probability", "is_default")


def logit_contribution_terms(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Scorecard inputs with one column per logistic term plus ``logit``."""
    df = logit_scorecard_columns(scorecard_inputs(borrowers, bureau, loans))
    terms = _logit_terms()
    return df.select("loan_id", "logit", *[terms[n].alias(n) for n in LOGIT_TERMS])


def additive_scorecard(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Default probability under the additive rule-based scorecard, clipped to [0.02, 0.85]."""
    df = scorecard_inputs(borrowers, bureau, loans)
    s, d = F.col("credit_score").cast("double"), F.col("dti_ratio")
    emp, lt = F.col("employment_type"), F.col("loan_type")
    emp_term = (F.when(emp == "Unemployed", 0.15).when(emp == "Freelance", 0.08)
                .when(F.col("years_employed") < 1, 0.06).otherwise(0.02))
    product = (F.when(lt == "Personal", 0.08).when(lt == "Credit Card", 0.07).when(lt == "Business", 0.06)
               .when(lt == "Home", 0.02).otherwise(0.04))
    raw = 0.35 * (1.0 - (s - 300.0) / 600.0) + 0.20 * d + emp_term + product
    return df.select("loan_id", clip(raw, 0.02, 0.85).alias("probability"))


def calibrate_base_rate(scored: DataFrame, target: float = 0.17) -> DataFrame:
    """Shift every logit once by ``logit(target) − logit(mean probability)``."""
    rows = scored.where(F.col("logit").isNotNull())
    mean = rows.agg(F.avg("probability").alias("_m"))
    shift = F.lit(logit_value(target)) - F.log(F.col("_m") / (1.0 - F.col("_m")))
    out = rows.crossJoin(F.broadcast(mean)).withColumn("calibrated_logit", F.col("logit") + shift)
    return out.select("loan_id", "calibrated_logit", sigmoid("calibrated_logit").alias("calibrated_probability"))


def solve_rate_shift(logits: DataFrame, target: float, tol: float = 1e-12, max_iter: int = 50) -> float:
    """The shift ``c`` with mean(sigmoid(logit + c)) = target (Newton's method on a monotone function).

    Each step is one distributed aggregate returning two scalars.
    """
    mean_p = logits.agg(F.avg(sigmoid("logit"))).first()[0]
    if mean_p is None:
        return 0.0
    c = logit_value(target) - logit_value(min(max(mean_p, 1e-15), 1 - 1e-15))
    lo, hi = None, None
    for _ in range(max_iter):
        p = sigmoid(F.col("logit") + F.lit(c))
        f, slope = logits.agg(F.avg(p) - target, F.avg(p * (1.0 - p))).first()
        if abs(f) < tol:
            break
        if f > 0:
            hi = c
        else:
            lo = c
        step = c - f / slope if slope and slope > 0 else None
        if step is None or (lo is not None and step <= lo) or (hi is not None and step >= hi):
            if lo is None:
                step = c - 1.0
            elif hi is None:
                step = c + 1.0
            else:
                step = (lo + hi) / 2.0
        c = step
    return c


def calibrate_to_target_rate(scored: DataFrame, target: float = 0.17) -> DataFrame:
    """Shift logits by the single constant that makes the mean probability equal ``target``."""
    rows = scored.where(F.col("logit").isNotNull()).select("loan_id", "logit").persist()
    try:
        c = solve_rate_shift(rows, target)
    finally:
        rows.unpersist()
    out = scored.where(F.col("logit").isNotNull())
    return out.select("loan_id", F.lit(c).alias("shift"),
                      sigmoid(F.col("logit") + F.lit(c)).alias("calibrated_probability"))


def risk_grade(scored: DataFrame, loans: DataFrame, bounds=bands.RISK_GRADE_BOUNDS) -> DataFrame:
    """Letter grade per loan from its probability, compared with the stored grade."""
    stored = loans.select("loan_id", F.upper(trimmed("risk_grade")).alias("_stored"))
    df = scored.select("loan_id", "probability").join(stored, "loan_id", "left")
    g = bands.grade("probability", bounds)
    return df.select("loan_id", "probability", g.alias("grade"),
                     F.when(F.col("_stored").isNotNull() & g.isNotNull(), F.col("_stored") == g).alias("grade_matches"))


def risk_based_rate(bureau: DataFrame, loans: DataFrame, base_rate: float = 12.0, divisor: float = 100.0) -> DataFrame:
    """Price each loan's rate from the latest bureau score: base + (700 − score)/k, 2 dp, in [5, 36]."""
    pull = latest_bureau_pull(bureau).select("customer_id", "credit_score")
    df = join_customers(loans.select("loan_id", "customer_id", "interest_rate"), pull, "left")
    score = F.col("credit_score").cast("double")
    priced = clip(F.round(base_rate + (700.0 - score) / divisor, 2), 5.0, 36.0)
    return df.select("loan_id", "credit_score", priced.alias("priced_rate"),
                     (F.col("interest_rate").cast("double") - priced).alias("rate_gap"))


SECURED_TYPES = ["Home", "Auto", "Gold"]


def affordability_ratios(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Secured status, DTI (clipped to [0, 1]) and LTV per loan, 4 dp."""
    cur = current_borrowers(borrowers).select("customer_id", F.col("annual_income").cast("double").alias("_income"))
    df = join_customers(loans, cur)
    secured = F.coalesce(canonical("loan_type", LOAN_TYPES).isin(SECURED_TYPES), F.lit(False))
    emi_col = F.col("emi_amount").cast("double")
    dti = F.when((F.col("_income") > 0) & emi_col.isNotNull(),
                 F.round(clip(emi_col / (F.col("_income") / 12.0), 0.0, 1.0), 4))
    collateral = F.col("collateral_value").cast("double")
    ltv = (F.when(~secured, F.lit(0.0))
           .when(collateral > 0, F.round(F.col("loan_amount").cast("double") / collateral, 4)))
    return df.select("loan_id", secured.alias("is_secured_derived"), dti.alias("dti"), ltv.alias("ltv"))


# The lending book's missing-value pattern: (table, column, rate, condition name).
MISSING_PATTERN = [
    ("borrowers", "years_employed", 0.15, "self_employed_or_freelance"),
    ("borrowers", "education", 0.03, None),
    ("bureau_reports", "credit_score", 0.50, "history_under_6_months"),
    ("bureau_reports", "credit_score", 0.03, None),
    ("bureau_reports", "enquiries_last_6m", 0.05, None),
    ("bureau_reports", "enquiries_last_12m", 0.05, None),
    ("loan_applications", "collateral_value", 0.08, "secured"),
    ("loan_applications", "interest_rate", 0.02, None),
]

_CONDITIONS = {
    "self_employed_or_freelance": lambda: (matches("employment_type", "Self-Employed")
                                           | matches("employment_type", "Freelance")),
    "history_under_6_months": lambda: F.col("credit_history_length_months") < 6,
    "secured": lambda: F.col("is_secured"),
}


def mask_column(df: DataFrame, column: str, rate: float, key: str, seed: int = 42,
                condition=None, salt_suffix: str = "") -> DataFrame:
    """Null ``column`` in a reproducible ``rate`` share of the rows where ``condition`` holds.

    The draw depends only on the seed, the column name and the row key.
    """
    cond = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    draw = uniform(seed, column + salt_suffix, key) < rate
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.when(cond & draw, F.lit(None).cast(dtype)).otherwise(F.col(column)))


def _mask_steps(steps, key: str, column: str, seed: int):
    """Draw expression: True where any step of the pattern nulls the value."""
    hit = F.lit(False)
    for n, (rate, cond_name) in enumerate(steps):
        cond = F.coalesce(_CONDITIONS[cond_name](), F.lit(False)) if cond_name else F.lit(True)
        hit = hit | (cond & (uniform(seed, column + (f"#{n}" if n else ""), key) < rate))
    return hit


def mask_values(tables: dict[str, DataFrame], keys: dict[str, str], seed: int = 42,
                pattern=MISSING_PATTERN) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply a missing-value pattern to copies of ``tables``.

    Returns the masked tables and one summary row per (table, column):
    eligible rows (the condition holds and the value is present), rows
    nulled by this job, and the nulled share.  Masking is a projection, so
    each summary is one aggregate over the same scan.
    """
    by_column: dict[tuple, list] = {}
    for table, column, rate, cond_name in pattern:
        by_column.setdefault((table, column), []).append((rate, cond_name))
    masked = dict(tables)
    summaries = []
    for (table, column), steps in by_column.items():
        df = tables[table]
        hit = _mask_steps(steps, keys[table], column, seed)
        only_cond = steps[0][1] if len(steps) == 1 else None
        eligible = F.col(column).isNotNull()
        if only_cond:
            eligible = eligible & F.coalesce(_CONDITIONS[only_cond](), F.lit(False))
        summaries.append(df.agg(
            F.count_if(eligible).alias("eligible_rows"),
            F.count_if(eligible & hit).alias("nulled_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 "eligible_rows", "nulled_rows"))
        dtype = masked[table].schema[column].dataType
        masked[table] = masked[table].withColumn(
            column, F.when(_mask_steps(steps, keys[table], column, seed), F.lit(None).cast(dtype))
            .otherwise(F.col(column)))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    out = out.withColumn("nulled_share", F.when(F.col("eligible_rows") > 0,
                                                F.col("nulled_rows") / F.col("eligible_rows")))
    return masked, out
