"""Scoring applications: serving features, probabilities, bands and reason codes.

A scoring request carries fifteen fields.  ``request_model_frame`` turns a
validated request into a row of the model frame with the formulas that the
models were trained on.  (``serving_features`` has the older serving formulas,
which fill what a request lacks from what it has; saved models don't know
their bands.)  ``score_requests_frame`` applies a saved pipeline, bands the probability against the model's tuned
threshold, explains the model's log-odds per feature and adds the
installment amount - all row-local, so batch and stream share the same plan
with no shuffle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.numeric import emi as emi_expr
from ..functions.numeric import ln_at_least_one
from ..functions.text import canonical
from ..operators.decisions import _band_struct
from ..operators.explain import label, once
from ..operators.features import TRAINING_FEATURES
from ..sources.schemas import (EDUCATION_LEVELS, EMPLOYMENT_TYPES, GENDERS, LOAN_TYPES, MARITAL_STATUSES,
                               REQUEST_EDUCATION_LEVELS)
from . import preprocessing as prep
from . import trees

SECURED = ["Home", "Auto", "Gold"]


#: Features of a loan that a scoring request has no field for.
NOT_REQUESTED = ["city_tier", "verification_score", "total_accounts", "active_accounts", "active_account_ratio", "overdue_30_count",
                 "overdue_60_count", "overdue_90_count", "delinquency_severity_score", "has_serious_delinquency", "enquiries_last_6m",
                 "enquiry_velocity", "credit_history_length_months", "is_thin_file", "total_exposure_to_income", "loan_type_diversity"]
#: Education levels of scoring requests that the loan book names differently.
EDUCATION_IN_BOOK = {"Below Secondary": "Other", "Secondary": "High School", "Higher Secondary": "High School"}


def request_model_frame(valid: DataFrame) -> DataFrame:
    """Validated requests as rows of the model frame, by the formulas of the training table.

    A request with the facts of a loan gets that loan's features.  What a request
    doesn't say (bureau counts, enquiries, verification, other loans' amounts) is
    null; ``with_usual_values`` fills it.  As in the loan book, ``dti_ratio`` is 1 at most.
    """
    col, unknown = F.col, lambda kind: F.lit(None).cast(kind)
    income, amount, term, rate = (col(c).cast("double") for c in ("annual_income", "loan_amount", "loan_term_months", "interest_rate"))
    age, used = col("age"), col("credit_utilization") / 100.0
    emi = emi_expr(amount, rate, col("loan_term_months"))
    interest = emi * term - amount
    education = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in EDUCATION_IN_BOOK.items() for x in pair]), col("education")), col("education"))
    made = {
        "age_group": bands.band(age, bands.AGE_GROUP, bands.AGE_GROUP_DEFAULT), "education": canonical(education, EDUCATION_LEVELS),
        "gender": canonical("gender", GENDERS), "marital_status": canonical("marital_status", MARITAL_STATUSES),
        "employment_type": canonical("employment_type", EMPLOYMENT_TYPES), "loan_type": canonical("loan_type", LOAN_TYPES),
        "annual_income": income, "log_annual_income": ln_at_least_one(income),
        "employment_stability_ratio": F.when(age > 0, col("employment_years").cast("double") / age).otherwise(F.lit(0.0)),
        "income_per_dependent": F.when(col("dependents") > 0, income / col("dependents")).otherwise(income),
        "credit_score_tier": bands.band("credit_score", bands.CREDIT_SCORE_TIER, bands.CREDIT_SCORE_TIER_DEFAULT),
        "credit_utilization": F.least(used, F.lit(1.0)),
        "utilization_bucket": bands.band(used, bands.UTILIZATION_BUCKET, bands.UTILIZATION_BUCKET_DEFAULT),
        "loan_amount": amount, "log_loan_amount": ln_at_least_one(amount),
        "term_bucket": bands.band("loan_term_months", bands.TERM_BUCKET, bands.TERM_BUCKET_DEFAULT),
        "interest_rate": rate, "rate_tier": bands.band(rate, bands.RATE_TIER, bands.RATE_TIER_DEFAULT), "emi_amount": emi,
        "is_secured": canonical("loan_type", LOAN_TYPES).isin(SECURED), "dti_ratio": F.when(income > 0, F.round(F.least(emi / (income / 12.0), F.lit(1.0)), 4)),
        "emi_to_income_ratio": F.when(income > 0, emi / (income / 12.0)), "loan_to_income_ratio": F.when(income > 0, amount / income),
        "interest_to_principal_ratio": F.when(amount > 0, interest / amount).otherwise(F.lit(0.0)),
        "total_loans": (col("existing_loans") + 1).cast("bigint"),
    }
    given = ("age", "dependents", "credit_score", "loan_term_months")
    return valid.select(
        col("application_id").alias("loan_id"), unknown("bigint").alias("credit_id"), unknown("int").alias(prep.LABEL),
        *[(made[c] if c in made else col(c) if c in given else unknown("double")).alias(c) for c in TRAINING_FEATURES])


def with_usual_values(asked: DataFrame, model: PipelineModel) -> DataFrame:
    """Fill what no request states with the values that the model's preprocessing learned for it.

    In the loans that a model learned from, a missing bureau record is a fact of
    its own.  That requests have no field for it is none, so its flag stays down.
    """
    never_said = [f.name for f in asked.schema if f.name in NOT_REQUESTED]
    fill = {c: v for stage in model.stages if isinstance(stage, prep.MedianImputerModel) for c, v in stage._state()["fill"].items()}
    return asked.withColumns({c: F.lit(float(fill[c])) for c in never_said if fill.get(c) is not None})


def encoded_serving_features(valid: DataFrame) -> DataFrame:
    """The 66 numeric model columns of validated requests: serving formulas, bands as zero-based codes
    (an unknown education counts as Bachelor), one-hot categories, and missing flags, which are 0 since defaults are filled."""
    orders = {"education": REQUEST_EDUCATION_LEVELS} | {
        name: [label for _, _, label in rules] + [last] for name, rules, last in (
            ("age_group", bands.SERVING_AGE_GROUP, bands.SERVING_AGE_GROUP_DEFAULT),
            ("credit_score_tier", bands.SERVING_CREDIT_SCORE_TIER, bands.SERVING_CREDIT_SCORE_TIER_DEFAULT),
            ("utilization_bucket", bands.SERVING_UTILIZATION_BUCKET, bands.SERVING_UTILIZATION_BUCKET_DEFAULT),
            ("term_bucket", bands.SERVING_TERM_BUCKET, bands.SERVING_TERM_BUCKET_DEFAULT),
            ("rate_tier", bands.SERVING_RATE_TIER, bands.SERVING_RATE_TIER_DEFAULT))}
    levels = {"gender": GENDERS, "marital_status": MARITAL_STATUSES, "employment_type": EMPLOYMENT_TYPES, "loan_type": LOAN_TYPES}
    code = lambda c: F.nullif(F.array_position(F.array(*[F.lit(x) for x in orders[c]]), F.col(c)), F.lit(0)) - 1
    flags = ("education", "employment_stability_ratio", "credit_score", "enquiries_last_6m", "enquiry_velocity", "interest_rate")
    return serving_features(valid).select(
        F.col("loan_id").alias("application_id"),
        *[(F.coalesce(code(c), F.lit(3)) if c == "education" else code(c) if c in orders else F.col(c)).cast("double").alias(c) for c in TRAINING_FEATURES if c not in levels],
        *[F.lit(0.0).alias(f"{c}_is_missing") for c in flags],
        *[F.coalesce(F.col(c) == level, F.lit(False)).cast("int").cast("double").alias(f"{c}_{level}") for c in levels for level in sorted(levels[c])])


def serving_features(valid: DataFrame) -> DataFrame:
    """Model-frame columns of validated requests, with the serving formulas."""
    age = F.col("age")
    income = F.col("annual_income")
    years = F.col("employment_years")
    loans = F.col("existing_loans")
    amount = F.col("loan_amount")
    term = F.col("loan_term_months")
    rate = F.col("interest_rate")
    score = F.col("credit_score")
    util = F.col("credit_utilization")
    emi = emi_expr(amount, rate, term)
    total_accounts = loans + 2
    active = loans + 1
    return valid.select(
        F.col("application_id").alias("loan_id"), F.lit(None).cast("bigint").alias("credit_id"),
        F.lit(None).cast("int").alias(prep.LABEL),
        age.alias("age"),
        bands.band(age, bands.SERVING_AGE_GROUP, bands.SERVING_AGE_GROUP_DEFAULT).alias("age_group"),
        "gender", "marital_status", F.col("dependents").alias("dependents"), "education", "employment_type",
        income.alias("annual_income"), F.log1p(income).alias("log_annual_income"),
        F.least(years / 10.0, F.lit(1.0)).alias("employment_stability_ratio"),
        (income / (F.col("dependents") + 1)).alias("income_per_dependent"),
        F.lit(2).alias("city_tier"), F.lit(3).alias("verification_score"),
        score.alias("credit_score"),
        bands.band(score, bands.SERVING_CREDIT_SCORE_TIER, bands.SERVING_CREDIT_SCORE_TIER_DEFAULT)
        .alias("credit_score_tier"),
        total_accounts.cast("int").alias("total_accounts"), active.cast("int").alias("active_accounts"),
        (active / total_accounts).alias("active_account_ratio"),
        F.lit(0).alias("overdue_30_count"), F.lit(0).alias("overdue_60_count"), F.lit(0).alias("overdue_90_count"),
        F.lit(0).alias("delinquency_severity_score"), F.lit(0).alias("has_serious_delinquency"),
        util.alias("credit_utilization"),
        bands.band(util, bands.SERVING_UTILIZATION_BUCKET, bands.SERVING_UTILIZATION_BUCKET_DEFAULT)
        .alias("utilization_bucket"),
        F.lit(1).alias("enquiries_last_6m"), F.lit(0.5).alias("enquiry_velocity"),
        F.floor(years * 12).cast("int").alias("credit_history_length_months"),
        ((score < 600) & (loans <= 1)).cast("int").alias("is_thin_file"),
        amount.alias("loan_amount"), F.log1p(amount).alias("log_loan_amount"), term.alias("loan_term_months"),
        bands.band(term, bands.SERVING_TERM_BUCKET, bands.SERVING_TERM_BUCKET_DEFAULT).alias("term_bucket"),
        rate.alias("interest_rate"),
        bands.band(rate, bands.SERVING_RATE_TIER, bands.SERVING_RATE_TIER_DEFAULT).alias("rate_tier"),
        emi.alias("emi_amount"), "loan_type", F.col("loan_type").isin(SECURED).alias("is_secured"),
        (emi / (income / 12.0)).alias("dti_ratio"),
        (emi / (income / 12.0)).alias("emi_to_income_ratio"),
        (amount / income).alias("loan_to_income_ratio"),
        (rate * term / 1200.0).alias("interest_to_principal_ratio"),
        loans.cast("bigint").alias("total_loans"),
        ((amount + 100_000.0 * loans) / income).alias("total_exposure_to_income"),
        F.least(loans, F.lit(3)).cast("bigint").alias("loan_type_diversity"),
    )


def feature_contributions(model: PipelineModel) -> tuple[Column, float]:
    """What each column of the matrix adds to the log-odds of a row, and the value that all of it is added to.

    For a linear model that value is the log-odds of a row of means, which standard
    scaling puts at zero; for boosted trees it is their mean over the training rows.
    """
    classifier, names = model.stages[-1], prep.matrix_columns(model)
    if not hasattr(classifier, "coefficients"):
        return trees.contributions(classifier, names, prep.FEATURES_VECTOR)
    coefficients = F.array(*[F.lit(float(c)) for c in classifier.coefficients.toArray()])
    return F.zip_with(vector_to_array(F.col(prep.FEATURES_VECTOR)), coefficients, lambda value, c: c * value), float(classifier.intercept)


def _reason_codes(names: list[str], contributions: Column, n: int) -> Column:
    """The ``n`` largest contributions to a row's log-odds."""
    features, labels = (F.array(*[F.lit(x) for x in texts]) for texts in (names, [label(name) for name in names]))

    def largest(given: Column, most: Column) -> Column:
        items = F.transform(given, lambda c, i: F.struct(i.alias("pos"), c.alias("c"), F.round(c, 6).alias("shap_value")))
        ordered = F.array_sort(F.filter(items, lambda x: F.abs(x["c"]) > 0.001),
                               lambda a, b: F.when(F.abs(a["shap_value"]) > F.abs(b["shap_value"]), -1)
                               .when(F.abs(a["shap_value"]) < F.abs(b["shap_value"]), 1)
                               .when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))
        return F.transform(F.slice(ordered, 1, n), lambda x: F.struct(
            features[x["pos"]].alias("feature"), labels[x["pos"]].alias("display_name"), x["shap_value"].alias("shap_value"),
            F.when(x["c"] > 0, "increases_risk").otherwise("decreases_risk").alias("direction"),
            F.when(most > 0, F.round(100.0 * F.sqrt(F.abs(x["c"]) / most), 2)).otherwise(F.lit(0.0)).alias("impact_pct")))

    return once(contributions, lambda given: once(F.array_max(F.transform(given, lambda c: F.abs(c))), lambda most: largest(given, most)))


def score_requests_frame(valid: DataFrame, model: PipelineModel, threshold: float = 0.5,
                         version: str | None = None, model_name: str | None = None, n_reasons: int = 5) -> DataFrame:
    """Score validated requests: probability, band relative to ``threshold``, reasons and installment."""
    scored = model.transform(with_usual_values(request_model_frame(valid), model))
    scored = scored.withColumn("_contributions", feature_contributions(model)[0])
    p = vector_to_array(F.col("probability"))[1]
    t = F.lit(float(threshold))
    band = _band_struct(p, 0.4 * t, t)
    reasons = _reason_codes(prep.matrix_columns(model), F.col("_contributions"), n_reasons)
    return scored.select(
        F.col("loan_id").alias("application_id"),
        F.round(p * 100.0, 2).alias("probability"), F.round(p, 6).alias("probability_raw"),
        band.alias("_b"), t.alias("optimal_threshold_used"),
        F.lit(version).cast("string").alias("model_version"), F.lit(model_name).cast("string").alias("model_name"),
        F.col("emi_amount").alias("emi"), reasons.alias("top_shap_features"),
    ).select("application_id", "probability", "probability_raw", "_b.*", "optimal_threshold_used",
             "model_version", "model_name", "emi", "top_shap_features")
