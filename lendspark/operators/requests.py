"""Validation of incoming scoring requests.

Every field arrives as text.  Coercion, defaults, bounds and choice checks
are one projection per request (no shuffle); only the removal of redelivered
copies groups by ``application_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trimmed
from ..sources.schemas import EMPLOYMENT_TYPES, GENDERS, LOAN_TYPES, MARITAL_STATUSES, REQUEST_EDUCATION_LEVELS

INTEGER_FIELDS = ["age", "dependents", "credit_score", "existing_loans", "loan_term_months"]
DECIMAL_FIELDS = ["employment_years", "annual_income", "credit_utilization", "loan_amount", "interest_rate"]
TEXT_FIELDS = ["gender", "education", "marital_status", "employment_type", "loan_type"]

# Defaults of optional fields; every other field is required.
DEFAULTS = {"dependents": 0, "credit_utilization": 40.0, "existing_loans": 1, "loan_term_months": 36,
            "interest_rate": 12.0}

# Inclusive bounds of the numeric fields.
BOUNDS = {
    "age": (18, 70), "dependents": (0, 10), "employment_years": (0, 40),
    "annual_income": (50_000, 50_000_000), "credit_score": (300, 900), "credit_utilization": (0, 100),
    "existing_loans": (0, 20), "loan_amount": (10_000, 50_000_000), "loan_term_months": (3, 360),
    "interest_rate": (1, 40),
}

# Choices checked for requests from the application form.
CHOICES = {"gender": GENDERS, "education": REQUEST_EDUCATION_LEVELS, "marital_status": MARITAL_STATUSES,
           "employment_type": EMPLOYMENT_TYPES, "loan_type": LOAN_TYPES}

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

OUTPUT_COLUMNS = ["application_id", "is_valid", "errors", "age", "dependents", "employment_years", "annual_income",
                  "credit_score", "credit_utilization", "existing_loans", "loan_amount", "loan_term_months",
                  "interest_rate", "gender", "education", "marital_status", "employment_type", "loan_type"]


def _numeric_field(name: str, integer: bool) -> tuple[Column, Column]:
    """(typed value, error) of one numeric field."""
    text = trimmed(name)
    pattern = INTEGER_PATTERN if integer else DECIMAL_PATTERN
    target = "int" if integer else "double"
    parsed = text.try_cast(target)
    well_formed = text.rlike(pattern)
    if name in DEFAULTS:
        value = F.when(text.isNull(), F.lit(DEFAULTS[name]).cast(target)).otherwise(parsed)
        missing = F.lit(False)
    else:
        value = parsed
        missing = text.isNull()
    lo, hi = BOUNDS[name]
    error = (F.when(missing, F.lit(f"{name}:missing"))
             .when(text.isNotNull() & ~well_formed, F.lit(f"{name}:not_a_number"))
             .when(value.isNull() | ~value.between(lo, hi), F.lit(f"{name}:out_of_range")))  # null: too long for the type
    return F.when(error.isNull(), value), error


def _text_field(name: str, form: Column) -> tuple[Column, Column]:
    text = trimmed(name)
    error = (F.when(text.isNull(), F.lit(f"{name}:missing"))
             .when(form & ~text.isin(CHOICES[name]), F.lit(f"{name}:not_a_choice")))
    return F.when(error.isNull(), text), error


def validated_columns(channel: str = "channel") -> list[Column]:
    """Typed values, ``errors`` and ``is_valid`` of a raw request row (no de-duplication)."""
    form = trimmed(channel) == "form"
    values, errors = {}, []
    for name in INTEGER_FIELDS + DECIMAL_FIELDS:
        values[name], err = _numeric_field(name, name in INTEGER_FIELDS)
        errors.append(err)
    for name in TEXT_FIELDS:
        values[name], err = _text_field(name, form)
        errors.append(err)
    errs = F.array_sort(F.array_compact(F.array(*errors)))
    return ([F.col("application_id"), (F.size(errs) == 0).alias("is_valid"), errs.alias("errors")]
            + [values[c].alias(c) for c in OUTPUT_COLUMNS[3:]])


def validate_requests_rows(requests: DataFrame, keep: tuple = ()) -> DataFrame:
    """Validate each row as it is (used by the streaming job after its own de-duplication)."""
    return requests.select(*validated_columns(), *keep)


def validate_score_requests(requests: DataFrame, keep: tuple = ()) -> DataFrame:
    """One validated row per distinct ``application_id`` (copies are identical)."""
    return validate_requests_rows(requests.dropDuplicates(["application_id"]), keep)


def split_requests(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests, rejected requests with their errors)."""
    return validated.where(F.col("is_valid")), validated.where(~F.col("is_valid"))


def write_validated_requests(validated: DataFrame, out_dir: str) -> None:
    valid, rejected = split_requests(validated)
    valid.drop("errors").write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/valid")
    rejected.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/rejected")


def rejection_reasons_by_channel(requests: DataFrame) -> DataFrame:
    """Rejected requests per (channel, error) and their share of the channel's distinct requests."""
    v = validate_score_requests(requests, keep=(trimmed("channel").alias("channel"),))
    per_channel = v.groupBy("channel").agg(F.count(F.lit(1)).alias("_requests"))
    errs = v.where(~F.col("is_valid")).select("channel", "application_id", F.explode("errors").alias("error"))
    counts = errs.groupBy("channel", "error").agg(F.count_distinct("application_id").alias("requests"))
    return counts.join(per_channel, "channel", "inner").select(
        "channel", "error", F.col("requests").cast("bigint"),
        F.round(F.col("requests") / F.col("_requests"), 4).alias("share"))
