"""Risk features of borrowers, bureau pulls and loans, and the feature tables.

Feature groups are computed at their natural grain (customer, pull, loan) and
joined on ``customer_id`` only at the end.  Customer-grain aggregates are
computed from loans *before* joining them to borrowers, so the business
account that owns a tenth of all loans is pre-aggregated (partial
aggregation) instead of being fanned out through a join; where loans do meet
their customers, ``join_customers`` spreads large accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.numeric import ln_at_least_one, ratio_if_positive
from ..functions.text import canonical
from ..sources.schemas import EDUCATION_LEVELS, EMPLOYMENT_TYPES, GENDERS, LOAN_TYPES, MARITAL_STATUSES
from .borrowers import current_borrowers, latest_bureau_pull
from .conform import credit_utilization
from .joins import join_customers

AS_OF = dt.date(2025, 6, 30)


def demographic_features(borrowers: DataFrame, *, already_current: bool = False) -> DataFrame:
    """One row per current borrower with the demographic risk features."""
    cur = borrowers if already_current else current_borrowers(borrowers)
    income = F.col("annual_income").cast("double")
    age = F.col("age")
    deps = F.col("dependents")
    verified = (F.when(F.col("phone_verified"), 1).otherwise(0)
                + F.when(F.col("email_verified"), 1).otherwise(0))
    return cur.select(
        "customer_id",
        age.alias("age"),
        bands.band(age, bands.AGE_GROUP, bands.AGE_GROUP_DEFAULT).alias("age_group"),
        canonical("gender", GENDERS).alias("gender"),
        canonical("marital_status", MARITAL_STATUSES).alias("marital_status"),
        deps.alias("dependents"),
        canonical("education", EDUCATION_LEVELS).alias("education"),
        canonical("employment_type", EMPLOYMENT_TYPES).alias("employment_type"),
        income.alias("annual_income"),
        (income / 12.0).alias("monthly_income"),
        ln_at_least_one(income).alias("log_annual_income"),
        F.when(age > 0, F.col("years_employed").cast("double") / age).otherwise(F.lit(0.0))
        .alias("employment_stability_ratio"),
        F.when(deps > 0, income / deps).otherwise(income).alias("income_per_dependent"),
        F.col("city_tier"),
        verified.cast("int").alias("verification_score"),
    )


def bureau_features(bureau: DataFrame) -> DataFrame:
    """One row per bureau pull with score tier, ratios, delinquency, utilization and velocity."""
    limit = F.col("total_credit_limit").cast("double")
    balance = F.col("current_balance").cast("double")
    raw_ratio = F.when(limit > 0, balance / limit)
    utilization = (F.when(limit > 0, F.when(balance.isNull(), F.lit(None))
                          .otherwise(F.least(balance / limit, F.lit(1.0))))
                   .otherwise(F.lit(0.0)))
    e6, e12 = F.col("enquiries_last_6m"), F.col("enquiries_last_12m")
    return bureau.select(
        "credit_id", "customer_id", "credit_score",
        bands.band("credit_score", bands.CREDIT_SCORE_TIER, bands.CREDIT_SCORE_TIER_DEFAULT).alias("credit_score_tier"),
        "total_accounts", "active_accounts",
        ratio_if_positive("active_accounts", "total_accounts", 0.0).alias("active_account_ratio"),
        "overdue_30_count", "overdue_60_count", "overdue_90_count",
        (F.col("overdue_30_count") + 3 * F.col("overdue_60_count") + 10 * F.col("overdue_90_count"))
        .cast("int").alias("delinquency_severity_score"),
        F.when(F.col("overdue_90_count") > 0, 1).otherwise(0).cast("int").alias("has_serious_delinquency"),
        utilization.cast("double").alias("credit_utilization"),
        bands.band(raw_ratio, bands.UTILIZATION_BUCKET, bands.UTILIZATION_BUCKET_DEFAULT).alias("utilization_bucket"),
        "enquiries_last_6m",
        F.when(e12 > 0, e6.cast("double") / e12).otherwise(F.lit(0.0)).alias("enquiry_velocity"),
        "credit_history_length_months",
        F.when(F.col("credit_history_length_months") < 12, 1).otherwise(0).cast("int").alias("is_thin_file"),
    )


def _loan_columns(loans: DataFrame) -> DataFrame:
    return loans.select(
        "loan_id", "customer_id",
        F.col("loan_amount").cast("double").alias("loan_amount"),
        "loan_term_months",
        F.col("interest_rate").cast("double").alias("interest_rate"),
        F.col("emi_amount").cast("double").alias("emi_amount"),
        canonical("loan_type", LOAN_TYPES).alias("loan_type"),
        "is_secured",
        F.col("dti_ratio").cast("double").alias("dti_ratio"),
        "is_default",
    )


def _derived_loan_columns(income: str) -> dict[str, Column]:
    """Features of a loan that follow from its own columns and the borrower's yearly income."""
    amount, term, emi = F.col("loan_amount"), F.col("loan_term_months"), F.col("emi_amount")
    interest = emi * term - amount
    return {
        "log_loan_amount": ln_at_least_one(amount),
        "term_bucket": bands.band(term, bands.TERM_BUCKET, bands.TERM_BUCKET_DEFAULT),
        "rate_tier": bands.band("interest_rate", bands.RATE_TIER, bands.RATE_TIER_DEFAULT),
        "emi_to_income_ratio": F.when(F.col(income) > 0, emi / (F.col(income) / 12.0)),
        "loan_to_income_ratio": ratio_if_positive(amount, income),
        "total_interest_payable": interest,
        "interest_to_principal_ratio": F.when(amount > 0, interest / amount).otherwise(F.lit(0.0)),
    }


def loan_features(loans: DataFrame, borrowers: DataFrame, *, already_current: bool = False) -> DataFrame:
    """One row per loan whose customer is a current borrower, with the loan features."""
    cur = borrowers if already_current else current_borrowers(borrowers)
    income = cur.select("customer_id", F.col("annual_income").cast("double").alias("_income"))
    base = join_customers(_loan_columns(loans), income).withColumns(_derived_loan_columns("_income"))
    return base.select(
        "loan_id", "customer_id", "loan_amount", "log_loan_amount", "loan_term_months", "term_bucket",
        "interest_rate", "rate_tier", "emi_amount", "loan_type", "is_secured", "dti_ratio", "emi_to_income_ratio",
        "loan_to_income_ratio", "total_interest_payable", "interest_to_principal_ratio", "is_default")


def customer_loan_aggregates(loans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per-customer loan aggregates, computed on the loan table alone (partial aggregation)."""
    as_of_col = F.lit(as_of).cast("date")
    return (loans
            .select("customer_id", "loan_amount", "application_date", "is_default",
                    canonical("loan_type", LOAN_TYPES).alias("_type"))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("_loans"),
                 F.sum(F.col("loan_amount").cast("double")).alias("_exposure"),
                 F.avg(F.col("loan_amount").cast("double")).alias("_avg_amount"),
                 F.count_distinct("_type").alias("_diversity"),
                 F.count_if(F.col("is_default")).alias("_defaults"),
                 F.min("application_date").alias("_first_loan"),
                 F.count_if(F.col("application_date") >= F.add_months(as_of_col, -12)).alias("_recent")))


def customer_exposure(borrowers: DataFrame, loans: DataFrame, *, as_of: dt.date = AS_OF,
                      already_current: bool = False) -> DataFrame:
    """One row per current borrower with exposure, diversity, default history and loan velocity."""
    cur = borrowers if already_current else current_borrowers(borrowers)
    income = F.col("annual_income").cast("double")
    agg = customer_loan_aggregates(loans, as_of)
    joined = cur.select("customer_id", "annual_income").join(agg, "customer_id", "left")
    as_of_col = F.lit(as_of).cast("date")
    first = F.col("_first_loan")
    months = ((F.year(as_of_col) - F.year(first)) * 12 + F.month(as_of_col) - F.month(first)
              - F.when(F.dayofmonth(as_of_col) < F.dayofmonth(first), 1).otherwise(0))
    loans_n = F.coalesce(F.col("_loans"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        loans_n.alias("total_loans"),
        F.col("_exposure").alias("total_loan_exposure"),
        F.when(income > 0, F.col("_exposure") / income).alias("total_exposure_to_income"),
        F.round(F.col("_avg_amount"), 2).alias("avg_loan_amount"),
        F.coalesce(F.col("_diversity"), F.lit(0)).cast("bigint").alias("loan_type_diversity"),
        F.coalesce(F.col("_defaults"), F.lit(0)).cast("bigint").alias("past_defaults"),
        F.when(loans_n > 0, F.round(F.col("_defaults") / loans_n, 4)).alias("historical_default_rate"),
        F.pmod(months, F.lit(12)).cast("int").alias("months_since_first_loan"),
        months.cast("int").alias("total_months_since_first_loan"),
        F.coalesce(F.col("_recent"), F.lit(0)).cast("bigint").alias("loans_last_12_months"),
    )


EXPOSURE_FEATURES = ["total_loans", "total_exposure_to_income", "loan_type_diversity"]
TRAINING_FEATURES = [
    "age", "age_group", "gender", "marital_status", "dependents", "education", "employment_type",
    "annual_income", "log_annual_income", "employment_stability_ratio", "income_per_dependent",
    "city_tier", "verification_score",
    "credit_score", "credit_score_tier", "total_accounts", "active_accounts", "active_account_ratio",
    "overdue_30_count", "overdue_60_count", "overdue_90_count", "delinquency_severity_score",
    "has_serious_delinquency", "credit_utilization", "utilization_bucket", "enquiries_last_6m",
    "enquiry_velocity", "credit_history_length_months", "is_thin_file",
    "loan_amount", "log_loan_amount", "loan_term_months", "term_bucket", "interest_rate", "rate_tier",
    "emi_amount", "loan_type", "is_secured", "dti_ratio", "emi_to_income_ratio", "loan_to_income_ratio",
    "interest_to_principal_ratio",
    *EXPOSURE_FEATURES,
]


def training_feature_table(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame, *,
                           latest_pull_only: bool = False, as_of: dt.date = AS_OF) -> DataFrame:
    """Leakage-free per-loan training table (loan, demographic, bureau and exposure features).

    Loans are inner-joined to current borrowers and left-joined to every
    bureau pull of the customer (one row per loan and pull), or to the latest
    pull only when ``latest_pull_only`` is set.  ``is_default`` becomes 0/1.
    """
    cur = current_borrowers(borrowers)
    demo = demographic_features(cur, already_current=True).drop("monthly_income")
    expo = customer_exposure(cur, loans, as_of=as_of, already_current=True).select(
        "customer_id", *EXPOSURE_FEATURES)
    pulls = latest_bureau_pull(bureau) if latest_pull_only else bureau
    bur = bureau_features(pulls)
    # Customer-grain parts are joined together first (one or two rows per key),
    # then the loan table meets them in a single join on customer_id.
    customer_side = demo.join(expo, "customer_id", "left").join(bur, "customer_id", "left")
    joined = join_customers(_loan_columns(loans), customer_side).withColumns(_derived_loan_columns("annual_income"))
    return joined.select("loan_id", "credit_id",
                         F.col("is_default").cast("int").alias("is_default"),
                         *TRAINING_FEATURES)


def dated_model_frame(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame, pulls: DataFrame) -> DataFrame:
    """Labelled loans with their year and the bureau pull that was known at their application.

    ``pulls`` gives the ``credit_id`` of each ``loan_id``, or null.  The
    exposure columns are left out, as they count later loans.
    """
    demo = demographic_features(borrowers).drop("monthly_income")
    labelled = loans.where(F.col("is_default").isNotNull())
    joined = join_customers(_loan_columns(labelled), demo).withColumns(_derived_loan_columns("annual_income")).drop("customer_id")
    known = pulls.select("loan_id", "credit_id").join(bureau_features(bureau).drop("customer_id"), "credit_id", "left")
    years = labelled.select("loan_id", F.year("application_date").alias("year"))
    return joined.join(years, "loan_id").join(known, "loan_id", "left").select(
        "year", "loan_id", "credit_id", F.col("is_default").cast("int").alias("is_default"),
        *[c for c in TRAINING_FEATURES if c not in EXPOSURE_FEATURES])


def model_frame(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame, *,
                labelled_only: bool = True, as_of: dt.date = AS_OF) -> DataFrame:
    """The modelling rows: one row per loan with its latest bureau pull, labelled loans only."""
    table = training_feature_table(borrowers, bureau, loans, latest_pull_only=True, as_of=as_of)
    return table.where(F.col("is_default").isNotNull()) if labelled_only else table


def customer_credit_view(borrowers: DataFrame, bureau: DataFrame) -> DataFrame:
    """Every current borrower with each of its bureau pulls (NULL bureau columns when none)."""
    cur = current_borrowers(borrowers).select("customer_id", "age", "annual_income", "employment_type")
    pulls = bureau.select("customer_id", "credit_id", "credit_score", "total_accounts", "active_accounts",
                          "overdue_30_count", "overdue_60_count", "overdue_90_count",
                          credit_utilization().alias("credit_utilization"),
                          "enquiries_last_6m", "credit_history_length_months")
    return cur.join(pulls, "customer_id", "left").select(
        "customer_id", "credit_id", "age", "annual_income", "employment_type", "credit_score",
        "total_accounts", "active_accounts", "overdue_30_count", "overdue_60_count", "overdue_90_count",
        "credit_utilization", "enquiries_last_6m", "credit_history_length_months")


def loan_full_view(borrowers: DataFrame, bureau: DataFrame, loans: DataFrame) -> DataFrame:
    """Each loan with borrower context and every bureau pull of its customer."""
    cur = current_borrowers(borrowers).select("customer_id", "age", "employment_type", "annual_income", "city_tier")
    pulls = bureau.select("customer_id", "credit_id", "credit_score",
                          credit_utilization().alias("credit_utilization"), "overdue_90_count")
    customer_side = cur.join(pulls, "customer_id", "left")
    joined = join_customers(loans, customer_side)
    return joined.select("loan_id", "credit_id", "customer_id", "loan_amount", "loan_type", "status",
                         "is_default", "age", "employment_type", "annual_income", "city_tier",
                         "credit_score", "credit_utilization", "overdue_90_count")
