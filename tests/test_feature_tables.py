"""Features, views and scorecards of a few loans, worked out by hand. All rows are made up for the tests."""

from decimal import Decimal
from math import log

import pytest
from pyspark.sql import functions as F

from lendspark.operators import conform, explain, features, scorecards
from lendspark.plans import jobs

from .rows import table

PEOPLE = [
    {"customer_id": 1, "age": 30, "gender": " male", "marital_status": "SINGLE", "dependents": 2, "education": "phd", "employment_type": "self employed",
     "years_employed": "3.0", "annual_income": 600000, "city_tier": 1, "phone_verified": True, "updated_at": "2024-01-01 00:00:00"},
    {"customer_id": 1, "age": 29, "annual_income": 1, "updated_at": "2023-01-01 00:00:00"},
    {"customer_id": 2, "age": 0, "dependents": 0, "employment_type": "Freelance", "annual_income": 0, "phone_verified": True, "email_verified": True},
    {"customer_id": 3, "age": 61, "employment_type": "Unemployed", "years_employed": "12.2", "annual_income": 120000}]
PULLS = [
    {"credit_id": 11, "customer_id": 1, "credit_score": 750, "total_accounts": 4, "active_accounts": 1, "overdue_30_count": 1, "overdue_60_count": 2,
     "overdue_90_count": 3, "total_credit_limit": 1000, "current_balance": 300, "enquiries_last_6m": 2, "enquiries_last_12m": 4,
     "credit_history_length_months": 11, "bureau_pull_date": "2024-01-01"},
    {"credit_id": 12, "customer_id": 1, "credit_score": 650, "total_accounts": 0, "active_accounts": 0, "overdue_30_count": 1, "overdue_60_count": 0,
     "overdue_90_count": 2, "total_credit_limit": 1000, "current_balance": 1500, "enquiries_last_6m": 2, "enquiries_last_12m": 0,
     "credit_history_length_months": 12, "bureau_pull_date": "2024-06-01"},
    {"credit_id": 13, "customer_id": 99, "total_credit_limit": 0, "current_balance": 5, "enquiries_last_12m": 1}]
LOANS = [
    {"loan_id": 101, "customer_id": 1, "loan_amount": 120000, "loan_term_months": 12, "interest_rate": 10, "emi_amount": 11000, "loan_type": "home",
     "is_secured": True, "collateral_value": 240000, "dti_ratio": "0.3", "is_default": True, "risk_grade": " b"},
    {"loan_id": 102, "customer_id": 1, "loan_amount": 60000, "loan_term_months": 13, "interest_rate": "10.01", "loan_type": "Credit-card",
     "is_secured": False, "dti_ratio": "0.2", "is_default": False, "risk_grade": "A"},
    {"loan_id": 103, "customer_id": 2, "loan_amount": 1000, "loan_term_months": 61, "emi_amount": 20, "loan_type": "Gold"},
    {"loan_id": 104, "customer_id": 98, "loan_amount": 1000, "is_default": True}]


@pytest.fixture(scope="module")
def people(spark):
    return table(spark, "borrowers", {}, PEOPLE)


@pytest.fixture(scope="module")
def pulls(spark):
    return table(spark, "bureau_reports", {}, PULLS)


@pytest.fixture(scope="module")
def loans(spark):
    return table(spark, "loan_applications", {}, LOANS)


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def agree(row, **expected):
    assert {c: row[c] for c in expected} == {c: pytest.approx(v, abs=1e-12) if isinstance(v, float) else v for c, v in expected.items()}


def test_borrowers(people):
    found = by(features.demographic_features(people), "customer_id")
    assert len(found) == 3
    agree(found[1], age=30, age_group="Early_Career", gender="Male", marital_status="Single", education="PhD", employment_type="Self-Employed",
          monthly_income=50000.0, log_annual_income=log(600000), employment_stability_ratio=0.1, income_per_dependent=300000.0, verification_score=1)
    agree(found[2], age_group="Senior", log_annual_income=0.0, employment_stability_ratio=0.0, income_per_dependent=0.0, verification_score=2, gender=None)
    agree(found[3], age_group="Senior", employment_stability_ratio=0.2, income_per_dependent=120000.0, verification_score=0, dependents=None)


def test_bureau_pulls(pulls):
    found = by(features.bureau_features(pulls), "credit_id")
    agree(found[11], credit_score_tier="Excellent", active_account_ratio=0.25, delinquency_severity_score=37, has_serious_delinquency=1,
          credit_utilization=0.3, utilization_bucket="Low", enquiry_velocity=0.5, is_thin_file=1)
    agree(found[12], credit_score_tier="Fair", active_account_ratio=0.0, delinquency_severity_score=21, credit_utilization=1.0,
          utilization_bucket="Critical", enquiry_velocity=0.0, is_thin_file=0)
    agree(found[13], credit_score_tier="Very_Poor", active_account_ratio=0.0, delinquency_severity_score=None, has_serious_delinquency=0,
          credit_utilization=0.0, utilization_bucket="Critical", enquiry_velocity=None, is_thin_file=0)


def test_loans(people, loans):
    found = by(features.loan_features(loans, people), "loan_id")
    assert found.keys() == {101, 102, 103}
    agree(found[101], log_loan_amount=log(120000), term_bucket="Short", rate_tier="Prime", loan_type="Home", emi_to_income_ratio=0.22,
          loan_to_income_ratio=0.2, total_interest_payable=12000.0, interest_to_principal_ratio=0.1)
    agree(found[102], term_bucket="Medium", rate_tier="Near_Prime", loan_type="Credit Card", emi_to_income_ratio=None, loan_to_income_ratio=0.1,
          total_interest_payable=None, interest_to_principal_ratio=None)
    agree(found[103], term_bucket="Long", rate_tier="Deep_Subprime", emi_to_income_ratio=None, loan_to_income_ratio=None,
          total_interest_payable=220.0, interest_to_principal_ratio=0.22, is_default=None)


def test_views_have_a_row_for_each_pull(people, pulls, loans):
    credit = {(r.customer_id, r.credit_id): r for r in features.customer_credit_view(people, pulls).collect()}
    assert credit.keys() == {(1, 11), (1, 12), (2, None), (3, None)}
    assert (credit[1, 11].credit_utilization, credit[1, 12].credit_utilization, credit[1, 12].age) == (Decimal("0.3"), 1, 30)
    full = {(r.loan_id, r.credit_id): r for r in features.loan_full_view(people, pulls, loans).collect()}
    assert full.keys() == {(101, 11), (101, 12), (102, 11), (102, 12), (103, None)}
    assert (full[101, 12].loan_type, full[101, 12].credit_score, full[101, 12].employment_type) == ("home", 650, "self employed")


def test_training_table_has_every_feature_and_no_later_knowledge(people, pulls, loans):
    built = features.training_feature_table(people, pulls, loans)
    rows = {(r.loan_id, r.credit_id): r.asDict() for r in built.collect()}
    assert rows.keys() == {(101, 11), (101, 12), (102, 11), (102, 12), (103, None)}
    agree(rows[101, 11], is_default=1, total_loans=2, total_exposure_to_income=0.3, loan_type_diversity=2)
    agree(rows[103, None], is_default=None, total_loans=1, total_exposure_to_income=None, credit_score=None, credit_score_tier=None)
    parts = [by(features.demographic_features(people), "customer_id")[1], by(features.bureau_features(pulls), "credit_id")[12],
             by(features.loan_features(loans, people), "loan_id")[102]]
    left_out = {"customer_id", "monthly_income", "total_interest_payable", "is_default"}
    expected = {c: v for part in parts for c, v in part.items() if c not in left_out}
    agree(rows[102, 12], **expected)
    assert set(built.columns) == expected.keys() | {"is_default", *features.EXPOSURE_FEATURES} and len(built.columns) == 48
    latest = features.training_feature_table(people, pulls, loans, latest_pull_only=True)
    assert {(r.loan_id, r.credit_id) for r in latest.collect()} == {(101, 12), (102, 12), (103, None)}


def test_affordability(people, loans):
    found = by(scorecards.affordability_ratios(people, loans), "loan_id")
    assert found == {101: {"loan_id": 101, "is_secured_derived": True, "dti": 0.22, "ltv": 0.5},
                     102: {"loan_id": 102, "is_secured_derived": False, "dti": None, "ltv": 0.0},
                     103: {"loan_id": 103, "is_secured_derived": True, "dti": None, "ltv": None}}


def test_additive_scorecard(people, pulls, loans):
    found = {r.loan_id: r.probability for r in scorecards.additive_scorecard(people, pulls, loans).collect()}
    score = 0.35 * (1 - 350 / 600)
    assert found == {101: pytest.approx(score + 0.06 + 0.02 + 0.02), 102: pytest.approx(score + 0.04 + 0.02 + 0.07), 103: None}


def test_contributions_are_relative_to_the_mean_and_add_up(people, pulls, loans):
    rows = explain.linear_contributions(people, pulls, loans).collect()
    found = {(r.loan_id, r.feature): r.contribution for r in rows}
    assert len(rows) == len(found) == 14
    dti, product = 0.8 * 0.05 / 0.15, 0.35 * (0.4 + 0.3) / 2
    assert [found[101, c] for c in ("score", "dti", "income", "product", "age")] == pytest.approx([0, dti, 0, -product, 0])
    logits = {r.loan_id: r.logit for r in scorecards.logit_scorecard(people, pulls, loans).where("logit is not null").collect()}
    for loan, logit in logits.items():
        assert sum(v for (of, _), v in found.items() if of == loan) == pytest.approx(logit - sum(logits.values()) / 2, abs=1e-9)


def test_calibration(spark):
    scored = spark.createDataFrame([(1, 0.0, 0.5), (2, log(3), 0.75), (3, None, None)], "loan_id long, logit double, probability double")
    shift = log(0.17 / 0.83) - log(0.625 / 0.375)
    once = {r.loan_id: r.calibrated_logit for r in scorecards.calibrate_base_rate(scored).collect()}
    assert once == {1: pytest.approx(shift), 2: pytest.approx(log(3) + shift)}
    met = scorecards.calibrate_to_target_rate(scored, 0.3).agg(F.avg("calibrated_probability"), F.count("*")).first()
    assert tuple(met) == (pytest.approx(0.3, abs=1e-9), 2)


def test_grades_are_compared_with_the_stored_ones(spark, loans):
    scored = spark.createDataFrame([(101, 0.08), (102, 0.0799), (103, 0.55), (104, None)], "loan_id long, probability double")
    found = {r.loan_id: (r.grade, r.grade_matches) for r in scorecards.risk_grade(scored, loans).collect()}
    assert found == {101: ("B", True), 102: ("A", True), 103: ("F", None), 104: (None, None)}


def test_masked_values_follow_from_the_key(spark):
    rows = spark.range(40000).select("id", F.when(F.col("id") % 10 > 0, F.col("id")).alias("value"))
    masked = scorecards.mask_column(rows, "value", 0.2, "id", condition=F.col("id") % 2 == 0)
    gone = {r.id for r in masked.where("value is null and id % 10 > 0").collect()}
    assert all(i % 2 == 0 for i in gone) and len(gone) / 16000 == pytest.approx(0.2, abs=0.01)
    again = scorecards.mask_column(rows.repartition(7), "value", 0.2, "id", condition=F.col("id") % 2 == 0)
    assert {r.id for r in again.where("value is null and id % 10 > 0").collect()} == gone
    assert masked.where("value <> id").count() == 0 and masked.where("value is null and id % 10 = 0").count() == 4000


def test_curated_tables(spark, people, pulls, loans, tmp_path):
    stored = {"borrowers": people.unionAll(people.where("customer_id = 3")), "bureau_reports": pulls, "loan_applications": loans,
              "repayment_history": table(spark, "repayment_history", {"repayment_id": 1}, [{"payment_method": "auto debit"}, {"payment_method": " card "}])}
    for name, rows in stored.items():
        rows.write.parquet(f"{tmp_path}/raw/{name}.parquet")
    for _ in range(2):
        counts = jobs.ingest_lending_tables(spark, f"{tmp_path}/raw", f"{tmp_path}/curated").collect()
        assert {tuple(r) for r in counts} == {("borrowers", 5, 4), ("bureau_reports", 3, 3), ("loan_applications", 4, 4), ("repayment_history", 2, 2)}
    read = lambda name: spark.read.parquet(f"{tmp_path}/curated/{name}")
    first = read("borrowers").where("customer_id = 1 and age = 30").first()
    assert (first.employment_type, first.gender, first.monthly_income) == ("Self-Employed", "Male", 50000)
    assert {r.credit_id: r.credit_utilization for r in read("bureau_reports").collect()} == {11: Decimal("0.3"), 12: 1, 13: 0}
    assert {r.payment_method for r in read("repayment_history").collect()} == {"Auto-Debit", "card"}


def test_utilization_is_unknown_without_a_balance_or_limit(spark):
    rows = table(spark, "bureau_reports", {}, [{"credit_id": 1, "current_balance": 5}, {"credit_id": 2, "total_credit_limit": 5}])
    assert [r[0] for r in rows.select(conform.credit_utilization()).collect()] == [None, None]
