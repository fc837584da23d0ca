"""Worked values of the corrected operators, saved state across calls, and request scoring."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from lendspark.models import preprocessing as prep
from lendspark.models import serving
from lendspark.operators import borrowers, explain, features, metrics, repayment, requests
from lendspark.plans import modelling, scoring
from lendspark.sources.schemas import BORROWERS, BUREAU_REPORTS, LOAN_APPLICATIONS, REPAYMENT_HISTORY
from lendspark.sources.tables import LendingTables


def rows_of(spark, schema, *rows):
    """Rows with the named fields set and the others null."""
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_mean_payment_is_rounded_half_up_from_exact_sums(spark):
    paid = [Decimal("63104.87"), Decimal("63104.88")]  # mean 63104.875
    history = rows_of(spark, REPAYMENT_HISTORY, *[
        {"repayment_id": i, "loan_id": 1, "customer_id": 1, "installment_number": i, "due_date": dt.date(2024, i + 1, 1),
         "amount_due": p, "amount_paid": p} for i, p in enumerate(paid)])
    assert float(repayment.repayment_behaviour(history).first().avg_payment_amount) == 63104.88


def test_median_of_integers_may_lie_between_two(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    filled = prep.MedianImputer(inputCols=["x"]).fit(df).transform(df)
    assert sorted(r.x for r in filled.collect()) == [1.0, 1.5, 2.0]


def test_ranking_metrics_of_no_scores_are_null(spark):
    none = spark.createDataFrame([], "score double, label int")
    assert tuple(metrics.auc_gini(none).first()) == (0, 0, None, None)
    assert metrics.average_precision(none).first()[0] is None
    assert tuple(metrics.approx_auc(none).first()) == (0, 0, None)


def test_importance_shares_cover_every_positive_feature(spark):
    names = [f"f{i}" for i in range(12)]
    wide = spark.createDataFrame([tuple(range(13))], ", ".join(f"{c} int" for c in ["loan_id", *names]))
    found = explain.importance_explanations(wide, "loan_id", dict.fromkeys(names, 1.0) | {"f0": 0.0}).collect()
    assert len(found) == 11 and {r.importance_pct for r in found} == {9.09}


def test_merging_borrowers_twice_changes_nothing(spark, tmp_path):
    old = {"customer_id": 1, "age": 30, "created_at": dt.datetime(2024, 1, 1)}
    new = old | {"age": 31, "updated_at": dt.datetime(2024, 6, 1)}
    for incoming in ([old], [new, old], [new], [old]):
        merged = borrowers.upsert_current_borrowers(spark, rows_of(spark, BORROWERS, *incoming), str(tmp_path))
    assert [r.age for r in merged.collect()] == [31]


def test_request_and_loan_with_the_same_facts_get_the_same_features(spark):
    request = {"application_id": 1, "channel": "api", "age": "40", "gender": " male", "education": "Master", "marital_status": "Married",
               "dependents": "2", "employment_type": "Salaried", "employment_years": "10", "annual_income": "1200000", "credit_score": "710",
               "credit_utilization": "45", "existing_loans": "0", "loan_type": "Home", "loan_amount": "500000", "loan_term_months": "60",
               "interest_rate": "12"}
    raw = spark.createDataFrame([tuple(request.values())], ", ".join(f"{c} {'long' if c == 'application_id' else 'string'}" for c in request))
    asked = serving.request_model_frame(requests.validate_score_requests(raw).where("is_valid"))
    emi = asked.first().emi_amount
    loan = features.model_frame(
        rows_of(spark, BORROWERS, {"customer_id": 1, "age": 40, "gender": "Male", "education": "Master", "marital_status": "Married", "dependents": 2,
                                   "employment_type": "Salaried", "years_employed": Decimal("10.0"), "annual_income": Decimal("1200000.00"),
                                   "created_at": dt.datetime(2024, 1, 1)}),
        rows_of(spark, BUREAU_REPORTS, {"credit_id": 1, "customer_id": 1, "credit_score": 710, "total_credit_limit": Decimal("100.00"),
                                        "current_balance": Decimal("45.00")}),
        rows_of(spark, LOAN_APPLICATIONS, {"loan_id": 1, "customer_id": 1, "loan_amount": Decimal("500000.00"), "loan_term_months": 60,
                                           "interest_rate": Decimal("12.00"), "emi_amount": Decimal(str(round(emi, 2))), "loan_type": "Home",
                                           "dti_ratio": Decimal(str(round(emi / 100_000, 4))),
                                           "is_secured": True, "application_date": dt.date(2024, 1, 1)}), labelled_only=False)
    asked, loan = (prep.OrdinalEncoder().transform(df).first().asDict() for df in (asked, loan))
    unsaid = {"loan_id", "credit_id", "is_default"}
    for name, value in asked.items():
        if value is not None and name not in unsaid:
            assert loan[name] == (pytest.approx(value, rel=1e-4) if isinstance(value, float) else value), name
    assert min(asked[c] for c in prep.ORDINAL) >= 0


def test_serving_features_are_66_numbers(spark, book):
    encoded = scoring.serving_application_features(spark, book)
    assert len(encoded.columns) == 67
    assert all(v is not None and v >= 0 for r in encoded.drop("application_id").collect() for v in r)


def test_pinned_versions_have_their_own_models(spark, data_dir, quick_fits):
    book = os.path.join(data_dir, "sf0.001")
    first, second = (scoring.score_with_model_version(spark, book, v) for v in ("v1", "v5"))  # both logistic
    first, second = ({r.application_id: r for r in scored.select("application_id", "probability_raw", "optimal_threshold_used").collect()}
                     for scored in (first, second))
    assert first.keys() == second.keys() and any(first[i].probability_raw != second[i].probability_raw for i in first)
    assert {r.optimal_threshold_used for r in first.values()} == {0.47}
    assert modelling.store_for(spark, book).versions().count() == 0
