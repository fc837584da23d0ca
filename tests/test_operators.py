"""Hand-computed cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendspark.functions import bands
from lendspark.functions.numeric import emi
from lendspark.functions.text import canonical
from lendspark.models import preprocessing as prep
from lendspark.operators import explain, features, metrics, repayment, requests
from lendspark.sources.schemas import REPAYMENT_HISTORY, SCORE_REQUESTS


def test_bands_and_null_goes_last(spark):
    df = spark.createDataFrame([(25, 549, 10.0), (26, 550, 10.01), (61, 750, None), (None, None, None)],
                               "age int, score int, rate double")
    out = df.select(bands.band("age", bands.AGE_GROUP, bands.AGE_GROUP_DEFAULT).alias("a"),
                    bands.band("score", bands.CREDIT_SCORE_TIER, bands.CREDIT_SCORE_TIER_DEFAULT).alias("s"),
                    bands.band("rate", bands.RATE_TIER, bands.RATE_TIER_DEFAULT).alias("r")).collect()
    assert [r.a for r in out] == ["Young", "Early_Career", "Senior", "Senior"]
    assert [r.s for r in out] == ["Very_Poor", "Poor", "Excellent", "Very_Poor"]
    assert [r.r for r in out] == ["Prime", "Near_Prime", "Deep_Subprime", "Deep_Subprime"]


def test_canonical_text(spark):
    df = spark.createDataFrame([(" self employed",), ("SALARIED  ",), ("Gig worker ",), (None,)], "e string")
    out = [r[0] for r in df.select(canonical("e", ["Salaried", "Self-Employed"])).collect()]
    assert out == ["Self-Employed", "Salaried", "Gig worker", None]


def test_emi(spark):
    df = spark.createDataFrame([(500000.0, 12.0, 36), (1200.0, 0.0, 12), (1000.0, None, 12)], "p double, r double, n int")
    assert [r[0] for r in df.select(emi("p", "r", "n")).collect()] == [16607.15, 100.0, None]


def _installments(spark, dpds, loan_id=1):
    rows = []
    for i, d in enumerate(dpds, start=1):
        due = dt.date(2024, 1, 1) + dt.timedelta(days=30 * i)
        rows.append((loan_id * 100 + i, loan_id, 7, i, due, due + dt.timedelta(days=d), Decimal("100.00"),
                     Decimal("100.00"), d, d > 0, False, Decimal("0.00"), None, None, "Auto-Debit",
                     dt.datetime(2024, 1, 1)))
    return rows


def test_repayment_behaviour_windows_and_streak(spark):
    rows = _installments(spark, [0, 10, 20, 0, 30, 40, 95])
    rows.append(rows[-1])  # a redelivered copy counts once
    df = spark.createDataFrame(rows, REPAYMENT_HISTORY)
    b = repayment.repayment_behaviour(df).first()
    assert b.total_installments_due == 7 and b.late_payment_count == 5
    assert b.late_payment_ratio == pytest.approx(0.7143) and b.avg_dpd == pytest.approx(27.86)
    assert b.std_dpd == pytest.approx(33.15) and b.max_dpd == 95
    w = repayment.recent_repayment_windows(df).first()
    assert (w.avg_dpd_last_3, w.late_count_last_3) == (55.0, 3)
    assert (w.avg_dpd_last_6, w.late_count_last_6) == (32.5, 5)
    assert w.dpd_trend_3v6 == 45.0
    s = repayment.longest_late_streak(df).first()
    assert (s.max_consecutive_late_payments, s.streak_start) == (3, 5)


def test_single_on_time_installment_gives_nulls(spark):
    df = spark.createDataFrame(_installments(spark, [0]), REPAYMENT_HISTORY)
    b = repayment.repayment_behaviour(df).first()
    assert b.std_dpd is None
    assert repayment.recent_repayment_windows(df).first().dpd_trend_3v6 is None
    assert repayment.longest_late_streak(df).count() == 0


def test_schedule_clamps_month_end(spark):
    loans = spark.createDataFrame([(1, 1000.0, 0.0, 3, dt.date(2024, 1, 31))],
                                  "loan_id long, loan_amount double, interest_rate double, loan_term_months int, "
                                  "application_date date")
    due = [r.due_date for r in repayment.installment_schedule(loans).orderBy("installment_number").collect()]
    assert due == [dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]


def test_customer_exposure_months_and_empty_customer(spark):
    borrowers = spark.createDataFrame(
        [(1, 40, 1200000.0, dt.datetime(2020, 1, 1)), (2, 30, 600000.0, dt.datetime(2020, 1, 1))],
        "customer_id long, age int, annual_income double, created_at timestamp_ntz"
    ).withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    loans = spark.createDataFrame([(10, 1, 100000.0, dt.date(2023, 1, 31), True, "Personal")],
                                  "loan_id long, customer_id long, loan_amount double, application_date date, "
                                  "is_default boolean, loan_type string")
    out = {r.customer_id: r for r in features.customer_exposure(borrowers.select(
        "customer_id", "age", "annual_income", "created_at", "updated_at"), loans, as_of=dt.date(2025, 7, 1),
        already_current=True).collect()}
    assert (out[1].months_since_first_loan, out[1].total_months_since_first_loan) == (5, 29)
    assert out[2].total_loans == 0 and out[2].total_loan_exposure is None and out[2].historical_default_rate is None


SCORES = [(0.1, 0), (0.35, 1), (0.4, 0), (0.8, 1)]


def test_ranking_metrics_small_case(spark):
    s = spark.createDataFrame(SCORES, "score double, label int")
    auc = metrics.auc_gini(s).first()
    assert (auc.auc, auc.gini) == (0.75, 0.5)
    assert metrics.average_precision(s).first()[0] == pytest.approx(0.8333, abs=1e-4)
    assert metrics.ks_statistic(s).first().ks == 0.5
    assert metrics.approx_auc(s).first().auc_estimate == pytest.approx(0.75)


def test_auc_with_tied_scores_is_half(spark):
    s = spark.createDataFrame([(0.5, 0), (0.5, 1), (0.5, 1), (0.5, 0)], "score double, label int")
    assert metrics.auc_gini(s).first().auc == 0.5


def test_reason_codes_small_case(spark):
    wide = spark.createDataFrame([(1, 0.4, -0.1, 0.0005)], "loan_id long, a double, b_6m double, c double")
    out = explain.reason_codes_from_wide(wide, "loan_id", ["a", "b_6m", "c"]).orderBy("rank").collect()
    assert [r.impact_pct for r in out] == [100.0, 50.0]
    assert [r.display_name for r in out] == ["A", "B 6M"]


def test_display_names(spark):
    df = spark.createDataFrame([("credit_score_is_missing",), ("loan_type_Credit Card",), ("avg_dpd_last_6m",)], "f string")
    assert [r[0] for r in df.select(explain.display_name(F.col("f"))).collect()] == \
        ["Credit Score (Missing)", "Loan Type: Credit Card", "Avg Dpd Last 6M"]


def test_fitted_statistics_small_case(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "a"), (10.0, "b"), (None, None)], "x double, t string")
    med = prep.MedianImputer(inputCols=["x"]).fit(df)._state()
    assert med["fill"]["x"] == 2.5
    assert prep.ModeImputer(inputCols=["t"]).fit(df)._state()["fill"]["t"] == "a"
    filled = prep.MedianImputer(inputCols=["x"]).fit(df).transform(df).where(F.col("t").isNotNull())
    std = prep.StandardScalerPop(inputCols=["x"]).fit(filled)._state()["stats"]["x"]
    assert std["mean"] == 4.0 and std["std"] == pytest.approx(3.5355, abs=1e-4)
    rob = prep.RobustScalerIQR(inputCols=["x"]).fit(filled)._state()["stats"]["x"]
    assert (rob["median"], rob["iqr"]) == (2.5, 3.0)


def test_unseen_categories_encode_to_minus_one_and_zeros(spark):
    df = spark.createDataFrame([("Young", "Male"), ("Alien", "Robot")], "age_group string, gender string")
    assert [r[0] for r in prep.OrdinalEncoder({"age_group": ["Young"]}).transform(df).select("age_group").collect()] \
        == [0, -1]
    model = prep.OneHot(inputCols=["gender"]).fit(df.limit(1))
    assert [r[0] for r in model.transform(df).select("gender_Male").collect()] == [1, 0]


def test_stratified_split_is_exact_and_partition_independent(spark):
    frame = spark.range(0, 1003).select(F.col("id").alias("loan_id"),
                                        (F.col("id") % 3 == 0).cast("int").alias("is_default"))
    a = prep.stratified_split(frame.repartition(3), seed=7)
    b = prep.stratified_split(frame.repartition(11), seed=7)
    counts = {r.is_default: r["count"] for r in a.where(F.col("split") == "test").groupBy("is_default").count().collect()}
    assert counts == {1: round(335 * 0.2), 0: int(668 * 0.2 + 0.5)}
    assert a.subtract(b).count() == 0
    folds = prep.stratified_folds(a.where(F.col("split") == "train"), k=5, seed=7)
    for label in (0, 1):
        sizes = [r["count"] for r in folds.where(F.col("is_default") == label).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_request_validation(spark):
    # Made-up requests for the test: one clean form request, one with junk and out-of-range values.
    rows = [(1, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), "form", "30", "Male", "Bachelor", "Single", None,
             "Salaried", "5", "600000", "720", None, None, "Personal", "500000", None, None),
            (2, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3), "form", "16", "male", "Bachelor", "Single", "1",
             "Salaried", "5", "6,00,000", "751.00", "40", "1", "Personal", "500000", "480", "12")]
    df = spark.createDataFrame(rows + rows[1:], SCORE_REQUESTS)
    out = {r.application_id: r for r in requests.validate_score_requests(df).collect()}
    assert len(out) == 2
    ok = out[1]
    assert ok.is_valid and ok.dependents == 0 and ok.credit_utilization == 40.0 and ok.loan_term_months == 36
    bad = out[2]
    assert bad.errors == ["age:out_of_range", "annual_income:not_a_number", "credit_score:not_a_number",
                          "gender:not_a_choice", "loan_term_months:out_of_range"]
    assert bad.age is None and bad.annual_income is None
