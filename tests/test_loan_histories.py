"""Vintages, roll rates, features at application, drift and tree contributions: brute force over whole books, and worked rows."""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lendspark.operators import cohorts, drift, features, joins, scorecards, tree_explain
from lendspark.plans import jobs, modelling
from lendspark.sources.schemas import BORROWERS, BUREAU_REPORTS, LOAN_APPLICATIONS
from lendspark.sources.tables import LendingTables

AS_OF = dt.date(2025, 6, 30)


def plus_months(day, n):
    year, month = divmod(day.year * 12 + day.month - 1 + n, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@pytest.fixture(scope="module")
def small(spark, data_dir):
    t = LendingTables(spark, f"{data_dir}/sf0.001")
    return {name: getattr(t, name).collect() for name in ("loan_applications", "repayment_history", "bureau_reports")} | {"dir": t.base_dir}


def test_vintages_equal_a_count_loan_by_loan(spark, small):
    bad = {}
    for r in small["repayment_history"]:
        day = r.due_date + dt.timedelta(90)
        if r.payment_date is None or r.payment_date >= day:
            bad[r.loan_id] = min(day, bad.get(r.loan_id, day))
    quarters = defaultdict(list)
    for loan in small["loan_applications"]:
        if (loan.status or "").strip().lower().replace("-", " ") in ("disbursed", "active", "closed", "written off"):
            day = loan.application_date
            quarters[dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)].append(loan)
    expected = {}
    for cohort, loans in quarters.items():
        last, m = plus_months(cohort, 3) - dt.timedelta(1), 1
        while plus_months(last, m) <= AS_OF:
            n = sum(bad.get(x.loan_id, dt.date.max) <= plus_months(x.application_date, m) for x in loans)
            expected[cohort, m] = (len(loans), n, n / len(loans))
            m += 1
    found = {(r.cohort, r.months_on_book): tuple(r)[2:] for r in jobs.default_vintages(spark, small["dir"]).collect()}
    assert found == expected and any(n for _, n, _ in expected.values())


def test_roll_rates_equal_a_walk_over_month_ends(spark, small):
    loans = defaultdict(set)
    for r in small["repayment_history"]:
        loans[r.loan_id].add((r.due_date, r.payment_date))
    ends = [plus_months(dt.date(2019, 1, 1), i + 1) - dt.timedelta(1) for i in range(78)]
    name = lambda days: "Current" if days < 1 else "1-29" if days < 30 else "30-59" if days < 60 else "60-89" if days < 90 else "90+"
    moves = Counter()
    for rows in loans.values():
        first, last, before = min(rows)[0].replace(day=1), max(d for d, _ in rows).replace(day=1), None
        for end in ends:
            unpaid = [due for due, paid in rows if due <= end and (paid is None or paid > end)]
            on_book = first <= end.replace(day=1) <= last or (end >= first and unpaid)
            band = name((end - min(unpaid)).days if unpaid else 0) if on_book else None
            if band and before:
                moves[end, before, band] += 1
            before = band
    total = Counter()
    for (end, band, _), n in moves.items():
        total[end, band] += n
    found = {(r.month_end, r.from_band, r.to_band): (r.loans, r.roll_rate) for r in jobs.delinquency_roll_rates(spark, small["dir"]).collect()}
    assert found == {k: (n, n / total[k[:2]]) for k, n in moves.items()}


def test_features_at_application_equal_a_search_of_all_records(spark, small):
    pulls, applied, due = defaultdict(list), defaultdict(list), defaultdict(dict)
    for r in small["bureau_reports"]:
        pulls[r.customer_id].append(r)
    for r in small["loan_applications"]:
        applied[r.customer_id].append(r)
    for r in small["repayment_history"]:
        due[r.customer_id][r.repayment_id] = r
    expected = {}
    for loan in small["loan_applications"]:
        day = loan.application_date
        pull = max((p for p in pulls[loan.customer_id] if p.bureau_pull_date and p.bureau_pull_date <= day),
                   key=lambda p: (p.bureau_pull_date, p.credit_id), default=None)
        prior = [x.loan_amount for x in applied[loan.customer_id] if x.application_date < day]
        rows = [r for r in due[loan.customer_id].values() if r.due_date < day]
        expected[loan.loan_id] = (
            loan.customer_id, day, *((pull.credit_id, pull.credit_score, (day - pull.bureau_pull_date).days) if pull else (None,) * 3),
            len(prior), sum(prior, Decimal(0)), len(rows), sum(r.payment_date is None or r.payment_date > r.due_date for r in rows),
            sum(r.payment_date is None or r.payment_date >= day for r in rows), loan.is_default)
    assert {r[0]: tuple(r)[1:] for r in jobs.features_at_application(spark, small["dir"]).collect()} == expected


def test_drift_of_worked_values(spark):
    book = spark.createDataFrame([("age", float(v), 1) for v in range(1, 11)], "feature string, value double, n long")
    asked = spark.createDataFrame([(1, None, None, None, None, None, None), (10, None, None, None, None, None, None)],
                                  ", ".join(f"{f} double" if f != "age" else "age int" for f in drift.FEATURES))
    found = {r.feature: r for r in drift.request_drift(book, asked).collect()}
    age = found["age"]
    psi = 2 * 0.4 * math.log(5) + 8 * (0.0001 - 0.1) * math.log(0.001)
    assert (age.book_values, age.request_values, age.book_mean, age.request_mean) == (10, 2, 5.5, 5.5)
    assert age.psi == pytest.approx(psi)
    assert tuple(found["interest_rate"])[1:] == (0, 0, None, None, None) and len(found) == 7


def test_drift_counts_every_loan_with_a_borrower(spark, small):
    ages = {r.feature: r for r in jobs.request_drift(spark, small["dir"]).collect()}
    t = LendingTables(spark, small["dir"])
    assert ages["loan_amount"].book_values == t.loan_applications.join(t.borrowers, "customer_id", "left_semi").count()
    assert ages["age"].book_values == ages["loan_amount"].book_values and ages["age"].psi >= 0


def test_tree_contributions_equal_all_subsets_of_features(spark):
    # Two trees over a and b; a is split on twice along one path.
    nodes = [(0, 1, "a", 5.0, True, 10, 0.0), (0, 2, "b", 1.0, False, 6, 0.0), (0, 3, "", 0.0, False, 4, 2.0),
             (0, 4, "a", 2.0, True, 4, 0.0), (0, 5, "", 0.0, False, 2, -1.0), (0, 8, "", 0.0, False, 1, 0.5),
             (0, 9, "", 0.0, False, 3, 4.0), (1, 1, "", 0.0, False, 10, -0.25)]
    trees = spark.createDataFrame([(i, *n) for i, n in enumerate(nodes)], "node_id long, tree int, position int, feature string, "
                                  "threshold double, null_left boolean, cover long, leaf_value double")
    at = {(n[0], n[1]): n for n in nodes}

    def value(tree, position, row, known):
        _, _, feature, threshold, null_left, cover, leaf = at[tree, position]
        if not feature:
            return leaf
        sides = [value(tree, 2 * position + s, row, known) for s in (0, 1)]
        if feature in known:
            left = null_left if row[feature] is None else row[feature] <= threshold
            return sides[0 if left else 1]
        return sum(v * at[tree, 2 * position + s][5] / cover for s, v in enumerate(sides))

    rows = [(1, 1.0, 0.0), (2, 3.0, 2.0), (3, None, None), (4, 9.0, 1.0)]
    found = {(r.loan_id, r.feature): r for r in tree_explain.tree_shap(spark.createDataFrame(rows, "loan_id long, a double, b double"), trees).collect()}
    for key, a, b in rows:
        game = {s: sum(value(t, 1, {"a": a, "b": b}, s) for t in (0, 1)) for n in range(3) for s in combinations("ab", n)}
        both, none = game["a", "b"], game[()]
        assert found[key, "a"].contribution == pytest.approx((game["a",] - none + both - game["b",]) / 2)
        assert found[key, "b"].contribution == pytest.approx((game["b",] - none + both - game["a",]) / 2)
        assert (found[key, "a"].base_value, found[key, "a"].log_odds) == (pytest.approx(none), pytest.approx(both))


def test_tree_contributions_of_a_whole_book(spark, small):
    found = jobs.tree_shap(spark, small["dir"])
    gaps = found.groupBy("loan_id").agg((F.sum("contribution") + F.first("base_value") - F.first("log_odds")).alias("gap"))
    assert gaps.agg(F.max(F.abs("gap"))).first()[0] < 1e-9


def test_large_accounts_are_spread_and_lose_no_loan(spark):
    loans = spark.range(10_000).select(F.col("id").alias("loan_id"), F.when(F.col("id") < 3_000, 7).otherwise(F.col("id")).alias("customer_id"))
    customers = spark.range(9_000).select(F.col("id").alias("customer_id"), (F.col("id") * 2).alias("twice"))
    assert [r[0] for r in joins.large_accounts(loans).collect()] == [7]
    inner = joins.join_customers(loans, customers)
    assert inner.count() == 9_000 and inner.where("twice <> 2 * customer_id").count() == 0
    left = joins.join_customers(loans, customers, "left")
    assert left.count() == 10_000 and left.where("twice is null").count() == 1_000
    assert joins.join_customers(loans, customers, "left_semi").columns == ["customer_id", "loan_id"]


def test_scorecard_counts_a_null_category_as_no_condition(spark):
    row = lambda schema, **values: spark.createDataFrame([tuple(values.get(c) for c in schema.names)], schema)
    borrower = row(BORROWERS, customer_id=1, age=35, annual_income=Decimal("500000.00"), created_at=dt.datetime(2024, 1, 1))
    pull = row(BUREAU_REPORTS, credit_id=1, customer_id=1, credit_score=600, overdue_30_count=0, overdue_90_count=0)
    loan = row(LOAN_APPLICATIONS, loan_id=1, customer_id=1, dti_ratio=Decimal("0.3000"))
    found = scorecards.logit_scorecard(borrower, pull, loan).first()
    assert found.logit == pytest.approx(-1 - 0.5 * (math.log(500_000) - 13) / 1.5)


def test_backtest_holds_up_on_later_years(spark, book):
    years = modelling.out_of_time_backtest(spark, book).collect()
    assert len(years) >= 3
    for r in years:
        assert r.gini == pytest.approx(2 * r.auc_roc - 1)
        assert r.train_loans < 1_000 or r.auc_roc >= 0.70
