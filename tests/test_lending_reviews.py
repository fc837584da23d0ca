"""Settlement, fairness and error costs against plain Python over whole small tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lendspark.functions.text import canonical
from lendspark.operators import repayment
from lendspark.plans import jobs
from lendspark.sources.schemas import GENDERS, LOAN_TYPES
from lendspark.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_money_goes_to_the_oldest_dues(spark):
    # Made-up payments: 90 on 1 February and 110 on 1 March for dues of 100 and 100; the third is unpaid.
    history = spark.sql("""select * from values
        (1L, 7L, 1, date'2024-01-10', date'2024-02-01', 100.00bd, 90.00bd), (2L, 7L, 2, date'2024-02-10', date'2024-03-01', 100.00bd, 110.00bd),
        (2L, 7L, 2, date'2024-02-10', date'2024-03-01', 100.00bd, 110.00bd), (3L, 7L, 3, date'2024-03-10', null, 50.00bd, 20.00bd)
        as t(repayment_id, loan_id, installment_number, due_date, payment_date, amount_due, amount_paid)""")
    found = {r.repayment_id: (r.settled_on, r.days_late, r.shortfall) for r in repayment.settle_installments(history).collect()}
    march = dt.date(2024, 3, 1)
    assert found == {1: (march, 51, 0), 2: (march, 20, 0), 3: (None, None, 50)}


def test_settlement_equals_a_walk_through_every_loan(spark, odd):
    loans = defaultdict(dict)
    for r in read_table(spark, odd, "repayment_history").collect():
        loans[r.loan_id][r.repayment_id] = r
    found = {r.repayment_id: r for r in jobs.settle_installments(spark, odd).collect()}
    assert len(found) == sum(map(len, loans.values())) > 1000
    for rows in loans.values():
        amount = lambda x: max(x or Decimal(0), Decimal(0))
        receipts = sorted((r.payment_date, amount(r.amount_paid)) for r in rows.values() if r.payment_date)
        owed, total = Decimal(0), sum(paid for _, paid in receipts)
        for r in sorted(rows.values(), key=lambda r: (r.due_date, r.installment_number, r.repayment_id)):
            owed += amount(r.amount_due)
            days = [day for day in sorted({day for day, _ in receipts}) if sum(paid for d, paid in receipts if d <= day) >= owed]
            settled = days[0] if days else None
            late = max(0, (settled - r.due_date).days) if settled else None
            assert (found[r.repayment_id].settled_on, found[r.repayment_id].days_late) == (settled, late)
            assert found[r.repayment_id].shortfall == max(Decimal(0), min(amount(r.amount_due), owed - total))


def test_groups_of_borrowers(spark, odd):
    rows = jobs.fair_lending_audit(spark, odd).collect()
    totals = Counter()
    for r in rows:
        totals[r.attribute] += r.loans
    scored = {r.loan_id: r for r in jobs.logit_scorecard(spark, odd).where("probability is not null").collect()}
    assert len(totals) == 3 and set(totals.values()) == {len(scored)}
    loans = {r.loan_id: r.customer_id for r in read_table(spark, odd, "loan_applications").collect()}
    people = {r.customer_id: r.gender for r in jobs.current_borrowers(spark, odd).withColumn("gender", canonical("gender", GENDERS)).collect()}
    share = lambda some, of: sum(map(some, of)) / len(of) if of else None
    groups = {g: [r for i, r in scored.items() if people[loans[i]] == g] for g in set(people.values())}
    rates = {g: share(lambda r: r.probability < 0.5, own) for g, own in groups.items() if own}
    largest = min((g for g in rates if g), key=lambda g: (-len(groups[g]), g))
    for r in (r for r in rows if r.attribute == "gender"):
        own = groups[r.group_value]
        good, bad = ([x for x in own if x.is_default is label] for label in (False, True))
        assert (r.loans, r.approval_rate) == (len(own), pytest.approx(rates[r.group_value]))
        assert r.approval_ratio == pytest.approx(rates[r.group_value] / rates[largest])
        assert r.default_rate == pytest.approx(len(bad) / len(good + bad))
        assert r.repaid_declined_rate == pytest.approx(share(lambda x: x.probability >= 0.5, good))
        assert r.defaulted_approved_rate == (pytest.approx(share(lambda x: x.probability < 0.5, bad)) if bad else None)


def test_costs_and_cut_offs_of_each_loan_type(spark, odd):
    paid = defaultdict(float)
    for r in {r.repayment_id: r for r in read_table(spark, odd, "repayment_history").collect()}.values():
        paid[r.loan_id] += float(r.amount_paid or 0)
    chance = {r.loan_id: r.probability for r in jobs.logit_scorecard(spark, odd).collect()}
    types = defaultdict(list)
    for r in read_table(spark, odd, "loan_applications").where("is_default is not null").withColumn("loan_type", canonical("loan_type", LOAN_TYPES)).collect():
        types[r.loan_type].append(r)
    found = {r.loan_type: r for r in jobs.measure_error_costs(spark, odd).collect()}
    assert set(found) == set(types)
    mean = lambda values: sum(values) / len(values) if values else None
    for kind, loans in types.items():
        missed = mean([max(0.0, float(r.loan_amount) - paid[r.loan_id]) for r in loans if r.is_default])
        rejected = mean([float(r.emi_amount) * r.loan_term_months - float(r.loan_amount) for r in loans if not r.is_default and r.emi_amount is not None])
        r = found[kind]
        assert (r.missed_default_cost, r.rejected_good_cost) == (missed and pytest.approx(missed), rejected and pytest.approx(rejected))
        if missed is None or rejected is None:
            assert r.optimal_threshold is r.optimal_cost is r.baseline_cost is None
            continue
        known = [(chance[x.loan_id], x.is_default) for x in loans if chance.get(x.loan_id) is not None]
        cost = {k / 100: sum(missed if bad and p < k / 100 else rejected if not bad and p >= k / 100 else 0 for p, bad in known) for k in range(5, 96)}
        assert r.optimal_cost == pytest.approx(min(cost.values())) and r.baseline_cost == pytest.approx(cost[0.5])
        assert r.optimal_threshold == min(t for t, c in cost.items() if c <= min(cost.values()) * (1 + 1e-12))
