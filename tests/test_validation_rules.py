"""Every rule of the lending tables on rows that break it, and what is set aside. All rows are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lendspark.operators import conform, validation
from lendspark.sources.tables import read_table

from .rows import table


def lending_tables(spark):
    person = {"customer_id": 1, "age": 40, "annual_income": 5, "gender": "Male", "education": "PhD", "city_tier": 3, "dependents": 0}
    pull = {"credit_id": 1, "customer_id": 1, "credit_score": 300}
    loan = {"loan_id": 1, "customer_id": 1, "loan_amount": "0.01", "loan_term_months": 3, "interest_rate": 40, "application_date": "2024-01-01", "risk_grade": "F"}
    paid = {"repayment_id": 1, "loan_id": 1, "customer_id": 1, "installment_number": 1, "due_date": "2024-01-01", "amount_due": 1}
    return {
        "borrowers": table(spark, "borrowers", person, [
            {}, {"customer_id": 2, "age": 17}, {"customer_id": 3, "age": 81, "gender": "male"}, {"customer_id": 4, "education": " PhD", "city_tier": 4},
            {"customer_id": 5, "gender": None, "education": None, "dependents": None}, {"customer_id": 5, "dependents": 11}, {"customer_id": 6, "age": 18}]),
        "bureau_reports": table(spark, "bureau_reports", pull, [
            {}, {"credit_id": 2, "credit_score": 299}, {"credit_id": 3, "credit_score": None, "customer_id": 99}, {"credit_id": 4, "credit_score": 901}]),
        "loan_applications": table(spark, "loan_applications", loan, [
            {}, {"loan_id": 2, "loan_amount": 0}, {"loan_id": 3, "interest_rate": None}, {"loan_id": 4, "interest_rate": "0.99", "loan_term_months": 361},
            {"loan_id": 5, "customer_id": 98, "risk_grade": "G"}]),
        "repayment_history": table(spark, "repayment_history", paid, [
            {}, {"repayment_id": 2}, {"repayment_id": 2}, {"repayment_id": 3, "loan_id": 77, "installment_number": 0}, {"repayment_id": 4, "payment_method": "upi"}])}


BROKEN = {
    ("borrowers", 2, "range:age"), ("borrowers", 3, "range:age"), ("borrowers", 3, "value_list:gender"), ("borrowers", 4, "value_list:education"),
    ("borrowers", 4, "range:city_tier"), ("borrowers", 5, "duplicate_key"), ("borrowers", 5, "range:dependents"),
    ("bureau_reports", 2, "range:credit_score"), ("bureau_reports", 3, "orphan:customer_id"), ("bureau_reports", 4, "range:credit_score"),
    ("loan_applications", 2, "range:loan_amount"), ("loan_applications", 3, "not_null:interest_rate"), ("loan_applications", 4, "range:interest_rate"),
    ("loan_applications", 4, "range:loan_term_months"), ("loan_applications", 5, "orphan:customer_id"), ("loan_applications", 5, "value_list:risk_grade"),
    ("repayment_history", 2, "duplicate_key"), ("repayment_history", 3, "orphan:loan_id"), ("repayment_history", 3, "range:installment_number"),
    ("repayment_history", 4, "value_list:payment_method")}


def test_each_broken_rule_is_named_once_and_rows_are_set_aside(spark, tmp_path):
    tables = lending_tables(spark)
    found = validation.validate_lending_tables(tables)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == BROKEN and len(rows) == len(BROKEN)
    validation.quarantine_lending_tables(tables, found, str(tmp_path))
    for name, given in tables.items():
        aside, clean = (spark.read.parquet(str(tmp_path / part / name)) for part in ("quarantine", "clean"))
        assert {r[0] for r in aside.collect()} == {key for table, key, _ in BROKEN if table == name}
        assert aside.count() + clean.count() == given.count() and clean.columns == given.columns


def test_an_income_with_more_digits_than_its_column_declares_stops_nothing(spark, tmp_path):
    # Made-up incomes in cents; the first needs two digits more than its column has, which files don't rule out.
    cents = b"".join(n.to_bytes(16, "little") for n in (12_000_000_000_000, 120_050))
    incomes = pa.Array.from_buffers(pa.decimal128(12, 2), 2, [None, pa.py_buffer(cents)])
    pq.write_table(pa.table({"customer_id": [1, 2], "annual_income": incomes}), tmp_path / "borrowers.parquet")
    found = conform.conform_table(read_table(spark, str(tmp_path), "borrowers"), "borrowers").orderBy("customer_id").collect()
    assert [r.monthly_income and str(r.monthly_income) for r in found] == [None, "100.04"]
