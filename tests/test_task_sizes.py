"""Large tables are dealt to tasks by their number of rows. All rows are made up for the tests."""

import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendspark.models import training
from lendspark.operators import cohorts, explain, repayment
from lendspark.plans import modelling
from lendspark.sources import text_files
from lendspark.sources.schemas import SCHEMAS

from .rows import table


@pytest.fixture
def book(spark, monkeypatch):
    """A hundred loans with an installment each; a task is to hold five."""
    monkeypatch.setattr(repayment, "ROWS_PER_TASK", 5)
    ids = range(1, 101)
    loan = {"status": "Active", "loan_term_months": 12, "application_date": "2024-01-01", "emi_amount": 5}
    paid = {"installment_number": 1, "due_date": "2024-02-01", "payment_date": "2024-03-05", "amount_due": 5, "amount_paid": 5}
    return (table(spark, "loan_applications", loan, [{"loan_id": i} for i in ids]),
            table(spark, "repayment_history", paid, [{"loan_id": i, "repayment_id": i} for i in ids]))


def tasks(found) -> int:
    """How many tasks the rows of a table come from."""
    return len({r[0] for r in found.select(F.spark_partition_id()).collect()})


def test_settlement_is_dealt_out_by_rows(book):
    settled = repayment.settle_installments(book[1])
    assert tasks(settled) > 10 and settled.count() == 100


def test_reconciliation_is_dealt_out_by_rows(book):
    recorded = repayment.by_loan(book[1])
    assert tasks(recorded) > 10
    assert {(r.recorded, r.missing) for r in repayment.schedule_reconciliation(*book).collect()} == {(1, 11)}


def test_reconciliation_copies_no_installments_to_count_them(book):
    again = book[1].withColumn("repayment_id", F.col("repayment_id") + 1000).withColumn("amount_due", F.lit(7).cast("decimal(12,2)"))
    later = book[1].withColumn("repayment_id", F.col("repayment_id") + 2000).withColumn("installment_number", F.lit(40))
    found = repayment.schedule_reconciliation(book[0], book[1].unionByName(again).unionByName(later))
    assert "Expand" not in found._jdf.queryExecution().toString()
    assert {tuple(r)[1:] for r in found.collect()} == {(12, 2, 11, 1, 1)}


def test_month_ends_are_dealt_out_by_rows(book):
    bands = cohorts.month_end_bands(book[1])
    assert tasks(bands) > 10 and bands.count() == 100


def test_text_of_a_large_table_lies_in_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "RECORDS_PER_FILE", 2)
    loans = table(spark, "loan_applications", {}, [{"loan_id": i} for i in range(5)]).coalesce(1)
    text_files.write_csv(loans, str(tmp_path / "loans"))
    assert len(list(Path(tmp_path / "loans").glob("*.csv"))) == 3
    back = text_files.read_csv(spark, str(tmp_path / "loans"), SCHEMAS["loan_applications"])
    assert sorted(r.loan_id for r in back.where(F.col(text_files.BROKEN).isNull()).collect()) == [0, 1, 2, 3, 4]


def test_labels_of_known_names_are_their_display_names(spark):
    names = ["enquiries_last_6m", "credit_score_is_missing", "loan_type_Credit Card", "gender_Other", "overdue_30_count", "employment_type_Self-Employed",
             "enquiries_last_6m_is_missing", "loan_type_diversity"]
    shown = spark.createDataFrame([(n,) for n in names], "name string").select("name", explain.display_name(F.col("name")).alias("shown"))
    assert {r.name: r.shown for r in shown.collect()} == {n: explain.label(n) for n in names}


def test_a_fit_that_runs_alone_gets_all_cores(spark, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_CORE", 5)
    matrix = spark.range(100).withColumnRenamed("id", "loan_id").coalesce(1)
    sized = training.sized_for_fitting(matrix, alone=True)
    assert sized.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and sized.count() == 100
    sized.unpersist()


def test_models_of_all_families_are_fitted_at_the_same_time(spark, monkeypatch):
    together = threading.Barrier(len(training.FAMILIES), timeout=30)

    def latest(spark, folder, family):
        together.wait()
        return None, [("age", 3.0), ("annual_income", 1.0)]

    monkeypatch.setattr(modelling, "latest_model", latest)
    found = modelling.feature_importance(spark, "unused").collect()
    assert {(r.model, r.feature, r.importance_normalized, r.rank) for r in found} == {
        (family, *rest) for family in training.FAMILIES for rest in (("age", 0.75, 1), ("annual_income", 0.25, 2))}
