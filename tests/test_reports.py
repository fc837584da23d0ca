"""Reports on scores, missing values and fitted preprocessing, worked out by hand. All rows are made up for the tests."""

import json
from math import sqrt

import pytest
from pyspark.sql import functions as F

from lendspark.models import preprocessing
from lendspark.operators import features, metrics, profile
from lendspark.sources.tables import LendingTables


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.2)], "label int, score double")


def test_classification_report(scored):
    found = {r.row_label: tuple(r)[1:] for r in metrics.classification_report(scored).collect()}
    third = 2 / 3
    assert found == {"0": (pytest.approx(third), pytest.approx(third), pytest.approx(third), 3), "1": (0.5, 0.5, 0.5, 2),
                     "macro avg": (*[pytest.approx(7 / 12)] * 3, 5), "weighted avg": (*[pytest.approx(0.6)] * 3, 5)}


def test_report_of_a_class_that_is_never_predicted(scored):
    found = {r.row_label: tuple(r)[1:] for r in metrics.classification_report(scored, 0.95).collect()}
    assert found["1"] == (0, 0, 0, 2) and found["0"] == (0.6, 1, pytest.approx(0.75), 3)


def test_equal_scores_share_a_point_of_the_curve(spark):
    rows = spark.createDataFrame([(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.3)], "label int, score double")
    assert {tuple(r) for r in metrics.roc_curve(rows).collect()} == {(0.9, 0, 0.5), (0.8, 0.5, 1), (0.3, 1, 1)}
    assert metrics.roc_curve(rows.where("label = 1")).count() == 0


def test_missing_values(spark):
    rows = spark.createDataFrame([(1, None, None, "", None), (2, None, 3, None, None), (3, 1, None, "x", None)], "a int, c int, b int, d string, e int")
    found = {r.column_name: (r.null_count, r.null_share) for r in profile.missing_value_profile({"t": rows}).collect()}
    assert found == {"a": (0, 0), "b": (2, 0.6667), "c": (2, 0.6667), "d": (1, 0.3333), "e": (3, 1)}
    assert [tuple(r) for r in profile.top_missing_columns(rows, 3).orderBy("rank").collect()] == [(1, "e", 3), (2, "b", 2), (3, "c", 2)]


def test_class_weights(spark):
    labels = spark.createDataFrame([(1,), (0,), (0,), (0,)], "is_default int")
    assert sorted(tuple(r) for r in preprocessing.class_weights(labels).collect()) == [(0, 3, pytest.approx(2 / 3), 3), (1, 1, 2, 3)]
    assert [tuple(r) for r in preprocessing.class_weights(labels.where("is_default = 0")).collect()] == [(0, 3, 0.5, None)]


def test_other_frames_take_the_fitted_columns(spark):
    fitted = preprocessing.Align(passthrough=["loan_id"]).fit(spark.createDataFrame([(1, 2, True, 3)], "loan_id long, x int, b boolean, y int"))
    other = spark.createDataFrame([(7, False, "4.5", "extra"), (8, True, "none", "extra")], "loan_id long, b boolean, x string, z string")
    found = fitted.transform(other)
    assert found.columns == ["loan_id", "x", "b", "y"] and [tuple(r) for r in found.collect()] == [(7, 4.5, 0, 0), (8, 0, 1, 0)]


def test_matrix_of_a_book(spark, data_dir):
    tables = LendingTables(spark, f"{data_dir}/sf0.001")
    frame = features.model_frame(tables.borrowers, tables.bureau_reports, tables.loan_applications).persist()
    model = preprocessing.preprocessing_pipeline(frame, assemble=False).fit(frame)
    matrix = model.transform(frame).persist()
    columns = preprocessing.matrix_columns(model)
    assert matrix.columns == ["loan_id", "credit_id", "is_default", *columns] and matrix.count() == frame.count()
    nulls = matrix.agg(*[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in columns]).first()
    assert not any(nulls)

    report = {r["column_name"]: r for r in preprocessing.fitted_state_report(model)}
    missing = {c for c in preprocessing.feature_columns(frame) if frame.where(F.col(c).isNull()).count()}
    assert missing and {c for c, r in report.items() if r["missing_flag"]} == missing
    assert all(matrix.agg(F.sum(f"{c}_is_missing")).first()[0] == report[c]["nulls_in_fit"] for c in missing)
    scores = sorted(r.credit_score for r in frame.where("credit_score is not null").collect())
    middle = (scores[(len(scores) - 1) // 2] + scores[len(scores) // 2]) / 2
    filled = scores + [middle] * (frame.count() - len(scores))
    mean = sum(filled) / len(filled)
    spread = sqrt(sum((s - mean) ** 2 for s in filled) / len(filled))
    score = report["credit_score"]
    assert (float(score["fill_value"]), score["scaler"], score["centre"], score["scale"]) == (middle, "standard", pytest.approx(mean), pytest.approx(spread))
    assert matrix.agg(F.avg("credit_score")).first()[0] == pytest.approx(0, abs=1e-9)
