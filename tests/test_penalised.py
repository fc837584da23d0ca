"""Regressions of a search that are fitted side by side. All rows are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from lendspark.models import preprocessing as prep
from lendspark.models import training as tr


@pytest.fixture(scope="module")
def matrix(spark):
    draw = random.Random(1)
    rows = []
    for i in range(600):
        x = [draw.randint(0, 3), draw.gauss(5, 2), draw.gauss(0, 1)]
        rows.append((i, int(x[0] + x[2] + draw.gauss(0, 1) > 2), i % 3, Vectors.dense(x)))
    return spark.createDataFrame(rows, ["loan_id", prep.LABEL, "fold", prep.FEATURES_VECTOR]).persist()


def test_fits_side_by_side_find_what_single_fits_find(matrix, monkeypatch):
    folds = matrix.select("loan_id", "fold")
    alone, _ = tr.random_search_cv("logistic", matrix.drop("fold"), folds, 3, seed=1)
    monkeypatch.setattr(tr, "fit_classifier", None)  # no fit of its own for any candidate and fold
    together, _ = tr.random_search_cv("logistic", matrix.drop("fold"), folds, 3, seed=1, together=True)
    for one, other in zip(alone, together, strict=True):
        assert one["params"] == other["params"]
        assert one["mean_cv_auc"] == pytest.approx(other["mean_cv_auc"], abs=2e-3)
        assert one["mean_train_auc"] == pytest.approx(other["mean_train_auc"], abs=2e-3)
