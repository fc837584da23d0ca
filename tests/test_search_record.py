"""A model search that breaks off and goes on."""

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lendspark.models import preprocessing as prep
from lendspark.models import training as tr


@pytest.fixture
def fits(monkeypatch):
    """Counts fits, and breaks the one with the number in ``stop_at``."""
    class Fits:
        done, stop_at = 0, None

    fit = tr.fit_classifier

    def counted(*given):
        if Fits.done == Fits.stop_at:
            raise RuntimeError("lost")
        Fits.done += 1
        return fit(*given)

    monkeypatch.setattr(tr, "fit_classifier", counted)
    return Fits


def test_a_broken_search_repeats_no_finished_fit(spark, tmp_path, fits, quick_fits):
    rows = [(i, int(i % 7 < 3), Vectors.dense([i % 7 + i % 5, i % 11])) for i in range(300)]
    matrix = spark.createDataFrame(rows, ["loan_id", prep.LABEL, prep.FEATURES_VECTOR])
    folds = matrix.select("loan_id", (F.col("loan_id") % 3).cast("int").alias("fold"))
    search = lambda record_dir: tr.random_search_cv("logistic", matrix, folds, 3, seed=1, parallelism=1, record_dir=record_dir)
    whole = search(None)
    assert fits.done == 9
    fits.done, fits.stop_at = 0, 4
    with pytest.raises(RuntimeError):
        search(str(tmp_path))
    fits.done, fits.stop_at = 0, None
    assert search(str(tmp_path)) == whole and fits.done == 5
    fits.done = 0
    assert search(str(tmp_path)) == whole and fits.done == 9  # a finished search begins anew


def test_scores_out_of_fold_cover_every_loan_once(spark, book, quick_fits):
    from lendspark.plans import modelling
    train = modelling.split_model_frame(spark, book).where("split = 'train'").drop("split")
    model = tr.fit_version("logistic", {"C": "0.1", "penalty": "l2"}, train, 42)
    trained = tr.TrainedFamily("logistic", {"C": 0.1, "penalty": "l2"}, model, [], 0.0, 0.0)
    scored = tr.out_of_fold_scores(trained, train, prep.stratified_folds(train.select("loan_id", prep.LABEL), k=3))
    assert scored.count() == scored.select("loan_id").distinct().count() == train.count()
    assert 0 <= scored.agg(F.min("probability")).first()[0] < scored.agg(F.max("probability")).first()[0] <= 1
