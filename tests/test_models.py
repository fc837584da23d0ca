"""Laws of the fitted models: probabilities in range, save/load keeps scores, partitioning does not matter."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lendspark.models import training as tr
from lendspark.operators import features
from lendspark.sources.tables import LendingTables


def test_logistic_fit_save_load_and_score(spark, data_dir, quick_fits):
    t = LendingTables(spark, os.path.join(data_dir, "sf0.001"))
    frame = features.model_frame(t.borrowers, t.bureau_reports, t.loan_applications).persist()
    train, test, folds = tr.split_frames(frame)
    trained = tr.train_family("logistic", train, folds, n_candidates=1)
    assert len(trained.candidates) == 1 and trained.candidates[0]["rank"] == 1
    scored = tr.score_frame(trained.model, test)
    bounds = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    trained.model.write().overwrite().save(path)
    reloaded = tr.score_frame(PipelineModel.load(path), test.repartition(5))
    joined = scored.alias("a").join(reloaded.alias("b"), "loan_id")
    assert joined.count() == test.count()
    assert joined.where(F.abs(F.col("a.probability") - F.col("b.probability")) > 1e-12).count() == 0
    assert joined.where(F.col("a.predicted") != (F.col("a.probability") >= 0.5).cast("int")).count() == 0
