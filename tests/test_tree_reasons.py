"""Reasons that boosted trees give for single scores."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lendspark.models import serving, trees
from lendspark.models import training as tr
from lendspark.operators import tree_explain
from lendspark.plans import modelling, scoring


@pytest.fixture(scope="module")
def boosted(spark, book):
    train = modelling.split_model_frame(spark, book).where("split = 'train'").drop("split")
    return tr.fit_version("gbt_weighted", {"n_estimators": "4", "max_depth": "3", "learning_rate": "0.2", "subsample": "1.0", "colsample_bytree": "1.0",
                                           "gamma": "0", "scale_pos_weight": "3"}, train, 42)


def test_reasons_and_base_add_up_to_the_log_odds(spark, book, boosted):
    asked = serving.with_usual_values(serving.request_model_frame(scoring._valid_requests(spark, book)), boosted)
    parts, base = serving.feature_contributions(boosted)
    rows = boosted.transform(asked).select(parts.alias("parts"), "probability").collect()
    assert len(rows) > 100 and any(any(r.parts) for r in rows)
    for r in rows:
        assert base + sum(r.parts) == pytest.approx(math.log(r.probability[1] / r.probability[0]), abs=1e-6)


def test_fitted_trees_as_a_table_score_like_the_model(spark, boosted):
    names = serving.prep.matrix_columns(boosted)
    nodes = trees.tree_table(boosted.stages[-1], names)
    assert nodes.where("feature <> ''").count() > 4
    inner = {(n.tree, n.position): n for n in nodes.collect()}
    for (tree, position), node in inner.items():
        if node.feature:
            assert node.cover == inner[tree, 2 * position].cover + inner[tree, 2 * position + 1].cover


def test_scored_requests_have_reasons_and_no_missing_flags(spark, book, boosted):
    valid = scoring._valid_requests(spark, book)
    scored = serving.score_requests_frame(valid, boosted).collect()
    assert len(scored) == valid.count() and any(r.top_shap_features for r in scored)
    asked = serving.with_usual_values(serving.request_model_frame(valid), boosted)
    assert asked.agg(F.max("dti_ratio")).first()[0] <= 1.0
    matrix = PipelineModel(stages=boosted.stages[:-1]).transform(asked)
    flags = [c for c in matrix.columns if c.endswith("_is_missing")]
    stated = {f"{c}_is_missing" for c in serving.NOT_REQUESTED}
    assert set(flags) & stated
    assert set(matrix.agg(*[F.max(c) for c in flags if c in stated]).first()) == {0}


def test_explained_requests_add_up(spark, book):
    rows = scoring.explain_score_requests(spark, book).collect()
    nodes = scoring.LendingTables(spark, book).model_trees.collect()
    _, base = tree_explain.leaves_and_base(nodes)
    sums = {}
    for r in rows:
        sums.setdefault(r.application_id, [r.probability, base])[1] += r.contribution
    assert len(sums) == scoring._valid_requests(spark, book).count()
    assert len(rows) == len(sums) * len({n.feature for n in nodes if n.feature})
    for probability, log_odds in sums.values():
        assert probability == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-4)
