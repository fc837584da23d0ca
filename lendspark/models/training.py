"""Model training: random-search cross-validation, the four model families,
held-out evaluation, feature importances and the model store.

Families:

* ``logistic``       - class-balanced penalised logistic regression on the scaled matrix
* ``gbt_weighted``   - boosted trees with row/column sampling and an up-weighted default class
* ``gbt_balanced``   - boosted trees on rebalanced classes with a minimum leaf size
* ``gbt_early_stop`` - stochastic boosted trees stopped early on a 10% validation holdout

Preprocessing is fitted once on the training split; candidates are scored by
mean five-fold AUC on the cached training matrix, with several fits running
at once (``parallelism``), and the best candidate is refit on all training
rows.  Models are saved as one ``PipelineModel`` (preprocessing + classifier).
"""

from __future__ import annotations

import itertools
import json
import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics
from ..session import ensure_checkpoint_dir
from . import preprocessing as prep
from .penalised import LoanBlocks
from .search_record import SearchRecord, fingerprint

#: Most optimiser steps of one logistic fit.
MAX_ITERATIONS = 1000

LOGISTIC_GRID = {"C": [0.001, 0.01, 0.1, 0.5, 1.0, 5.0, 10.0], "penalty": ["l1", "l2"]}
GBT_WEIGHTED_GRID = {
    "n_estimators": [100, 200, 300, 500], "max_depth": [3, 4, 5, 6, 7],
    "learning_rate": [0.01, 0.05, 0.1, 0.2], "subsample": [0.7, 0.8, 0.9, 1.0],
    "colsample_bytree": [0.6, 0.7, 0.8, 0.9], "gamma": [0.0, 0.1, 0.2, 0.5], "scale_pos_weight": [1.0, 1.5],
}
GBT_BALANCED_GRID = {
    "n_estimators": [100, 200, 300, 500], "max_depth": [3, 5, 7, -1],
    "learning_rate": [0.01, 0.05, 0.1, 0.2], "num_leaves": [15, 31, 50, 80],
    "min_child_samples": [5, 10, 20, 50],
}
GBT_EARLY_STOP_GRID = {
    "n_estimators": [100, 200, 300, 500], "max_depth": [3, 4, 5, 6],
    "learning_rate": [0.01, 0.05, 0.1, 0.2], "subsample": [0.8, 0.9, 1.0],
    "max_features": ["sqrt", "log2", "0.8"], "min_samples_leaf": [3, 5, 10, 20],
}


@dataclass(frozen=True)
class Family:
    name: str
    grid: dict
    candidates: int
    scaled: bool


FAMILIES = {
    "logistic": Family("logistic", LOGISTIC_GRID, 14, True),
    "gbt_weighted": Family("gbt_weighted", GBT_WEIGHTED_GRID, 50, False),
    "gbt_balanced": Family("gbt_balanced", GBT_BALANCED_GRID, 50, False),
    "gbt_early_stop": Family("gbt_early_stop", GBT_EARLY_STOP_GRID, 40, False),
}


def sample_candidates(grid: dict, n: int, seed: int = 42) -> list[dict]:
    """``n`` distinct grid points drawn with a seeded generator (all points if the grid is smaller)."""
    keys = sorted(grid)
    points = [dict(zip(keys, combo)) for combo in itertools.product(*[grid[k] for k in keys])]
    if n >= len(points):
        return points
    return random.Random(seed).sample(points, n)


def _weighted(df: DataFrame, family: str, params: dict) -> DataFrame:
    if family == "logistic":
        return prep.with_balanced_weight(df)
    if family == "gbt_weighted":
        return prep.with_balanced_weight(df, positive_weight=params["scale_pos_weight"])
    if family == "gbt_balanced":
        return prep.with_balanced_weight(df, scheme="ratio")
    return df.withColumn("weight", F.lit(1.0))


def make_classifier(family: str, params: dict, weight_sum: float | None = None, seed: int = 42):
    """The Spark classifier of a family for one grid point."""
    common = dict(featuresCol=prep.FEATURES_VECTOR, labelCol=prep.LABEL, weightCol="weight")
    if family == "logistic":
        # C is the inverse strength of a penalty on the summed (weighted) loss; Spark's
        # regParam multiplies the mean loss, so regParam = 1 / (C · Σw).
        reg = 1.0 / (params["C"] * (weight_sum or 1.0))
        return LogisticRegression(regParam=reg, elasticNetParam=1.0 if params["penalty"] == "l1" else 0.0,
                                  standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4, **common)
    depth = params["max_depth"]
    if family == "gbt_balanced":
        leaf_depth = int(math.ceil(math.log2(params["num_leaves"])))
        depth = leaf_depth if depth == -1 else min(depth, leaf_depth)
        return GBTClassifier(maxIter=params["n_estimators"], maxDepth=depth, stepSize=params["learning_rate"],
                             minInstancesPerNode=params["min_child_samples"], seed=seed, **common)
    if family == "gbt_weighted":
        return GBTClassifier(maxIter=params["n_estimators"], maxDepth=depth, stepSize=params["learning_rate"],
                             subsamplingRate=params["subsample"],
                             featureSubsetStrategy=str(params["colsample_bytree"]),
                             minInfoGain=params["gamma"], seed=seed, **common)
    return GBTClassifier(maxIter=params["n_estimators"], maxDepth=depth, stepSize=params["learning_rate"],
                         subsamplingRate=params["subsample"], featureSubsetStrategy=params["max_features"],
                         minInstancesPerNode=params["min_samples_leaf"], validationIndicatorCol="_is_validation",
                         validationTol=0.0001, seed=seed, **common)


def _with_validation_flag(df: DataFrame, seed: int) -> DataFrame:
    """Mark a seeded 10% of rows as the early-stopping holdout."""
    from ..functions.hashing import uniform
    return df.withColumn("_is_validation", uniform(seed, "validation", "loan_id") < 0.1)


def fit_classifier(family: str, params: dict, matrix: DataFrame, seed: int = 42):
    df = _weighted(matrix, family, params)
    if family == "gbt_early_stop":
        df = _with_validation_flag(df, seed)
    weight_sum = None
    if family == "logistic":
        weight_sum = df.agg(F.sum("weight")).first()[0]
    return make_classifier(family, params, weight_sum, seed).fit(df)


def _auc_evaluator() -> BinaryClassificationEvaluator:
    """Exact AUC (no score binning) of a scored frame."""
    return BinaryClassificationEvaluator(labelCol=prep.LABEL, rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC", numBins=0)


def random_search_cv(family: str, matrix: DataFrame, folds: DataFrame, n_candidates: int | None = None,
                     seed: int = 42, parallelism: int = 8, record_dir: str | None = None, together: bool = False) -> tuple[list[dict], dict]:
    """Score sampled candidates by mean 5-fold validation (and training) AUC.

    With ``record_dir``, every finished fit is recorded there, and a search that
    broke off takes over what it had finished on the same rows.  Logistic fits
    can run ``together``: every pass over the rows then serves all of them.

    ``matrix`` holds ``loan_id``, the label and ``features``; ``folds`` maps
    ``loan_id`` to ``fold``.  Returns the candidate rows (ranked) and the best
    parameters.
    """
    fam = FAMILIES[family]
    cands = sample_candidates(fam.grid, n_candidates or fam.candidates, seed)
    data = sized_for_fitting(matrix.join(folds.select("loan_id", "fold"), "loan_id", "inner"), alone=together)
    k = data.agg(F.max("fold")).first()[0] + 1

    record = record_dir and SearchRecord(data.sparkSession, record_dir, f"{family}-{seed}-{fingerprint(data, prep.FEATURES_VECTOR, 'loan_id', prep.LABEL, 'fold')}")

    def score_fold(job):
        i, params, f = job
        found = record and record.get(params, f)
        if not found:
            model = fit_classifier(family, params, data.where(F.col("fold") != f), seed)
            found = tuple(_auc_evaluator().evaluate(model.transform(data.where(rows))) for rows in (F.col("fold") == f, F.col("fold") != f))
            if record:
                record.add((params, f, *found))
        return i, *found

    def score_together(jobs):
        known = {(i, f): record.get(params, f) for i, params, f in jobs} if record else {}
        missing = [job for job in jobs if not known.get((job[0], job[2]))]
        blocks = LoanBlocks(data, prep.LABEL, prep.FEATURES_VECTOR)
        try:
            at = blocks.fit([(params, f) for _, params, f in missing], MAX_ITERATIONS)
            for begin in range(0, len(missing), k):
                some = missing[begin:begin + k]
                found = blocks.areas(at[begin:begin + k], [f for _, _, f in some])
                known |= {(i, f): areas for (i, _, f), areas in zip(some, found)}
                if record:
                    record.add(*[(params, f, *areas) for (_, params, f), areas in zip(some, found)])
            coefficients.update({(i, f): one for (i, _, f), one in zip(missing, at)})
        finally:
            blocks.unpersist()
        return [(i, *known[i, f]) for i, _, f in jobs]

    jobs = [(i, params, f) for i, params in enumerate(cands) for f in range(k)]
    coefficients: dict[tuple[int, int], np.ndarray] = {}
    try:
        if together:
            results = score_together(jobs)
        else:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                results = list(pool.map(score_fold, jobs))
        if record:
            record.finish()
    finally:
        data.unpersist()
    rows = []
    for i, params in enumerate(cands):
        val = [v for j, v, _ in results if j == i]
        train = [t for j, _, t in results if j == i]
        rows.append({"candidate": i + 1, "params": {p: str(v) for p, v in params.items()},
                     "mean_cv_auc": sum(val) / k, "mean_train_auc": sum(train) / k, "_params": params,
                     "_coefficients": {f: one for (j, f), one in coefficients.items() if j == i}})
    order = sorted(rows, key=lambda r: (-r["mean_cv_auc"], r["candidate"]))
    for rank, r in enumerate(order, start=1):
        r["rank"] = rank
    return sorted(rows, key=lambda r: r["candidate"]), order[0]["_params"]


ROWS_PER_PARTITION = 250_000
ROWS_PER_CORE = 10_000


def sized_for_fitting(df: DataFrame, alone: bool = False) -> DataFrame:
    """Cache a training matrix with about ``ROWS_PER_PARTITION`` rows per partition.

    Iterative fits launch one job per optimiser step; a small matrix spread
    over many partitions pays task overhead on every step, a large one keeps
    its parallelism.  A fit that runs ``alone`` has all cores to itself, so its
    matrix is dealt to them as soon as each gets ``ROWS_PER_CORE`` rows.
    """
    rows = df.count()
    target = max(1, -(-rows // ROWS_PER_PARTITION))
    if alone:
        target = max(target, min(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_CORE))
    now = df.rdd.getNumPartitions()
    sized = df.coalesce(target) if target < now else df.repartition(target, "loan_id") if alone and target > now else df
    return sized.persist()


@dataclass
class TrainedFamily:
    family: str
    params: dict
    model: PipelineModel
    candidates: list[dict]
    seconds: float
    cv_auc: float
    feature_names: list[str] = field(default_factory=list)


def split_frames(frame: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, test, folds of train) of the model frame, saved once, as fitting reads them many times."""
    ensure_checkpoint_dir(frame.sparkSession)
    split = prep.stratified_split(frame, seed=seed).checkpoint()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folds = prep.stratified_folds(train.select("loan_id", prep.LABEL), seed=seed).checkpoint()
    return train, test, folds


def train_family(family: str, train: DataFrame, folds: DataFrame, n_candidates: int | None = None,
                 seed: int = 42, parallelism: int = 8, record_dir: str | None = None) -> TrainedFamily:
    """Fit preprocessing on ``train``, search the family's grid, refit the best on all training rows."""
    started = time.time()
    fam = FAMILIES[family]
    pre = prep.preprocessing_pipeline(train, scaled=fam.scaled).fit(train)
    matrix = sized_for_fitting(pre.transform(train).select("loan_id", prep.LABEL, prep.FEATURES_VECTOR))
    try:
        candidates, best = random_search_cv(family, matrix, folds, n_candidates, seed, parallelism, record_dir, together=family == "logistic")
        classifier = fit_classifier(family, best, matrix, seed)
    finally:
        matrix.unpersist()
    model = PipelineModel(stages=[*pre.stages, classifier])
    best_cv = max(c["mean_cv_auc"] for c in candidates)
    return TrainedFamily(family, best, model, candidates, time.time() - started, best_cv,
                         prep.matrix_columns(pre))


def out_of_fold_scores(trained: TrainedFamily, train: DataFrame, folds: DataFrame, seed: int = 42) -> DataFrame:
    """Default probability of every training loan under the chosen parameters, fitted without the loan's fold."""
    matrix = PipelineModel(stages=trained.model.stages[:-1]).transform(train).select("loan_id", prep.LABEL, prep.FEATURES_VECTOR)
    together = trained.family == "logistic"
    data = sized_for_fitting(matrix.join(folds.select("loan_id", "fold"), "loan_id"), alone=together)
    blocks = LoanBlocks(data, prep.LABEL, prep.FEATURES_VECTOR) if together else None
    try:
        if blocks:
            # The search fitted these already, unless it took over what an earlier one had finished.
            at = next((c["_coefficients"] for c in trained.candidates if c["_params"] == trained.params), {})
            if at.keys() != blocks.sizes.keys():
                at = dict(zip(blocks.sizes, blocks.fit([(trained.params, f) for f in blocks.sizes], MAX_ITERATIONS)))
            return blocks.held_out_scores(at, prep.LABEL).checkpoint(eager=True)
        models = {r.fold: fit_classifier(trained.family, trained.params, data.where(F.col("fold") != r.fold), seed)
                  for r in data.select("fold").distinct().collect()}
        scored = [model.transform(data.where(F.col("fold") == fold)).select(
            "loan_id", prep.LABEL, vector_to_array(F.col("probability"))[1].alias("probability")) for fold, model in models.items()]
        return reduce(DataFrame.unionAll, scored).checkpoint(eager=True)
    finally:
        data.unpersist()
        if blocks:
            blocks.unpersist()


def train_on_frame(frame: DataFrame, family: str, candidates: int | None, seed: int = 42,
                   parallelism: int = 8) -> tuple[TrainedFamily, DataFrame, dict]:
    """Split a stored model frame, search and refit on its training rows, and score and judge the test rows."""
    train, test, folds = split_frames(frame, seed)
    trained = train_family(family, train, folds, candidates, seed, parallelism)
    scored = score_frame(trained.model, test).persist()
    return trained, scored, evaluate(scored, family).first().asDict()


#: What a registered version means where its parameters are silent.
UNSAID = {"C": "1.0", "penalty": "l2", "n_estimators": "100", "max_depth": "5", "learning_rate": "0.1", "subsample": "1.0",
          "colsample_bytree": "1.0", "gamma": "0.0", "scale_pos_weight": "1.0", "num_leaves": "31", "min_child_samples": "20",
          "max_features": "1.0", "min_samples_leaf": "1"}
WHOLE_NUMBERS = {"n_estimators", "max_depth", "num_leaves", "min_child_samples", "min_samples_leaf"}
WORDS = {"penalty", "max_features"}


def fit_version(family: str, params: dict[str, str], train: DataFrame, seed: int = 42) -> PipelineModel:
    """One fit, without a search, of preprocessing and classifier with recorded parameters."""
    typed = {k: v if k in WORDS else int(v) if k in WHOLE_NUMBERS else float(v) for k, v in (UNSAID | dict(params or {})).items() if k in UNSAID}
    pre = prep.preprocessing_pipeline(train, scaled=FAMILIES[family].scaled).fit(train)
    matrix = sized_for_fitting(pre.transform(train).select("loan_id", prep.LABEL, prep.FEATURES_VECTOR), alone=True)
    try:
        return PipelineModel(stages=[*pre.stages, fit_classifier(family, typed, matrix, seed)])
    finally:
        matrix.unpersist()


def score_frame(model: PipelineModel, frame: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Default probability and hard label (``probability >= threshold``) per loan."""
    scored = model.transform(frame)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("loan_id", *([prep.LABEL] if prep.LABEL in frame.columns else []),
                         p.alias("probability"),
                         (p >= F.lit(float(threshold))).cast("int").alias("predicted"))


def evaluate(scored: DataFrame, model_name: str) -> DataFrame:
    """Held-out metrics of one scored frame: AUC, AP, KS, Gini and the rates at 0.5."""
    s = metrics.labelled_scores(scored, score="probability", label=prep.LABEL)
    auc = metrics.auc_gini(s).select("auc")
    ap = metrics.average_precision(s)
    ks = metrics.ks_statistic(s).select("ks")
    conf = metrics.confusion_metrics(s, 0.5).select("accuracy", "precision", "recall", "f1")
    return (auc.crossJoin(ap).crossJoin(ks).crossJoin(conf)
            .select(F.lit(model_name).alias("model"), F.col("auc").alias("auc_roc"),
                    F.col("average_precision").alias("auc_pr"), F.col("ks").alias("ks_statistic"),
                    (2 * F.col("auc") - 1).alias("gini"), "accuracy", "precision", "recall",
                    F.col("f1").alias("f1_score")))


def model_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Absolute coefficients (linear) or tree importances, per matrix column."""
    clf = model.stages[-1]
    values = [abs(v) for v in clf.coefficients.toArray()] if hasattr(clf, "coefficients") else clf.featureImportances.toArray()
    return [(name, float(v)) for name, v in zip(prep.matrix_columns(model), values)]


def feature_importances(trained: TrainedFamily) -> list[tuple[str, float]]:
    return model_importances(trained.model)


def importance_frame(spark: SparkSession, trained: list[TrainedFamily]) -> DataFrame:
    """One row per (model, feature): importance, normalised importance and rank."""
    from pyspark.sql import Window
    rows = [(t.family, f, v) for t in trained for f, v in feature_importances(t)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    total = F.sum("importance").over(Window.partitionBy("model"))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature")))
    return df.select("model", "feature", "importance",
                     F.when(total > 0, F.col("importance") / total).otherwise(F.lit(0.0)).alias("importance_normalized"),
                     rank.cast("int").alias("rank"))


def candidates_frame(spark: SparkSession, trained: TrainedFamily) -> DataFrame:
    rows = [(c["candidate"], c["params"], c["mean_cv_auc"], c["mean_train_auc"], c["rank"]) for c in trained.candidates]
    return spark.createDataFrame(
        rows, "candidate int, params map<string,string>, mean_cv_auc double, mean_train_auc double, rank int")


def params_json(params: dict) -> str:
    return json.dumps({k: str(v) for k, v in params.items()}, sort_keys=True)
