"""Modelling jobs: model frame, split, preprocessing, training, registration and scoring.

Jobs take ``(spark, base_dir)``.  Trained models live in a model store in the
book's output folder, so jobs
that score or explain reuse the models a training job registered instead of
training again.

Searches run the full number of candidates of their family (14, 50, 50 and
40, five folds each) unless ``candidates`` says otherwise.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import preprocessing as prep
from ..models import training as tr
from ..models.store import ModelStore
from ..operators import decisions, features, history, metrics
from ..operators.registry import version_number
from ..session import ensure_checkpoint_dir, output_folder
from ..sources.tables import LendingTables

SEED = 42
BACKTEST_PARAMS = {"C": "0.1", "penalty": "l1"}


def model_frame(spark: SparkSession, base_dir: str, labelled_only: bool = True) -> DataFrame:
    t = LendingTables(spark, base_dir)
    return features.model_frame(t.borrowers, t.bureau_reports, t.loan_applications, labelled_only=labelled_only)


def store_for(spark: SparkSession, base_dir: str) -> ModelStore:
    return ModelStore(spark, f"{output_folder(spark, base_dir)}/models")


# Split and preprocessing ---------------------------------------------------------

def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    split = prep.stratified_split(model_frame(spark, base_dir), seed=SEED)
    return split.select("loan_id", "is_default", "split")


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    split = prep.stratified_split(model_frame(spark, base_dir), seed=SEED)
    train = split.where(F.col("split") == "train").select("loan_id", "is_default")
    return prep.stratified_folds(train, seed=SEED).select("loan_id", "is_default", "fold")


def split_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    split = stratified_split(spark, base_dir)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("is_default") == 1).alias("defaults")
    ).select("split", "loans", "defaults",
             F.when(F.col("loans") > 0, F.round(F.col("defaults") / F.col("loans"), 4)).alias("default_rate"))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.class_weights(model_frame(spark, base_dir))


def missing_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = model_frame(spark, base_dir)
    model = prep.MissingIndicator(inputCols=prep.feature_columns(frame)).fit(frame)
    state = model._state()
    rows = [(f"{c}_is_missing", state["counts"][c]) for c in state["flagged"]]
    return spark.createDataFrame(rows, "flag_name string, rows_flagged bigint")


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = model_frame(spark, base_dir)
    state = prep.MedianImputer(inputCols=prep.numeric_feature_columns(frame)).fit(frame)._state()
    rows = [(c, None if v is None else float(v), state["nulls"][c]) for c, v in state["fill"].items()
            if state["nulls"][c] > 0]
    return spark.createDataFrame(rows, "column_name string, fill_value double, nulls_filled bigint")


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = model_frame(spark, base_dir)
    state = prep.ModeImputer(inputCols=prep.text_feature_columns(frame)).fit(frame)._state()
    rows = [(c, v, state["nulls"][c]) for c, v in state["fill"].items() if state["nulls"][c] > 0]
    return spark.createDataFrame(rows, "column_name string, fill_value string, nulls_filled bigint")


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = model_frame(spark, base_dir)
    return prep.OrdinalEncoder().transform(frame).select("loan_id", *prep.ORDINAL)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = model_frame(spark, base_dir)
    levels = prep.OneHot(inputCols=prep.NOMINAL).fit(frame)._state()["levels"]
    items = F.array(*[F.when(F.col(c).isin(levels[c]), F.concat(F.lit(f"{c}_"), F.col(c))) for c in prep.NOMINAL])
    return frame.select("loan_id", F.explode(F.array_compact(items)).alias("encoded_column")).select(
        "loan_id", "encoded_column", F.lit(1).alias("value"))


def _filled(frame: DataFrame) -> DataFrame:
    return prep.MedianImputer(inputCols=prep.numeric_feature_columns(frame)).fit(frame).transform(frame)


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = _filled(model_frame(spark, base_dir))
    stats = prep.StandardScalerPop(inputCols=prep.STANDARD_SCALED).fit(filled)._state()
    rows = [(c, s["mean"], s["std"], stats["params"][c][1]) for c, s in stats["stats"].items()]
    return spark.createDataFrame(rows, "column_name string, mean double, std double, scale double")


def robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = _filled(model_frame(spark, base_dir))
    stats = prep.RobustScalerIQR(inputCols=prep.ROBUST_SCALED).fit(filled)._state()
    rows = [(c, s["q1"], s["median"], s["q3"], s["iqr"], stats["params"][c][1]) for c, s in stats["stats"].items()]
    return spark.createDataFrame(rows, "column_name string, q1 double, median double, q3 double, iqr double, "
                                       "scale double")


def approx_feature_quantiles(spark: SparkSession, base_dir: str, relative_error: float = 0.0005) -> DataFrame:
    """Quartiles of every numeric feature in one pass (rank error ≤ relative_error·n)."""
    frame = model_frame(spark, base_dir)
    cols = prep.numeric_feature_columns(frame)
    accuracy = int(1 / relative_error)
    agg = frame.agg(*[F.struct(F.count(c).alias("n"),
                               F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"))
                      .alias(c) for c in cols])
    stacked = agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.n").alias("n"),
                                                     F.col(f"`{c}`.q").alias("q")) for c in cols])))
    return stacked.select("column_name", F.col("n").cast("bigint").alias("n"), F.col("q")[0].alias("q25"),
                          F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def split_model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model frame with its ``split`` column, checkpointed once to shared storage.

    Every fit below scans it several times; the checkpoint cuts the lineage
    back to the raw-table joins so those run once, and it survives the loss
    of executors.
    """
    ensure_checkpoint_dir(spark)
    return prep.stratified_split(model_frame(spark, base_dir), seed=SEED).checkpoint(eager=True)


def _fit_preprocessing(spark: SparkSession, base_dir: str, split: DataFrame | None = None):
    """(split frame, unscaled pipeline, scaled pipeline), all fitted on the training rows."""
    split = split if split is not None else split_model_frame(spark, base_dir)
    train = split.where(F.col("split") == "train").drop("split")
    passthrough = (*prep.ID_COLUMNS, prep.LABEL, "split")
    unscaled = prep.preprocessing_pipeline(train, scaled=False, passthrough=passthrough, assemble=False).fit(train)
    aligned = unscaled.transform(train)
    scalers = [prep.StandardScalerPop(inputCols=prep.STANDARD_SCALED).fit(aligned)]
    scalers.append(prep.RobustScalerIQR(inputCols=prep.ROBUST_SCALED).fit(scalers[0].transform(aligned)))
    return split, unscaled, PipelineModel(stages=[*unscaled.stages, *scalers])


def preprocess_training_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unscaled and scaled model matrices (train and test rows, fitted on train)."""
    target = out_dir or f"{output_folder(spark, base_dir)}/matrix"
    split, unscaled, scaled = _fit_preprocessing(spark, base_dir)
    unscaled.transform(split).write.mode("overwrite").parquet(f"{target}/unscaled")
    scaled.transform(split).write.mode("overwrite").parquet(f"{target}/scaled")
    scaled.write().overwrite().save(f"{target}/pipeline")
    _report_frame(spark, scaled, split).coalesce(1).write.mode("overwrite").json(f"{target}/report")
    return spark.read.parquet(f"{target}/scaled")


def _report_frame(spark: SparkSession, fitted, split: DataFrame) -> DataFrame:
    cols = prep.fitted_state_report(fitted)
    df = spark.createDataFrame(cols, "column_name string, fill_value string, nulls_in_fit bigint, "
                                     "missing_flag boolean, encoding string, scaler string, centre double, "
                                     "scale double")
    sizes = split.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg(F.when(F.col("split") == "train", F.col("is_default"))).alias("train_default_rate"),
        F.avg(F.when(F.col("split") == "test", F.col("is_default"))).alias("test_default_rate"))
    return df.crossJoin(F.broadcast(sizes))


def preprocess_report(spark: SparkSession, base_dir: str) -> DataFrame:
    split, _, fitted = _fit_preprocessing(spark, base_dir)
    return _report_frame(spark, fitted, split)


def align_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All loans (labelled or not) conformed to the fitted training column list and order."""
    _, fitted, _ = _fit_preprocessing(spark, base_dir)
    every_loan = model_frame(spark, base_dir, labelled_only=False)
    return fitted.transform(every_loan)


# Training -------------------------------------------------------------------------

def _fits(spark: SparkSession, base_dir: str) -> str:
    """Where searches record their finished fits."""
    return f"{output_folder(spark, base_dir)}/tuning/fits"


def train_and_register(spark: SparkSession, base_dir: str, family: str, candidates: int | None = None,
                       parallelism: int = 8):
    """Search, refit, evaluate on the test split, then save and register the model."""
    split = split_model_frame(spark, base_dir)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folds = prep.stratified_folds(train.select("loan_id", prep.LABEL), seed=SEED).checkpoint(eager=True)
    trained = tr.train_family(family, train, folds, candidates, SEED, parallelism, _fits(spark, base_dir))
    scored = tr.score_frame(trained.model, test)
    evaluation = tr.evaluate(scored, family).withColumn("cv_auc", F.lit(trained.cv_auc)).first().asDict()
    # The cut-off is chosen on training loans, so that the test loans judge a finished model.
    _, summary = decisions.threshold_report(metrics.labelled_scores(tr.out_of_fold_scores(trained, train, folds, SEED)))
    threshold = summary.first()["optimal_threshold"]
    metric_values = {k: evaluation[k] for k in ("auc_roc", "auc_pr", "ks_statistic", "gini", "f1_score", "cv_auc",
                                                "accuracy", "precision", "recall")}
    metric_values["train_time_seconds"] = trained.seconds
    store = store_for(spark, base_dir)
    version = store.register(trained.model, family, metric_values, trained.params, tr.feature_importances(trained),
                             optimal_threshold=threshold, description=f"{family} trained by random search")
    return trained, scored, evaluation, version


def ensure_model(spark: SparkSession, base_dir: str, family: str):
    """The latest saved model of ``family`` for this book, training one if there is none."""
    store = store_for(spark, base_dir)
    model, row = store.load(model_name=family)
    if model is None:
        train_and_register(spark, base_dir, family)
        model, row = store.load(model_name=family)
    return model, row


def registered_model(spark: SparkSession, base_dir: str, row):
    """The pipeline of one version in the table of registered models.

    The table holds parameters, not pipelines.  The first use fits the version
    with its own parameters on this book and saves it under its name; later
    uses load it.
    """
    store = ModelStore(spark, f"{output_folder(spark, base_dir)}/registered_models")
    model = store.load_saved(row["version"])
    if model is None:
        train = split_model_frame(spark, base_dir).where(F.col("split") == "train").drop("split")
        tr.fit_version(row["model_name"], row["params"], train, SEED).write().overwrite().save(store.model_path(row["version"]))
        model = store.load_saved(row["version"])
    return model


def latest_model(spark: SparkSession, base_dir: str, family: str) -> tuple[PipelineModel, list[tuple[str, float]]]:
    """The latest model of a family and its importances: a trained one, or else the latest registered version."""
    model, row = store_for(spark, base_dir).load(model_name=family)
    if model is None:
        known = LendingTables(spark, base_dir).model_versions.where(F.col("model_name") == family)
        row = known.orderBy(F.desc(version_number())).first()
        model = registered_model(spark, base_dir, row) if row else ensure_model(spark, base_dir, family)[0]
    return model, tr.model_importances(model)


def _held_out(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    _, scored, _, _ = train_and_register(spark, base_dir, family)
    return scored.select("loan_id", F.col("is_default").cast("int").alias("is_default"), "probability")


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, "logistic")


def train_gbt_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, "gbt_weighted")


def train_gbt_balanced(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, "gbt_balanced")


def train_gbt_early_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, "gbt_early_stop")


def out_of_time_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per year: the logistic model fitted on all earlier loans, judged on the loans of the year."""
    ensure_checkpoint_dir(spark)
    t = LendingTables(spark, base_dir)
    no_installments = t.repayment_history.where(F.lit(False))  # only the bureau pull is needed
    pulls = history.features_at_application(t.bureau_reports, t.loan_applications, no_installments)
    frame = features.dated_model_frame(t.borrowers, t.bureau_reports, t.loan_applications, pulls).checkpoint()
    sizes = sorted(frame.groupBy("year").agg(F.count_if(F.col("is_default") == 1), F.count_if(F.col("is_default") == 0)).collect())
    schema = "test_year int, train_loans bigint, test_loans bigint, test_default_rate double"
    rows, scored = [], None
    for i, (year, bad, good) in enumerate(sizes):
        known_bad, known_good = (sum(r[side] for r in sizes[:i]) for side in (1, 2))
        if not (known_bad and known_good):
            continue
        rows.append((year, known_bad + known_good, bad + good, bad / (bad + good)))
        model = tr.fit_version("logistic", BACKTEST_PARAMS, frame.where(F.col("year") < year).drop("year"), SEED)
        tested = tr.score_frame(model, frame.where(F.col("year") == year).drop("year"))
        tested = metrics.labelled_scores(tested.withColumn("test_year", F.lit(year)), group_by=("test_year",))
        scored = scored.unionAll(tested) if scored else tested
    years = spark.createDataFrame(rows, schema)
    if scored is None:
        return years.selectExpr("*", *[f"cast(null as double) as {c}" for c in ("auc_roc", "gini", "ks_statistic")])
    ranked = metrics.ranking_summary(scored.checkpoint(), ("test_year",))
    return years.join(ranked, "test_year", "left").select(
        *years.columns, F.col("auc").alias("auc_roc"), "gini", F.col("ks").alias("ks_statistic"))


def random_search_cv(spark: SparkSession, base_dir: str, family: str = "logistic",
                     candidates: int | None = None) -> DataFrame:
    """Candidates of a family's search with mean validation and training AUC and their rank."""
    split = split_model_frame(spark, base_dir)
    train = split.where(F.col("split") == "train").drop("split")
    folds = prep.stratified_folds(train.select("loan_id", prep.LABEL), seed=SEED).checkpoint(eager=True)
    trained = tr.train_family(family, train, folds, candidates, SEED, record_dir=_fits(spark, base_dir))
    report = tr.candidates_frame(spark, trained)
    target = f"{output_folder(spark, base_dir)}/tuning/{family}"
    report.withColumn("tuning_seconds", F.lit(trained.seconds)).coalesce(1).write.mode("overwrite").json(target)
    return report


def train_default_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, evaluate and register all four families; write the leaderboard and importances."""
    rows, trained_all = [], []
    for family in tr.FAMILIES:
        trained, _, evaluation, _ = train_and_register(spark, base_dir, family)
        trained_all.append(trained)
        rows.append(evaluation)
    board = spark.createDataFrame(rows).select(
        "model", "auc_roc", "auc_pr", "ks_statistic", "gini", "cv_auc", "accuracy", "precision", "recall",
        "f1_score").orderBy(F.desc("auc_roc"))
    target = out_dir or f"{store_for(spark, base_dir).root}/reports"
    board.coalesce(1).write.mode("overwrite").json(f"{target}/leaderboard")
    tr.importance_frame(spark, trained_all).write.mode("overwrite").json(f"{target}/feature_importance")
    return spark.read.schema(board.schema).json(f"{target}/leaderboard").orderBy(F.desc("auc_roc"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised importances of the latest registered model of every family.

    Models that have to be fitted first are fitted at the same time: boosted
    trees grow in many short steps, which leave cores idle.
    """
    with ThreadPoolExecutor(len(tr.FAMILIES)) as pool:
        found = list(pool.map(lambda family: latest_model(spark, base_dir, family)[1], tr.FAMILIES))
    rows = [(family, feature, value) for family, importances in zip(tr.FAMILIES, found) for feature, value in importances]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    from pyspark.sql import Window
    total = F.sum("importance").over(Window.partitionBy("model"))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature")))
    return df.select("model", "feature", "importance",
                     F.when(total > 0, F.col("importance") / total).otherwise(F.lit(0.0)).alias("importance_normalized"),
                     rank.cast("int").alias("rank"))


def predict_default_probability(spark: SparkSession, base_dir: str, family: str = "logistic",
                                threshold: float = 0.5) -> DataFrame:
    """Probability and hard label for every loan (labelled or not) under a saved model."""
    model, _ = ensure_model(spark, base_dir, family)
    every_loan = model_frame(spark, base_dir, labelled_only=False)
    return tr.score_frame(model, every_loan, threshold).select("loan_id", "probability", "predicted")
