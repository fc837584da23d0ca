"""Scoring jobs: serving features, batch scoring, version-pinned scoring and explanations."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import emi, sigmoid
from ..models import preprocessing as prep
from ..models import serving
from ..operators import explain, requests, tree_explain
from ..operators.registry import version_number
from ..sources.tables import LendingTables
from . import modelling


def _valid_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    validated = requests.validate_score_requests(LendingTables(spark, base_dir).score_requests)
    return validated.where(F.col("is_valid"))


def serving_application_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated requests as the 66 model columns, with the serving formulas."""
    return serving.encoded_serving_features(_valid_requests(spark, base_dir))


def score_applications(spark: SparkSession, base_dir: str, family: str = "logistic") -> DataFrame:
    """Validate, featurise, score, band and explain every request, with the installment amount."""
    model, row = modelling.ensure_model(spark, base_dir, family)
    threshold = row["optimal_threshold"] if row["optimal_threshold"] is not None else 0.5
    return serving.score_requests_frame(_valid_requests(spark, base_dir), model, threshold,
                                        row["version"], row["model_name"])


def explain_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each feature adds to the log-odds of every valid request under the saved tree model.

    A request has no bureau record: it counts as one enquiry and no overdue
    accounts, and its credit history is as long as its employment.
    """
    col = F.col
    installment = emi("loan_amount", "interest_rate", "loan_term_months")
    stated = {c: col(c) for c in ("age", "annual_income", "credit_score", "loan_amount", "loan_term_months", "interest_rate")} | {
        "dti_ratio": F.round(F.least(installment / (col("annual_income").cast("double") / 12), F.lit(1.0)), 4),
        "total_loans": col("existing_loans"), "enquiries_last_6m": F.lit(1), "credit_history_length_months": F.floor(12 * col("employment_years")),
        **{f"overdue_{days}_count": F.lit(0) for days in (30, 60, 90)}}
    trees = LendingTables(spark, base_dir).model_trees
    used = [r.feature for r in trees.where("feature <> ''").select("feature").distinct().collect()]
    facts = _valid_requests(spark, base_dir).select("application_id", *[stated.get(c, F.lit(None).cast("double")).alias(c) for c in used])
    return tree_explain.tree_shap(facts, trees, key="application_id").select(
        "application_id", "feature", "value", F.round("contribution", 6).alias("contribution"), sigmoid("log_odds").alias("probability"))


def resolve_version(versions: DataFrame, version: str | None = None):
    """Registry row of ``version``, or of the greatest version number."""
    df = versions.withColumn("_n", version_number()).where(F.col("_n").isNotNull())
    if version is not None:
        df = df.where(F.col("version") == version)
    rows = df.orderBy(F.desc("_n")).limit(1).collect()
    return rows[0] if rows else None


def score_with_model_version(spark: SparkSession, base_dir: str, version: str | None = None) -> DataFrame:
    """Score requests with a named (rollback) or the latest registered version, its own pipeline and its own threshold."""
    row = resolve_version(LendingTables(spark, base_dir).model_versions, version)
    if row is None:
        raise ValueError(f"no registered model version {version or ''}")
    threshold = row["optimal_threshold"] if row["optimal_threshold"] is not None else 0.5
    return serving.score_requests_frame(_valid_requests(spark, base_dir), modelling.registered_model(spark, base_dir, row),
                                        threshold, row["version"], row["model_name"])


def importance_explanations(spark: SparkSession, base_dir: str, family: str = "gbt_weighted") -> DataFrame:
    """Fallback explanation per loan from a tree model's importances and the loan's matrix values."""
    model, importances = modelling.latest_model(spark, base_dir, family)
    matrix_stages = [s for s in model.stages if isinstance(s, (prep.MissingIndicatorModel, prep.MedianImputerModel,
                                                                prep.ModeImputerModel, prep.OrdinalEncoder,
                                                                prep.OneHotModel, prep.AlignModel))]
    values = PipelineModel(stages=matrix_stages).transform(modelling.model_frame(spark, base_dir,
                                                                                 labelled_only=False))
    return explain.importance_explanations(values, "loan_id", dict(importances))
