"""Queries over the model-version registry table.

The registry is an append-only table: one row per registered version
(``v1``, ``v2``, ...) with its metrics, parameters, tuned threshold and
feature importances.  Versions compare by their number, so ``v10`` follows
``v9``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_number(c: str = "version") -> Column:
    """Integer after a leading ``v`` (NULL for other names)."""
    digits = F.regexp_extract(F.col(c), r"^v(\d+)$", 1)
    return F.when(digits != "", digits.cast("int"))


def metric(name: str) -> Column:
    return F.try_element_at(F.col("metrics"), F.lit(name))


def model_version_catalog(versions: DataFrame) -> DataFrame:
    """Every version in numeric order with key metrics, the latest marked and the next name."""
    numbered = versions.withColumn("version_number", version_number())
    latest = numbered.agg(F.max("version_number").alias("_max"))
    j = numbered.crossJoin(F.broadcast(latest))
    return j.select(
        "version", "version_number", "model_name", "created_at", metric("auc_roc").alias("auc_roc"),
        "optimal_threshold", "file_size_bytes",
        F.coalesce(F.col("version_number") == F.col("_max"), F.lit(False)).alias("is_latest"),
        F.concat(F.lit("v"), (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("string")).alias("next_version"),
    )


def next_version_name(versions: DataFrame) -> str:
    """Name to give the next registered version."""
    top = versions.agg(F.max(version_number())).first()[0]
    return f"v{(top or 0) + 1}"


def model_leaderboard(versions: DataFrame) -> DataFrame:
    """Latest version per model family ranked by held-out AUC, with ratings and the champion."""
    numbered = versions.withColumn("_n", version_number()).where(F.col("_n").isNotNull())
    latest = numbered.groupBy("model_name").agg(F.max_by(F.struct("version", "metrics"), "_n").alias("_v"))
    flat = latest.select("model_name", F.col("_v.version").alias("version"), F.col("_v.metrics").alias("metrics"))
    cols = flat.select("model_name", "version", *[metric(m).alias(m) for m in
                                                  ("auc_roc", "auc_pr", "ks_statistic", "gini", "cv_auc", "f1_score")])
    # One row per model family: the ranking window covers a handful of rows.
    w = Window.orderBy(F.desc_nulls_last("auc_roc"), F.asc("model_name"))
    ranked = cols.withColumn("rank", F.row_number().over(w).cast("int"))
    auc = F.col("auc_roc")
    return ranked.select(
        "rank", "model_name", "version", "auc_roc", "auc_pr", "ks_statistic", "gini", "cv_auc", "f1_score",
        (F.col("rank") == 1).alias("is_champion"),
        F.when(auc.isNull(), F.lit(None).cast("int")).when(auc > 0.85, 3).when(auc > 0.75, 2).otherwise(1)
        .cast("int").alias("auc_stars"),
        F.when(F.col("ks_statistic").isNull(), F.lit(None).cast("string"))
        .when(F.col("ks_statistic") > 0.40, "Good").otherwise("Moderate").alias("ks_rating"),
    )


def top_features(versions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most important features of every version, with normalised importance."""
    items = versions.select("version", F.explode("feature_importance").alias("_fi")).select(
        "version", F.col("_fi.feature").alias("feature"), F.col("_fi.importance").alias("importance")
    ).where(F.col("importance").isNotNull())
    per_version = Window.partitionBy("version")
    ordered = per_version.orderBy(F.desc("importance"), F.asc("feature"))
    total = F.sum("importance").over(per_version)
    ranked = items.select("version", "feature", "importance",
                          F.when(total != 0, F.col("importance") / total).alias("importance_normalized"),
                          F.row_number().over(ordered).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= n).select("version", "rank", "feature", "importance", "importance_normalized")
