"""Exact binary-classification metrics over scored DataFrames.

Input: a DataFrame with a 0/1 ``label`` and a double ``score`` (optionally
grouping columns such as ``model``).  Counts at a cut-off are one aggregate.
Ranking metrics (ROC, AUC, average precision, KS) first collapse equal scores
with ``groupBy(score)`` - a score shared by a third of the rows becomes one
row - and then take distributed running sums over the distinct scores
(``functions.ranking``), so no step runs a global window in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_div0
from ..functions.ranking import preceding_sums


def labelled_scores(df: DataFrame, score: str = "probability", label: str = "is_default",
                    group_by: tuple = ()) -> DataFrame:
    """Rows with a non-NULL score and label, as ``label`` int and ``score`` double."""
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        *group_by, F.col(label).cast("int").alias("label"), F.col(score).cast("double").alias("score"))


def confusion_counts(scored: DataFrame, threshold: float = 0.5, group_by: tuple = ()) -> DataFrame:
    """TN, FP, FN and TP with a row flagged when ``score >= threshold``."""
    flagged = F.col("score") >= F.lit(float(threshold))
    pos = F.col("label") == 1
    return scored.groupBy(*group_by).agg(
        F.count_if(~flagged & ~pos).alias("tn"), F.count_if(flagged & ~pos).alias("fp"),
        F.count_if(~flagged & pos).alias("fn"), F.count_if(flagged & pos).alias("tp"),
    ).select(*group_by, F.lit(float(threshold)).alias("threshold"), "tn", "fp", "fn", "tp")


def rates_from_counts(df: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from count columns (0 on a zero denominator)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = safe_div0(tp, tp + fp)
    recall = safe_div0(tp, tp + fn)
    return (df.withColumn("accuracy", safe_div0(tp + tn, tp + tn + fp + fn))
            .withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", safe_div0(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall"))))


def confusion_metrics(scored: DataFrame, threshold: float = 0.5, group_by: tuple = ()) -> DataFrame:
    return rates_from_counts(confusion_counts(scored, threshold, group_by)).select(
        *group_by, "threshold", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    c = confusion_counts(scored, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    classes = c.select(F.inline(F.array(
        F.struct(F.lit("0").alias("row_label"), safe_div0(tn, tn + fn).alias("precision"),
                 safe_div0(tn, tn + fp).alias("recall"), (tn + fp).alias("support")),
        F.struct(F.lit("1").alias("row_label"), safe_div0(tp, tp + fp).alias("precision"),
                 safe_div0(tp, tp + fn).alias("recall"), (tp + fn).alias("support")))))
    classes = classes.withColumn("f1", safe_div0(2 * F.col("precision") * F.col("recall"),
                                                 F.col("precision") + F.col("recall")))
    total = F.sum("support")
    averages = classes.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        safe_div0(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        safe_div0(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        safe_div0(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        total.alias("n"))
    avg_rows = averages.select(F.inline(F.array(
        F.struct(F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support")))))
    return (classes.select("row_label", "precision", "recall", "f1", F.col("support").cast("bigint"))
            .unionByName(avg_rows.select("row_label", "precision", "recall", "f1",
                                         F.col("support").cast("bigint"))))


def score_points(scored: DataFrame, group_by: tuple = (), n_buckets: int | None = None) -> DataFrame:
    """One row per distinct score (per group): counts at the score and cumulative counts from the top.

    Columns: ``score, pos, neg, tp, fp, P, N`` where ``tp``/``fp`` count rows
    with ``score >= s`` and ``P``/``N`` are the group totals.
    """
    group_by = tuple(group_by)
    distinct = scored.groupBy(*group_by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    run = preceding_sums(distinct, "score", ["pos", "neg"], group_by=group_by, descending=True,
                         n_buckets=n_buckets, small_groups=True)
    totals = scored.groupBy(*group_by).agg(F.count_if(F.col("label") == 1).alias("P"),
                                           F.count_if(F.col("label") != 1).alias("N"))
    joined = run.join(F.broadcast(totals), list(group_by), "inner") if group_by else run.crossJoin(F.broadcast(totals))
    return joined.select(*group_by, "score", "pos", "neg",
                         (F.col("pos_before") + F.col("pos")).alias("tp"),
                         (F.col("neg_before") + F.col("neg")).alias("fp"), "P", "N")


def roc_curve(scored: DataFrame, group_by: tuple = ()) -> DataFrame:
    """FPR and TPR at every distinct score (no rows unless both classes are present)."""
    pts = score_points(scored, group_by).where((F.col("P") > 0) & (F.col("N") > 0))
    return pts.select(*group_by, "score", (F.col("fp") / F.col("N")).alias("fpr"),
                      (F.col("tp") / F.col("P")).alias("tpr"))


def auc_gini(scored: DataFrame, group_by: tuple = ()) -> DataFrame:
    """Exact AUC (ties count half) and Gini = 2·AUC − 1."""
    pts = score_points(scored, group_by)
    pairs = F.col("neg").cast("double") * ((F.col("tp") - F.col("pos")).cast("double") + F.col("pos") / 2.0)
    agg = pts.groupBy(*group_by).agg(F.sum(pairs).alias("_pairs"), F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
                                     F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("_pairs") / (F.col("P").cast("double") * F.col("N").cast("double")))
    out = agg.select(*group_by, F.col("P").cast("bigint").alias("positives"),
                     F.col("N").cast("bigint").alias("negatives"), auc.alias("auc"))
    return out.withColumn("gini", 2 * F.col("auc") - 1)


def average_precision(scored: DataFrame, group_by: tuple = ()) -> DataFrame:
    """Σ over distinct scores of Δrecall × precision, NULL without positives."""
    pts = score_points(scored, group_by)
    term = (F.col("pos") / F.col("P")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return pts.groupBy(*group_by).agg(F.sum(F.when(F.col("P") > 0, term)).alias("average_precision"))


def ks_statistic(scored: DataFrame, group_by: tuple = ()) -> DataFrame:
    """max(TPR − FPR) over the ROC points, never below 0, with the smallest score reaching it."""
    roc = roc_curve(scored, group_by).withColumn("_gap", F.col("tpr") - F.col("fpr"))
    best = roc.groupBy(*group_by).agg(F.greatest(F.max("_gap"), F.lit(0.0)).alias("ks"))
    at = (roc.join(best, list(group_by), "inner") if group_by else roc.crossJoin(best)).where(
        F.col("_gap") == F.col("ks")).groupBy(*group_by).agg(F.min("score").alias("at_score"))
    # Without groups both sides are global aggregates of exactly one row.
    out = best.join(at, list(group_by), "left") if group_by else best.crossJoin(at)
    return out.select(*group_by, "ks", "at_score",
                      F.when(F.col("ks") > 0.40, "Good").otherwise("Moderate").alias("ks_rating"))


def approx_auc(scored: DataFrame, digits: int = 5) -> DataFrame:
    """AUC estimated in one pass from a histogram of scores rounded to ``digits`` digits.

    Pairs of different labels in one bin count half, so the error is at most
    half their share among all such pairs: below 0.005 unless a hundredth of
    the pairs have scores within 10**-digits of each other.
    """
    binned = scored.select("label", F.round("score", digits).alias("score"))
    hist = binned.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                       F.count_if(F.col("label") != 1).alias("neg"))
    totals = hist.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"), F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"))
    return totals.crossJoin(auc_from_histogram(hist).select("auc_estimate"))


def auc_from_histogram(hist: DataFrame) -> DataFrame:
    """AUC from per-score positive and negative counts (ties count half)."""
    run = preceding_sums(hist, "score", ["pos"], descending=True, small_groups=True)
    totals = hist.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pairs = run.agg(F.sum(F.col("neg").cast("double") * (F.col("pos_before") + F.col("pos") / 2.0)).alias("_pairs"))
    return pairs.crossJoin(totals).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_pairs") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc_estimate"))


def ranking_summary(scored: DataFrame, group_by: tuple) -> DataFrame:
    """Loans, AUC, Gini, KS and average precision per group from one set of score points."""
    pts = score_points(scored, group_by)
    pairs = F.col("neg").cast("double") * ((F.col("tp") - F.col("pos")).cast("double") + F.col("pos") / 2.0)
    gap = F.col("tp") / F.col("P") - F.col("fp") / F.col("N")
    ap_term = (F.col("pos") / F.col("P")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    out = pts.groupBy(*group_by, "P", "N").agg(
        F.sum(pairs).alias("_pairs"), F.max(gap).alias("_ks"), F.sum(ap_term).alias("_ap"))
    valid = (F.col("P") > 0) & (F.col("N") > 0)
    auc = F.when(valid, F.col("_pairs") / (F.col("P").cast("double") * F.col("N").cast("double")))
    return out.select(*group_by, (F.col("P") + F.col("N")).cast("bigint").alias("loans"),
                      auc.alias("auc"), (2 * auc - 1).alias("gini"),
                      F.when(valid, F.greatest(F.col("_ks"), F.lit(0.0))).alias("ks"),
                      F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"))
