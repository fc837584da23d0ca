"""Runnable jobs over one lending book.

Each job takes a ``SparkSession`` and the folder that holds the raw tables
and returns a DataFrame (lazy unless the job writes output).  Jobs that write
put their output in the book's own folder (``spark.lendspark.output.dir``,
or the warehouse) unless an output folder is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (borrowers as borrower_ops, cohorts, conform, decisions, drift, explain, fairness, features, history,
                         metrics, profile, registry, repayment, requests, scorecards, tree_explain, validation)
from ..session import ensure_checkpoint_dir, output_folder
from ..sources import text_files
from ..sources.schemas import KEYS, LENDING_TABLES, SCHEMAS
from ..sources.tables import LendingTables


def _tables(spark: SparkSession, base_dir: str) -> LendingTables:
    return LendingTables(spark, base_dir)


def _out(spark: SparkSession, base_dir: str, name: str, out_dir: str | None) -> str:
    return out_dir or f"{output_folder(spark, base_dir)}/{name}"


def _lending(t: LendingTables) -> dict[str, DataFrame]:
    return {name: t.table(name) for name in LENDING_TABLES}


# Curation and quality -------------------------------------------------------

def ingest_lending_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write curated copies of the four raw tables; one row of counts per table."""
    return conform.ingest_lending_tables(spark, base_dir, _out(spark, base_dir, "curated", out_dir))


def exchange_csv_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand the four raw tables over as text files and take them back; the loans as read.

    ``<out_dir>/text/<table>`` has the files, ``<out_dir>/read/<table>`` what
    was read, and ``<out_dir>/broken`` the text of records that fit no table.
    """
    target = _out(spark, base_dir, "exchange", out_dir)
    for name, table in _lending(_tables(spark, base_dir)).items():
        text_files.write_csv(table, f"{target}/text/{name}")
    return read_csv_tables(spark, f"{target}/text", target)["loan_applications"]


def read_csv_tables(spark: SparkSession, text_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """The tables that text files below ``text_dir`` hold, by name; broken records go to ``<out_dir>/broken``."""
    tables, broken = {}, []
    for name in LENDING_TABLES:
        text_files.read_csv(spark, f"{text_dir}/{name}", SCHEMAS[name]).write.mode("overwrite").parquet(f"{out_dir}/read/{name}")
        records = spark.read.parquet(f"{out_dir}/read/{name}")
        aside = F.col(text_files.BROKEN)
        tables[name] = records.where(aside.isNull()).drop(text_files.BROKEN)
        broken.append(records.where(aside.isNotNull()).select(F.lit(name).alias("table"), aside.alias("record")))
    reduce(DataFrame.unionAll, broken).write.mode("overwrite").parquet(f"{out_dir}/broken")
    return tables


def validate_lending_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Broken rules per row; quarantined and clean rows are written below ``out_dir``."""
    tables = _lending(_tables(spark, base_dir))
    violations = validation.validate_lending_tables(tables)
    target = _out(spark, base_dir, "validated", out_dir)
    violations.write.mode("overwrite").parquet(f"{target}/violations")
    stored = spark.read.parquet(f"{target}/violations")
    validation.quarantine_lending_tables(tables, stored, target)
    return stored


def current_borrowers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of current borrowers; with ``out_dir``, merge into the one that is stored there."""
    borrowers = _tables(spark, base_dir).borrowers
    if out_dir:
        return borrower_ops.upsert_current_borrowers(spark, borrowers, out_dir)
    target = _out(spark, base_dir, "current_borrowers", None)
    borrower_ops.current_borrowers(borrowers).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def lending_data_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return profile.lending_data_summary(t.borrowers, t.bureau_reports, t.loan_applications, t.repayment_history)


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.missing_value_profile(_lending(_tables(spark, base_dir)))


def top_missing_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    table = features.training_feature_table(t.borrowers, t.bureau_reports, t.loan_applications)
    return profile.top_missing_columns(table)


def class_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return profile.class_overlap(t.bureau_reports, t.loan_applications)


def default_rate_by_score_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return profile.default_rate_by_score_tier(t.bureau_reports, t.loan_applications)


def default_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.default_rate_by_segment(_tables(spark, base_dir).loan_applications)


# Features --------------------------------------------------------------------

def demographic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.demographic_features(_tables(spark, base_dir).borrowers)


def bureau_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.bureau_features(_tables(spark, base_dir).bureau_reports)


def loan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return features.loan_features(t.loan_applications, t.borrowers)


def customer_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return features.customer_exposure(t.borrowers, t.loan_applications)


def customer_credit_view(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return features.customer_credit_view(t.borrowers, t.bureau_reports)


def loan_full_view(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return features.loan_full_view(t.borrowers, t.bureau_reports, t.loan_applications)


def training_feature_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the training feature table; returns the written table."""
    t = _tables(spark, base_dir)
    table = features.training_feature_table(t.borrowers, t.bureau_reports, t.loan_applications)
    target = _out(spark, base_dir, "training_feature_table", out_dir)
    table.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def income_age_percentile_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..functions.ranking import positions_with_ties
    cur = borrower_ops.current_borrowers(_tables(spark, base_dir).borrowers).select(
        "customer_id", F.col("annual_income").cast("double").alias("annual_income"), "age")
    n = cur.agg(F.count(F.lit(1)).alias("_n"))
    inc = positions_with_ties(cur, "annual_income", "customer_id", output="_income_pos")
    both = positions_with_ties(inc, "age", "customer_id", output="_age_pos")
    return both.crossJoin(F.broadcast(n)).select(
        "customer_id", (F.col("_income_pos") / F.col("_n")).alias("income_rank"),
        (F.col("_age_pos") / F.col("_n")).alias("age_rank"))


# Repayments ------------------------------------------------------------------

def repayment_behaviour(spark: SparkSession, base_dir: str) -> DataFrame:
    return repayment.repayment_behaviour(_tables(spark, base_dir).repayment_history)


def recent_repayment_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return repayment.recent_repayment_windows(_tables(spark, base_dir).repayment_history)


def longest_late_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    return repayment.longest_late_streak(_tables(spark, base_dir).repayment_history)


def repayment_status_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return repayment.repayment_status_check(_tables(spark, base_dir).repayment_history)


def loan_emi(spark: SparkSession, base_dir: str) -> DataFrame:
    return repayment.loan_emi(_tables(spark, base_dir).loan_applications)


def installment_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return repayment.installment_schedule(_tables(spark, base_dir).loan_applications)


def schedule_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return repayment.schedule_reconciliation(t.loan_applications, t.repayment_history)


def default_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return cohorts.default_vintages(t.loan_applications, t.repayment_history)


def delinquency_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.delinquency_roll_rates(_tables(spark, base_dir).repayment_history)


def features_at_application(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return history.features_at_application(t.bureau_reports, t.loan_applications, t.repayment_history)


# Scorecards, pricing and grades ----------------------------------------------------

def _logit(t: LendingTables) -> DataFrame:
    return scorecards.logit_scorecard(t.borrowers, t.bureau_reports, t.loan_applications)


def fair_lending_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return fairness.fair_lending_audit(t.borrowers, t.bureau_reports, t.loan_applications)


def measure_error_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return decisions.measure_error_costs(t.loan_applications, _logit(t), t.repayment_history)


def settle_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    return repayment.settle_installments(_tables(spark, base_dir).repayment_history)


def logit_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return _logit(_tables(spark, base_dir))


def additive_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return scorecards.additive_scorecard(t.borrowers, t.bureau_reports, t.loan_applications)


def calibrate_base_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecards.calibrate_base_rate(_logit(_tables(spark, base_dir)))


def calibrate_to_target_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecards.calibrate_to_target_rate(_logit(_tables(spark, base_dir)))


def risk_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return scorecards.risk_grade(_logit(t), t.loan_applications)


def risk_based_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return scorecards.risk_based_rate(t.bureau_reports, t.loan_applications)


def affordability_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return scorecards.affordability_ratios(t.borrowers, t.loan_applications)


def mask_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the missing-value pattern applied to copies of the book's tables."""
    t = _tables(spark, base_dir)
    tables = {"borrowers": borrower_ops.current_borrowers(t.borrowers),
              "bureau_reports": t.bureau_reports, "loan_applications": t.loan_applications}
    _, summary = scorecards.mask_values(tables, KEYS)
    return summary


# Metrics and decisions on the scorecard ----------------------------------------------

def _scored(t: LendingTables) -> DataFrame:
    return metrics.labelled_scores(_logit(t))


def confusion_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_metrics(_scored(_tables(spark, base_dir)))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(_scored(_tables(spark, base_dir)))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_curve(_scored(_tables(spark, base_dir)))


def auc_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.auc_gini(_scored(_tables(spark, base_dir)))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.average_precision(_scored(_tables(spark, base_dir)))


def ks_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.ks_statistic(_scored(_tables(spark, base_dir)))


def approx_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.approx_auc(_scored(_tables(spark, base_dir)))


def scorecard_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC, Gini, KS and average precision of both scorecards on the same labelled loans."""
    t = _tables(spark, base_dir)
    logit = _logit(t).select("loan_id", "is_default", F.col("probability").alias("p_logit"))
    additive = scorecards.additive_scorecard(t.borrowers, t.bureau_reports, t.loan_applications).select(
        "loan_id", F.col("probability").alias("p_additive"))
    both = logit.join(additive, "loan_id", "inner").where(
        F.col("p_logit").isNotNull() & F.col("p_additive").isNotNull() & F.col("is_default").isNotNull())
    stacked = both.select(F.col("is_default").cast("int").alias("label"), F.inline(F.array(
        F.struct(F.lit("additive").alias("scorecard"), F.col("p_additive").alias("score")),
        F.struct(F.lit("logit").alias("scorecard"), F.col("p_logit").alias("score")))))
    return metrics.ranking_summary(stacked, ("scorecard",))


def business_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return decisions.business_cost(_scored(_tables(spark, base_dir)))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return decisions.threshold_sweep(_scored(_tables(spark, base_dir)))


def choose_cost_threshold(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Optimal cut-off summary; the full sweep and summary are written as a JSON report."""
    sweep, summary = decisions.threshold_report(_scored(_tables(spark, base_dir)))
    target = _out(spark, base_dir, "threshold_report", out_dir)
    decisions.write_threshold_report(sweep, summary, target)
    return spark.read.schema(summary.schema).json(f"{target}/summary")


def risk_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return decisions.risk_category(_logit(_tables(spark, base_dir)))


def risk_category_relative(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return decisions.risk_category_relative(_logit(t), t.model_versions)


def linear_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return explain.linear_contributions(t.borrowers, t.bureau_reports, t.loan_applications)


def reason_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return explain.reason_codes(t.borrowers, t.bureau_reports, t.loan_applications)


def tree_shap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contributions of every feature of the saved tree model, for all loans."""
    t = _tables(spark, base_dir)
    frame = features.model_frame(t.borrowers, t.bureau_reports, t.loan_applications, labelled_only=False)
    return tree_explain.tree_shap(frame, t.model_trees)


# Model registry ------------------------------------------------------------------

def model_version_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.model_version_catalog(_tables(spark, base_dir).model_versions)


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.model_leaderboard(_tables(spark, base_dir).model_versions)


def top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.top_features(_tables(spark, base_dir).model_versions)


# Scoring requests ---------------------------------------------------------------

def validate_score_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated requests; valid and rejected requests are written to separate folders."""
    validated = requests.validate_score_requests(_tables(spark, base_dir).score_requests)
    target = _out(spark, base_dir, "validated_requests", out_dir)
    validated.write.mode("overwrite").parquet(f"{target}/all")
    stored = spark.read.parquet(f"{target}/all")
    requests.write_validated_requests(stored, target)
    return stored


def rejection_reasons_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.rejection_reasons_by_channel(_tables(spark, base_dir).score_requests)


def request_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far valid scoring requests have moved from the loan book, per feature."""
    t = _tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    book = drift.book_value_counts(t.borrowers, t.bureau_reports, t.loan_applications).checkpoint()
    return drift.request_drift(book, requests.validate_score_requests(t.score_requests).where("is_valid"))
