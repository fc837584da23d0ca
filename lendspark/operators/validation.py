"""Constraint checks of the raw lending tables.

Every row-level rule (not-null, range, value list) of a table is evaluated in
one projection that emits the array of broken rule names; key and reference
rules are aggregates and anti-joins.  Reference checks first reduce the child
table to its distinct foreign keys (partial aggregation, so the business
account's many rows collapse before any shuffle), find the orphan keys, and
only then pick out the child rows that carry them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import (EDUCATION_LEVELS, EMPLOYMENT_TYPES, GENDERS, KEYS, LOAN_STATUSES, LOAN_TYPES,
                               MARITAL_STATUSES, PAYMENT_METHODS, RISK_GRADES)

NOT_NULL = {
    "borrowers": ["customer_id", "age", "annual_income"],
    "bureau_reports": ["credit_id", "customer_id"],
    "loan_applications": ["loan_id", "customer_id", "loan_amount", "loan_term_months", "interest_rate",
                          "application_date"],
    "repayment_history": ["repayment_id", "loan_id", "customer_id", "installment_number", "due_date", "amount_due"],
}

# (column, lower bound, upper bound, lower bound exclusive)
RANGES = {
    "borrowers": [("age", 18, 80, False), ("dependents", 0, 10, False), ("city_tier", 1, 3, False)],
    "bureau_reports": [("credit_score", 300, 900, False)],
    "loan_applications": [("loan_amount", 0, None, True), ("loan_term_months", 3, 360, False),
                          ("interest_rate", 1, 40, False)],
    "repayment_history": [("installment_number", 1, None, False)],
}

VALUE_LISTS = {
    "borrowers": {"gender": GENDERS, "marital_status": MARITAL_STATUSES, "education": EDUCATION_LEVELS,
                  "employment_type": EMPLOYMENT_TYPES},
    "bureau_reports": {},
    "loan_applications": {"loan_type": LOAN_TYPES, "status": LOAN_STATUSES, "risk_grade": RISK_GRADES},
    "repayment_history": {"payment_method": PAYMENT_METHODS},
}

# (child table, column, parent table, parent column)
REFERENCES = [
    ("bureau_reports", "customer_id", "borrowers", "customer_id"),
    ("loan_applications", "customer_id", "borrowers", "customer_id"),
    ("repayment_history", "customer_id", "borrowers", "customer_id"),
    ("repayment_history", "loan_id", "loan_applications", "loan_id"),
]


def row_rules(table: str) -> list[tuple[str, object]]:
    """(rule name, broken-condition column) pairs of the row-level rules of ``table``."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL[table]]
    for c, lo, hi, lo_exclusive in RANGES[table]:
        v = F.col(c)
        bad = (v <= lo) if lo_exclusive else (v < lo)
        if hi is not None:
            bad = bad | (v > hi)
        rules.append((f"range:{c}", F.coalesce(bad, F.lit(False))))
    for c, values in VALUE_LISTS[table].items():
        rules.append((f"value_list:{c}", F.coalesce(~F.col(c).isin(values), F.lit(False))))
    return rules


def row_violations(df: DataFrame, table: str) -> DataFrame:
    key = KEYS[table]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules(table)]))
    return (df.select(F.col(key).alias("row_key"), broken.alias("_rules"))
            .where(F.size("_rules") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("_rules").alias("rule")))


def duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    key = KEYS[table]
    return (df.groupBy(F.col(key).alias("row_key")).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), "row_key", F.lit("duplicate_key").alias("rule")))


def orphan_rows(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    key = KEYS[child_table]
    child_keys = child.where(F.col(column).isNotNull()).select(column).distinct()
    parent_keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    missing = child_keys.join(parent_keys, column, "left_anti")
    return (child.join(missing, column, "left_semi")
            .select(F.lit(child_table).alias("table_name"), F.col(key).alias("row_key"),
                    F.lit(f"orphan:{column}").alias("rule")))


def validate_lending_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row key, broken rule), without repeats."""
    parts = []
    for name, df in tables.items():
        parts.append(row_violations(df, name))
        parts.append(duplicate_keys(df, name))
    for child, column, parent, parent_column in REFERENCES:
        parts.append(orphan_rows(tables[child], child, column, tables[parent], parent_column))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["table_name", "row_key", "rule"])


def quarantine_lending_tables(tables: dict[str, DataFrame], violations: DataFrame, out_dir: str) -> None:
    """Write breaking rows with their rules to ``<out_dir>/quarantine/<table>`` and the other
    rows to ``<out_dir>/clean/<table>`` (overwriting)."""
    for name, df in tables.items():
        key = KEYS[name]
        rules = (violations.where(F.col("table_name") == name)
                 .groupBy("row_key").agg(F.array_sort(F.collect_set("rule")).alias("broken_rules")))
        tagged = df.join(rules, df[key] == rules["row_key"], "left").drop("row_key")
        tagged.where(F.col("broken_rules").isNotNull()).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/quarantine/{name}")
        tagged.where(F.col("broken_rules").isNull()).drop("broken_rules").write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/clean/{name}")
