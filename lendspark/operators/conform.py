"""Conforming raw tables: canonical category text and generated columns.

``ingest_lending_tables`` turns the four raw tables into curated tables:
exact repeated rows written once, listed category spellings restored and the
generated columns recomputed.  Invalid rows are kept; validation is a
separate job (``operators.validation``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import canonical, trimmed
from ..sources.schemas import CATEGORY_COLUMNS, LENDING_TABLES, SCHEMAS
from ..sources.tables import read_table


def credit_utilization(balance="current_balance", limit="total_credit_limit"):
    """``least(balance/limit, 1)`` at 4 dp when the limit is above 0, 0 when it
    is 0 or less, NULL when either input is NULL; ``decimal(5,4)``."""
    b, lim = F.col(balance), F.col(limit)
    value = (F.when(b.isNull() | lim.isNull(), F.lit(None))
             .when(lim > 0, F.round(F.least(b.cast("double") / lim.cast("double"), F.lit(1.0)), 4))
             .otherwise(F.lit(0.0)))
    return value.try_cast("decimal(5,4)")


def monthly_income(annual="annual_income"):
    """``annual_income / 12`` at 2 dp, ``decimal(10,2)`` (NULL on overflow).

    Files may hold more digits than their column declares, so the division gets room for them.
    """
    return F.round(F.col(annual).cast("decimal(20,2)") / F.lit(12), 2).try_cast("decimal(10,2)")


def canonicalise(df: DataFrame, table: str) -> DataFrame:
    """Restore listed spellings of the table's category columns; trim other text."""
    replacements = {}
    for field in SCHEMAS[table].fields:
        if field.name not in df.columns or field.dataType.typeName() != "string":
            continue
        values = CATEGORY_COLUMNS.get(table, {}).get(field.name)
        replacements[field.name] = canonical(field.name, values) if values else trimmed(field.name)
    return df.withColumns(replacements) if replacements else df


def with_generated_columns(df: DataFrame, table: str) -> DataFrame:
    if table == "borrowers":
        return df.withColumn("monthly_income", monthly_income())
    if table == "bureau_reports":
        return df.withColumn("credit_utilization", credit_utilization())
    return df


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Canonical text plus generated columns, in declared column order."""
    return with_generated_columns(canonicalise(df, table), table)


def ingest_lending_tables(spark: SparkSession, raw_dir: str, curated_dir: str,
                          tables: list[str] = LENDING_TABLES) -> DataFrame:
    """Write one curated Parquet table per raw table below ``curated_dir`` (overwriting).

    Returns one row per table: ``table_name``, ``rows_read``, ``rows_written``.
    """
    rows = []
    for name in tables:
        raw = read_table(spark, raw_dir, name)
        rows_read = raw.count()
        curated = conform_table(raw.distinct(), name)
        target = f"{curated_dir.rstrip('/')}/{name}"
        curated.write.mode("overwrite").parquet(target)
        rows_written = spark.read.parquet(target).count()
        rows.append((name, rows_read, rows_written))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")
