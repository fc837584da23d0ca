"""Readers for the raw lending tables.

Tables are Parquet files or folders named after the table below a base
folder.  Reading with the declared schema keeps column pruning and filter
pushdown at the scan; columns are cast to the declared types when a file
stores them differently (for example ``timestamp`` versus ``timestamp_ntz``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` below ``base_dir`` (``name.parquet`` if present, else ``name``)."""
    candidate = f"{base_dir.rstrip('/')}/{name}.parquet"
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return f"{base_dir.rstrip('/')}/{name}"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    Columns that are absent from the stored file are added as typed NULLs, so
    an older extract still loads.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            current = df.schema[field.name].dataType
            c = F.col(field.name)
            c = c if current == field.dataType else c.try_cast(field.dataType)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                # NaN compares above every number in Spark; a missing value is NULL.
                c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(base_dir, name)), name)


@dataclass
class LendingTables:
    """Lazily read raw tables of one lending book."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
