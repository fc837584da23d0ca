"""Intermediate tables in the folder that all executors share.

Jobs that read an intermediate result more than once write it as Parquet below
``spark.checkpoint.dir``: the lineage ends there, so a lost executor costs a
re-read and not a recomputation.  The folders are made under fresh names and
removed when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only where none is set (one machine)."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return it read back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def partitions_for(n_bytes: int, per_partition: int = 16 << 20) -> int:
    """How many groups keep each one near ``per_partition`` bytes."""
    return max(1, -(-int(n_bytes or 0) // per_partition))
