"""Spark session helpers.

Jobs never hard-code cluster settings.  ``build_session`` is a convenience for
command-line runs and tests; on a cluster the session is created by the
platform and only the options that are unset are filled in.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_SETTING = "spark.lendspark.output.dir"

# Options that suit the lending jobs: adaptive execution (runtime broadcast
# decisions with a size check, partition coalescing and skew-join splitting for
# skewed keys), UTC session time, Arrow transfer for the few pandas steps, and
# streaming state on disk, as the streams remember every id they have seen.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(app_name: str = "lendspark", master: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended options."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Fill in the recommended options that the session does not set yet."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use ``spark.checkpoint.dir``, a folder that every executor reaches; where it is unset, one below the warehouse."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{_output_root(spark)}/checkpoints")


def _output_root(spark: SparkSession) -> str:
    return (spark.conf.get(OUTPUT_SETTING, None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/lendspark").rstrip("/")


def output_folder(spark: SparkSession, base_dir: str) -> str:
    """Where jobs keep what they write about one lending book: the same folder in every session.

    It lies below ``spark.lendspark.output.dir``, or below the warehouse where
    that is unset.  Books are told apart by the path of their tables.
    """
    book = base_dir.rstrip("/")
    return f"{_output_root(spark)}/{book.rsplit('/', 1)[-1]}-{hashlib.md5(book.encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
