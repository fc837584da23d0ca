"""Distributed ordered running sums and ranks.

A window ordered over a whole table (or over a handful of classes) runs in a
single task.  These helpers keep the work spread out:

1. Approximate quantiles of the ordering key give ``n_buckets`` order-preserving
   key ranges (one pass; only the bucket bounds reach the driver, a list whose
   length is the bucket count, not the data size).
2. Each row gets its bucket with ``Bucketizer`` (binary search in the JVM).
3. Bucket totals are summed (partial aggregation before the shuffle) and turned
   into offsets with a window over at most ``groups × n_buckets`` rows.
4. The offsets are joined back and a window partitioned by (group, bucket)
   finishes the running sum inside each bucket.

Every bucket holds about ``1/n_buckets`` of the rows of its group, so a group
with a third of all rows (for example one class of a binary label) is still
split across many tasks.  The key should be (nearly) unique within a group:
callers aggregate equal keys first (``groupBy(key)``) and pass counts as
weights, which also removes hot key values.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_order_bucket"


def default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, 2 * parts)


def _bucketize(df: DataFrame, key: str, n_buckets: int, relative_error: float) -> DataFrame:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.approxQuantile(key, probs, relative_error) if probs else []
    inner = sorted({float(b) for b in bounds if b is not None})
    splits = [float("-inf")] + inner + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(_BUCKET, F.lit(0.0))
    bucketizer = Bucketizer(splits=splits, inputCol=key, outputCol=_BUCKET, handleInvalid="keep")
    return bucketizer.transform(df)


def preceding_sums(df: DataFrame, key: str, weights: list[str], *, group_by: tuple = (),
                   tie_breakers: tuple = (), descending: bool = False,
                   n_buckets: int | None = None, relative_error: float = 0.001,
                   small_groups: bool = True, suffix: str = "_before") -> DataFrame:
    """Add ``<w><suffix>``: the sum of ``w`` over rows of the same group that come
    strictly before the row in the order of ``key`` (then ``tie_breakers``).

    ``key`` must be numeric and NULL-free.  ``descending`` orders from the
    largest key.  ``small_groups`` says the number of groups is bounded (a
    label, a model name), so the offset table - at most groups × buckets rows -
    is broadcast; otherwise it is joined by key.
    """
    group_by = tuple(group_by)
    n_buckets = n_buckets or default_buckets(df)
    order_key = "_order_key"
    base = df.withColumn(order_key, (-F.col(key) if descending else F.col(key)).cast("double"))
    bucketed = _bucketize(base, order_key, n_buckets, relative_error)

    totals = bucketed.groupBy(*group_by, _BUCKET).agg(*[F.sum(w).alias(w) for w in weights])
    before_bucket = Window.partitionBy(*group_by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_by, _BUCKET,
        *[F.coalesce(F.sum(w).over(before_bucket), F.lit(0)).alias(f"{w}_offset") for w in weights])
    if small_groups:
        offsets = F.broadcast(offsets)
    joined = bucketed.join(offsets, [*group_by, _BUCKET], "inner")

    order_cols = [F.col(order_key)] + [F.col(t) for t in tie_breakers]
    within = Window.partitionBy(*group_by, _BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"{w}_offset") + F.coalesce(F.sum(w).over(within), F.lit(0))).alias(f"{w}{suffix}")
          for w in weights])
    return out


def positions(df: DataFrame, key: str, tie_breaker: str, *, group_by: tuple = (),
              n_buckets: int | None = None, small_groups: bool = True, output: str = "position") -> DataFrame:
    """Zero-based position of each row within its group, ordered by ``key`` then ``tie_breaker``.

    ``key`` should be nearly unique (a hash or a unique id); equal keys are
    ordered by ``tie_breaker``.  For a key with heavy repeats use
    :func:`positions_with_ties`.
    """
    ones = df.withColumn("_one", F.lit(1))
    out = preceding_sums(ones, key, ["_one"], group_by=group_by, tie_breakers=(tie_breaker,),
                         n_buckets=n_buckets, small_groups=small_groups, suffix="_before")
    return out.withColumnRenamed("_one_before", output).drop("_one")


def positions_with_ties(df: DataFrame, key: str, tie_breaker: str, *, n_buckets: int | None = None,
                        output: str = "position") -> DataFrame:
    """Zero-based position ordered by ``key`` (NULL first) then a unique ``tie_breaker``.

    Works when one key value holds a large share of the rows: the rows are
    first counted per distinct key, the counts are turned into the number of
    rows before each key value, and the rank inside a key value is computed
    with ``tie_breaker`` buckets, so a hot key value is split across tasks.
    """
    sort_key = "_rank_key"
    keyed = df.withColumn(sort_key, F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    counts = keyed.groupBy(sort_key).agg(F.count(F.lit(1)).alias("_rows"))
    before_value = preceding_sums(counts, sort_key, ["_rows"], n_buckets=n_buckets, small_groups=True)
    within_value = positions(keyed, tie_breaker, tie_breaker, group_by=(sort_key,),
                             n_buckets=n_buckets, small_groups=False, output="_within")
    joined = within_value.join(before_value.select(sort_key, "_rows_before"), sort_key, "inner")
    return joined.withColumn(output, F.col("_rows_before") + F.col("_within")).drop(
        sort_key, "_rows_before", "_within")
