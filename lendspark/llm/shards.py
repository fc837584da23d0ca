"""Shards of nearly equal size from ordered groups that must stay whole.

Equal texts form one group, groups are ordered by a hash of the text, and each
shard takes a run of adjacent groups.  The least possible size of the largest
shard is found by binary search: a size is feasible when shards filled greedily
to it hold everything.  A group that alone sets this size gets a shard of its
own, and the search is repeated for the other groups and shards, so that one
heavy group doesn't leave shards empty.

The groups stay on the executors.  The driver sees totals over ranges of the
hash (a bounded number), which bound the answer from both sides; only ranges in
which a cut may fall are looked at more finely, until the bounds meet.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import saved

#: Bits of the hash by which ranges are told apart at first, and how many more each closer look adds.
FIRST_BITS, MORE_BITS = 14, 8
#: Rows of a shard are numbered in this many parts, so that no task sorts a whole shard.
SLOT_PARTS = 64


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_size(column: str) -> Column:
    """UTF-8 bytes of the text and 16 more for its id and length."""
    return F.octet_length(_text(column)).cast("long") + 16


def text_key(column: str) -> Column:
    return F.xxhash64(_text(column))


@dataclass(frozen=True)
class Range:
    """Groups whose keys begin with ``prefix``: their number, total weight, heaviest one and first key."""

    bits: int
    prefix: int
    groups: int
    weight: int
    heaviest: int
    first: int

    @property
    def whole(self) -> bool:
        return self.groups == 1


def _ranges(groups: DataFrame, bits: int, within: list[Range] | None = None) -> list[Range]:
    if within is not None:
        groups = groups.where(F.shiftright("key", 64 - within[0].bits).isin([r.prefix for r in within]))
    found = groups.groupBy(F.shiftright("key", 64 - bits).alias("prefix")).agg(
        F.count("*").alias("groups"), F.sum("weight").alias("weight"), F.max("weight").alias("heaviest"), F.min("key").alias("first"))
    return [Range(bits, r.prefix, r.groups, int(r.weight), int(r.heaviest), r.first) for r in found.collect()]


def _fill(ranges: list[Range], ends: list[int], capacity: int, n_shards: int, hopeful: bool) -> list[int] | None:
    """Where greedy shards end, in weight before the cut; None if they can't hold everything.

    A cut inside a range of several groups is not known exactly: hopeful takes
    the latest place it can have, otherwise the earliest.
    """
    cuts, at = [], 0
    for _ in range(n_shards):
        if at + capacity >= ends[-1]:
            return cuts
        i = bisect_right(ends, at + capacity)
        begin = ends[i - 1] if i else 0
        if ranges[i].whole:
            cut = begin
        else:
            cut = at + capacity if hopeful else max(begin, at + capacity - ranges[i].heaviest + 1)
        if cut <= at:
            return None
        cuts.append(cut)
        at = cut
    return None


def _least_capacity(ranges: list[Range], ends: list[int], n_shards: int, hopeful: bool) -> int:
    low, high = max(max(r.heaviest for r in ranges), -(-ends[-1] // n_shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ranges, ends, middle, n_shards, hopeful) is None:
            low = middle + 1
        else:
            high = middle
    return low


def minimax_cuts(groups: DataFrame, n_shards: int) -> tuple[list[int], int]:
    """First key of the second and each later shard, and the least possible size of the largest one.

    ``groups`` has (key, weight), each key once, weights above 0.
    """
    ranges, bits = _ranges(groups, FIRST_BITS), FIRST_BITS
    while ranges:
        ranges.sort(key=lambda r: r.first)
        ends = list(accumulate(r.weight for r in ranges))
        low, high = (_least_capacity(ranges, ends, n_shards, hopeful) for hopeful in (True, False))
        early, late = _fill(ranges, ends, low, n_shards, False), _fill(ranges, ends, high, n_shards, True)
        late = late or []
        early = early if early is not None else _early(ranges, ends, low, len(late))
        doubtful = sorted({i for a, b in zip(early, late) for i in range(bisect_right(ends, a - 1), min(bisect_right(ends, b), len(ends) - 1) + 1)
                           if not ranges[i].whole})
        if not doubtful:
            cuts = _fill(ranges, ends, high, n_shards, False) or []
            return [ranges[bisect_right(ends, cut)].first for cut in cuts], high
        bits = min(64, bits + MORE_BITS)
        finer = []
        for level in sorted({ranges[i].bits for i in doubtful}):
            finer += _ranges(groups, bits, [ranges[i] for i in doubtful if ranges[i].bits == level])
        gone = set(doubtful)
        ranges = [r for i, r in enumerate(ranges) if i not in gone] + finer
    return [], 0


def _early(ranges: list[Range], ends: list[int], capacity: int, n: int) -> list[int]:
    """The earliest ends of n greedy shards when a size is too small to hold everything."""
    cuts, at = [], 0
    for _ in range(n):
        i = min(bisect_right(ends, at + capacity), len(ends) - 1)
        begin = ends[i - 1] if i else 0
        at = max(at, begin if ranges[i].whole else max(begin, at + capacity - ranges[i].heaviest + 1))
        cuts.append(at)
    return cuts


@dataclass(frozen=True)
class Plan:
    """The first shards hold one heavy group each, by key; the others are runs of the remaining groups between ``cuts``."""

    alone: list[int]
    cuts: list[int]


def plan_shards(groups: DataFrame, n_shards: int) -> Plan:
    """Shards for ``groups`` as in minimax_cuts, with heavy groups set apart."""
    alone: list[int] = []
    while len(alone) < n_shards:
        rest = groups.where(~F.col("key").isin(alone)) if alone else groups
        cuts, largest = minimax_cuts(rest, n_shards - len(alone))
        heavy = [r.key for r in rest.where(F.col("weight") >= largest).select("key").collect()]  # each fills a shard
        if not heavy:
            return Plan(alone, cuts)
        alone += sorted(heavy)
    return Plan(alone, [])


def shard_of(key: Column, plan: Plan) -> Column:
    keys = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    run = F.size(F.filter(keys(plan.cuts), lambda cut: cut <= key)) if plan.cuts else F.lit(0)
    if not plan.alone:
        return run
    place = F.array_position(keys(plan.alone), key)
    return F.when(place > 0, place - 1).otherwise(len(plan.alone) + run)


def numbered(rows: DataFrame, shard_col: str, order_col: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, without gaps."""
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(SLOT_PARTS)))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parted.groupBy(shard_col, "_part").count().select(  # as many rows as shards times parts
        shard_col, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    place = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(F.col(order_col).asc_nulls_first()))
    return parted.withColumn("slot", (place - 1).cast("long")).join(F.broadcast(begins), [shard_col, "_part"]).withColumn(
        "slot", F.col("slot") + F.col("_begin")).drop("_part", "_begin")


def text_plan(docs: DataFrame, n_shards: int, text_col: str = "text") -> Plan:
    sized = docs.select(text_key(text_col).alias("key"), text_size(text_col).alias("size"))
    return plan_shards(saved(sized.groupBy("key").agg(F.sum("size").alias("weight")), "groups"), n_shards)


def with_shard(docs: DataFrame, n_shards: int, text_col: str = "text", shard_col: str = "shard") -> DataFrame:
    """Every row of ``docs`` with its shard, 0 to ``n_shards`` - 1; no row moves for it.

    Null texts count as empty, and repeated rows stay together.  With fewer
    groups than shards, the last shards stay empty.
    """
    return docs.withColumn(shard_col, shard_of(text_key(text_col), text_plan(docs, n_shards, text_col)).cast("int"))


def shard_list(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row: where it goes, without its text."""
    rows = saved(docs.select(F.col(id_col).alias("id"), text_size(text_col).alias("size"),
                             F.crc32(_text(text_col)).alias("text_crc32"), text_key(text_col).alias("key")), "sizes")
    plan = plan_shards(saved(rows.groupBy("key").agg(F.sum("size").alias("weight")), "groups"), n_shards)
    placed = rows.withColumn("shard", shard_of(F.col("key"), plan).cast("int"))
    return numbered(placed, "shard", "id").select("id", "size", "text_crc32", "shard", "slot")
