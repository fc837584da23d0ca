"""Exact duplicates against a history of texts, by a minimal perfect hash of their digests.

The history's distinct digests are numbered 0 .. n-1 without gaps by a minimal
perfect hash, built in levels: a digest takes a place in the first level where
no other falls on it, and its number is the count of taken places before.  The
slot of that number holds the whole digest and the row that stays.  A new
digest is looked up at its slot and compared there byte by byte, since the
hash sends unknown digests somewhere too.  What isn't in the history is grouped
on its own.  The index is a table, one row for each part of the digests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import saved
from .words import mixed

_U = np.uint64
#: Digests in one part of the index, about (48 bytes each).
PART_DIGESTS = 100_000
#: Places in a level for each digest that still needs one.
ROOM = 1.5
INDEX_SCHEMA = "part long, levels array<int>, taken binary, digests binary, winners binary, sizes binary"


def _places(digests: np.ndarray, level: int, n: int) -> np.ndarray:
    """A place below n for each digest (four 64-bit words), another one for each level."""
    total = np.full(len(digests), level + 1, _U)
    for word in range(4):
        total = mixed(total + digests[:, word])
    return (total % _U(n)).astype(np.int64)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """Levels of taken places for distinct digests."""
    levels = []
    while len(digests):
        places = _places(digests, len(levels), max(8, int(ROOM * len(digests))))
        hits = np.bincount(places, minlength=max(8, int(ROOM * len(digests))))
        levels.append(hits == 1)
        digests = digests[hits[places] != 1]
    return levels


def slots_of(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each digest; -1, or some slot, for one that isn't in the index."""
    slots = np.full(len(digests), -1)
    open_, before = np.arange(len(digests)), 0
    for level, taken in enumerate(levels):
        places = _places(digests[open_], level, len(taken))
        hit = taken[places]
        slots[open_[hit]] = before + np.cumsum(taken)[places[hit]] - 1
        open_, before = open_[~hit], before + int(taken.sum())
    return slots


def _digests(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["digest"].to_pylist()), _U).reshape(-1, 4)


def grouped_digests(rows: DataFrame) -> DataFrame:
    """(digest, winner, size) from (id, digest): the largest id of each digest, and how many rows have it."""
    return rows.groupBy("digest").agg(F.max("id").alias("winner"), F.count("*").alias("size"))


def build_index(history: DataFrame, parts: int) -> DataFrame:
    """The index of ``history``, which has (digest, winner, size), each digest once."""
    def build(table: pa.Table) -> pa.Table:
        digests = _digests(table)
        levels = build_levels(digests)
        order = np.argsort(slots_of(digests, levels))
        winners = table["winner"].fill_null(-1 << 63).to_numpy()
        return pa.table({
            "part": table["part"].slice(0, 1), "levels": [np.array([len(level) for level in levels], np.int32)],
            "taken": [np.packbits(np.concatenate(levels)).tobytes()], "digests": [digests[order].tobytes()],
            "winners": [winners[order].tobytes()], "sizes": [table["size"].to_numpy()[order].tobytes()]})

    return _parted(history, parts).groupBy("part").applyInArrow(build, INDEX_SCHEMA)


def _parted(rows: DataFrame, parts: int) -> DataFrame:
    return rows.withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("long"))


def look_up(index: DataFrame, new: DataFrame, parts: int) -> DataFrame:
    """(digest, winner, size, known) for all digests of the index and of ``new``, each once.

    ``new`` has (digest, winner, size), each digest once.  Known digests add
    their rows to the slot that holds them; the others stay groups of their own.
    """
    schema = "digest binary, winner long, size long, known boolean"

    def merge(part: pa.Table, new: pa.Table) -> pa.Table:
        found = _digests(new)
        winners, sizes = new["winner"].fill_null(-1 << 63).to_numpy(), new["size"].to_numpy()
        if not part.num_rows:
            held, fresh = np.zeros((0, 4), _U), np.ones(len(found), bool)
            held_winners = held_sizes = np.zeros(0, np.int64)
        else:
            row = part.to_pylist()[0]
            held = np.frombuffer(row["digests"], _U).reshape(-1, 4)
            held_winners, held_sizes = (np.frombuffer(row[c], np.int64).copy() for c in ("winners", "sizes"))
            taken = np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(row["levels"])).astype(bool)
            slots = slots_of(found, np.split(taken, np.cumsum(row["levels"])[:-1]))
            fresh = (slots < 0) | (held[slots] != found).any(axis=1)
            slots = slots[~fresh]
            held_winners[slots] = np.maximum(held_winners[slots], winners[~fresh])
            held_sizes[slots] += sizes[~fresh]
        winner = np.concatenate([held_winners, winners[fresh]])
        return pa.table({
            "digest": pa.array([d.tobytes() for d in np.concatenate([held, found[fresh]])], pa.binary()),
            "winner": pa.array(winner, mask=winner == -1 << 63), "size": np.concatenate([held_sizes, sizes[fresh]]),
            "known": np.arange(len(winner)) < len(held)})

    return index.groupBy("part").cogroup(_parted(new, parts).groupBy("part")).applyInArrow(merge, schema)


def duplicates(docs: DataFrame, in_history, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``in_history`` is a condition on the column id: the rows whose texts are
    indexed; the others are looked up.  The result is the same for any choice.
    The row with the largest id stays; null texts count as empty.  Rows that
    repeat an id and text share its fate, and a row with a null id stays only
    where no equal text has an id.
    """
    rows = saved(docs.select(F.col(id_col).cast("long").alias("id"),
                             F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest")), "digests")
    history = saved(grouped_digests(rows.where(in_history)), "history")
    new = saved(grouped_digests(rows.where(~F.coalesce(in_history, F.lit(False)))), "new-digests")
    parts = 1 + max(history.count(), new.count()) // PART_DIGESTS
    index = saved(build_index(history, parts), "index")
    groups = saved(look_up(index, new, parts), "groups")
    return rows.join(groups, "digest").select(
        "id", F.col("winner").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("winner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
