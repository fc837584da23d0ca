"""Stretches of a text that say the same words over and over.

All suffixes of a text's words are sorted by doubling: ranks of their first 1,
2, 4, ... words are kept, so that how much two places share, to the right or to
the left, is exact and takes a few steps.  Two neighbouring places i and i + p
that share exactly p words are the last square of a stretch with period p.
They lie in different branches of an interval of the suffix array whose common
prefix is p words long, so each suffix of an interval's smaller branch looks up
where the suffixes p words before and after it stand.  Every square is then
turned to the left as far as its period holds, and squares that arrive at the
same stretch are one run, with the least period.

The work is done for about a million words at a time with array operations.
Runs do not cross texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are sorted together; a longer text is sorted on its own.
BATCH_WORDS = 1 << 20
#: Suffixes looked up at a time.
LOOKUPS = 1 << 21


def _group_starts(new: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def prefix_ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of the first 1, 2, 4, ... words of every suffix, up to the first size at which no two are equal.

    ``words`` are numbers that already tell texts apart, ``ends`` the end of each place's text.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank, levels, size = np.zeros(n, np.int64), [], 1
    rank[order] = _group_starts(np.diff(words[order], prepend=-1) != 0)
    open_ = np.arange(n)
    while True:
        levels.append(np.append(rank, -1).astype(np.int32))
        open_ = open_[np.bincount(rank, minlength=n)[rank[open_]] > 1]
        if not len(open_):
            return levels
        after = open_ + size
        following = np.where(after < ends[open_], rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[open_] * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        old = rank[open_]
        rank[open_] = old + _group_starts(np.diff(keys, prepend=-1) != 0) - _group_starts(np.diff(old, prepend=-1) != 0)
        size *= 2


def shared_after(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words follow alike from places a and b on."""
    length = np.zeros(len(a), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        length += (levels[power][a + length] == levels[power][b + length]).astype(np.int64) << power
    return length


def shared_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many words are alike just before places a < b; ``begins`` is where a's text begins."""
    length = np.zeros(len(a), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        at = a - length - (1 << power)
        alike = (at >= begins) & (levels[power][np.maximum(at, 0)] == levels[power][np.maximum(at + b - a, 0)])
        length += alike.astype(np.int64) << power
    return length


def _nearest_less(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each place above 0 the nearest one before it with a smaller (or equal) value; the first value is 0."""
    before = np.arange(len(values)) - 1
    open_ = np.flatnonzero(values)
    while len(open_):
        there = values[before[open_]]
        open_ = open_[there > values[open_] if or_equal else there >= values[open_]]
        before[open_] = before[before[open_]]
    return before


def last_squares(levels: list[np.ndarray], begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of every square that the word after it does not continue."""
    place_of = levels[-1][:-1].astype(np.int64)
    n = len(place_of)
    suffixes = np.empty(n, np.int64)
    suffixes[place_of] = np.arange(n)
    common = np.zeros(n + 1, np.int64)
    alike = 1 + np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    common[alike] = shared_after(levels, suffixes[alike - 1], suffixes[alike])
    # An interval's branches are joined from left to right: all before border k with the one after it.
    left = _nearest_less(common, or_equal=False)[alike]
    right = n - _nearest_less(common[::-1], or_equal=True)[n - alike]
    small_left = alike - left <= right - alike
    first, last = np.where(small_left, left, alike), np.where(small_left, alike, right)
    other, other_last = np.where(small_left, alike, left), np.where(small_left, right, alike)
    places, periods = [], []
    total = np.cumsum(last - first)
    cuts = np.searchsorted(total, np.arange(LOOKUPS, total[-1] if len(total) else 0, LOOKUPS))
    for some in np.split(np.arange(len(alike)), cuts):
        sizes = last[some] - first[some]
        node = np.repeat(some, sizes)
        i = suffixes[np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[node]]
        period = common[alike[node]]
        for j, inside in ((i + period, i + period < ends[i]), (i - period, i - period >= begins[i])):
            at = place_of[np.where(inside, j, i)]
            found = np.flatnonzero(inside & (at >= other[node]) & (at < other_last[node]))
            places.append(np.minimum(i, j)[found]), periods.append(period[found])
    return np.concatenate(places), np.concatenate(periods)


def runs_of(words: np.ndarray, sizes: np.ndarray, times: int = 2, least: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs that repeat ``times`` times and have ``least`` words, by start and period.

    ``words`` are the numbered words of texts one after another, ``sizes`` the number of words of each text.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    borders = np.cumsum(sizes)
    ends, begins = np.repeat(borders, sizes), np.repeat(borders - sizes, sizes)
    levels = prefix_ranks(begins * (int(words.max()) + 1) + words, ends)
    place, period = last_squares(levels, begins, ends)
    turned = shared_before(levels, place, place + period, begins[place])
    start, length = place - turned, turned + 2 * period
    long = np.flatnonzero(length >= np.maximum(times * period, least))
    long = long[np.lexsort([period[long], length[long], start[long]])]
    start, length, period = start[long], length[long], period[long]
    new = np.ones(len(long), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _answers(texts: list[list[bytes]], times: int, least: int) -> Iterator[tuple[list[dict], bytes]]:
    """For each text its runs, and its words without their repetitions."""
    sizes = np.array([len(words) for words in texts])
    every = pa.array([word for words in texts for word in words], pa.large_binary()).dictionary_encode()
    numbers = every.indices.to_numpy().astype(np.int64)
    starts, lengths, periods = runs_of(numbers, sizes, times, least)
    borders = np.cumsum(sizes) - sizes
    owner = np.searchsorted(starts, np.append(borders, len(numbers)))
    change = np.bincount(starts + periods, minlength=len(numbers) + 1) - np.bincount(starts + lengths, minlength=len(numbers) + 1)
    kept = np.cumsum(change) == 0
    for words, border, a, b in zip(texts, borders.tolist(), owner, owner[1:]):
        runs = [{"start": s - border, "length": n, "period": p}
                for s, n, p in zip(starts[a:b].tolist(), lengths[a:b].tolist(), periods[a:b].tolist())]
        if runs:
            words = [words[i] for i in np.flatnonzero(kept[border:border + len(words)])]
        yield runs, b" ".join(words)


def with_runs(docs: DataFrame, times: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row.

    ``runs`` lists the start, length and period, in words, of each stretch that
    repeats its first ``period`` words ``times`` times or more, has ``least``
    words or more and cannot be made longer.  ``collapsed`` has the text's words
    with one space between them, without the repetitions: of each run only the
    first period stays.  Words are separated by ASCII white space.  Null and
    empty texts have no runs and collapse to an empty text; repeated rows are
    returned as often as they come.
    """
    def answered(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs, collapsed = zip(*_answers(texts, times, least))
        span = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(runs, span), pa.array(collapsed, pa.string())],
                                          ["id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, n = [], [], 0
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                if ids and n + len(words) > BATCH_WORDS:
                    yield answered(ids, texts)
                    ids, texts, n = [], [], 0
                ids.append(id_), texts.append(words)
                n += len(words)
            if ids:
                yield answered(ids, texts)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
