"""Benchmark items that occur in documents, word for word or nearly so.

Each document is compared with an item through windows as long as the item.  A
window counts when its word shingles and the item's, with repeats as weights,
have a similarity (shared over joint weight) of at least the threshold.  Such a
window lacks few of the item's shingles, so it holds one of the item's rarest,
of which one more are filed than may be lacking; phrases that many items have in
common are not among them.  Only windows around a filed shingle get a SimHash
fingerprint; fingerprints look up the items of their length through a
multi-index over eight bit ranges, which finds every one within the radius; and
the candidates are verified exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import pieces, words_of

_U = np.uint64
#: Windows at the threshold differ from their item in about 10 of 64 bits; 24 is five deviations further.
RADIUS = 24
#: Items are matched in blocks of this many bytes of text; each block is one pass over the documents.
BLOCK_BYTES = 16 << 20
_RANGES = 8


def _prints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(_U)[:, 0]


def _signs(hashes: np.ndarray) -> np.ndarray:
    """+1 and -1 for the set and clear bits of each hash."""
    return 2 * np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) - 1


def _rarest(items: list[np.ndarray], threshold: float) -> list[np.ndarray]:
    """Of each item the shingles that fewest items have, just so many that a similar window has one of them."""
    known, uses = np.unique(np.concatenate([np.unique(own) for own in items]), return_counts=True)
    filed = []
    for own in items:
        rare_first = np.lexsort([own, uses[np.searchsorted(known, own)]])
        filed.append(own[rare_first[:len(own) + 1 - ceil(threshold * len(own) - 1e-9)]])
    return filed


class SameLength:
    """Items with the same number of shingles, found by fingerprint."""

    def __init__(self, items: list[int], shingles: list[np.ndarray]):
        self.items = np.array(items)
        self.weights = [Counter(s.tolist()) for s in shingles]
        self.prints = np.array([_prints(_signs(s).sum(axis=0)[None])[0] for s in shingles], _U)
        # Of a distance up to the radius, one range has its eighth part at most.
        ranges = self.prints.view(np.uint8).reshape(-1, _RANGES)
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ ranges)
        self.near = (apart <= RADIUS // _RANGES).transpose(2, 0, 1)

    def best(self, prints: np.ndarray, windows: list[np.ndarray] | np.ndarray, threshold: float) -> dict[int, tuple[float, int]]:
        """Item to (similarity, window) for items that reach the threshold."""
        ranges = prints.view(np.uint8).reshape(-1, _RANGES)
        filed = np.logical_or.reduce([self.near[i, ranges[:, i]] for i in range(_RANGES)])
        window, item = np.nonzero(filed)
        apart = np.bitwise_count(prints[window] ^ self.prints[item])
        found: dict[int, tuple[float, int]] = {}
        for i in np.argsort(apart, kind="stable"):
            if apart[i] > RADIUS:
                break
            w, q = int(window[i]), int(item[i])
            if found.get(q, (0,))[0] < 1:
                here, there = Counter(windows[w].tolist()), self.weights[q]
                shared = (here & there).total()
                likeness = shared / (here.total() + there.total() - shared)
                if likeness >= threshold and likeness > found.get(q, (0,))[0]:
                    found[q] = likeness, w
        return {int(self.items[q]): match for q, match in found.items()}


class ItemIndex:
    """Items by shingle length (shorter than asked only for items with fewer words) and number of shingles."""

    def __init__(self, items: list[tuple[int, str | None]], shingle: int, threshold: float):
        by_size = defaultdict(list)
        shared = defaultdict(list)
        texts = pa.array([text for _, text in items], pa.string())
        for part in pieces(texts):
            words = words_of(part)
            for length in range(1, shingle + 1):
                hashes, at = words.ngrams(length)
                docs = words.doc[at]
                for row in np.unique(docs):
                    if length == min(shingle, words.counts[row]):
                        own = hashes[docs == row]
                        by_size[length, len(own)].append((items[part.first + row][0], own))
                        shared[length].append(own)
        self.groups = {key: SameLength(*zip(*group)) for key, group in by_size.items()}
        self.shingles = {}
        for length, owns in shared.items():
            filed = _rarest(owns, threshold)
            hashes = np.concatenate(filed)
            sizes = np.concatenate([np.full(len(some), len(own)) for some, own in zip(filed, owns)])
            order = np.lexsort([sizes, hashes])
            seen = np.zeros(1 << 20, bool)
            seen[hashes >> _U(44)] = True
            self.shingles[length] = hashes[order], sizes[order], seen

    def matches(self, part, threshold: float) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, similarity, first word of the best window) for some texts."""
        words = words_of(part)
        for length, (known, sizes, seen) in self.shingles.items():
            hashes, at = words.ngrams(length)
            maybe = np.flatnonzero(seen[hashes >> _U(44)])
            place = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            hits = maybe[known[place] == hashes[maybe]]
            docs = words.doc[at]
            for row in np.unique(docs[hits]):
                begin, end = np.searchsorted(docs, [row, row + 1])
                own, here = hashes[begin:end], hits[(hits >= begin) & (hits < end)] - begin
                first, last = (np.searchsorted(known, own[here], side=s) for s in ("left", "right"))
                near = defaultdict(set)
                for hit, a, b in zip(here.tolist(), first, last):
                    for size in np.unique(sizes[a:b]).tolist():
                        near[size].add(hit)
                for size, around in near.items():
                    yield from self._in_document(int(row), own, length, size, np.array(sorted(around)), threshold)

    def _in_document(self, row, own, length, size, hits, threshold):
        width = min(size, len(own))
        starts = np.unique(np.clip(hits[:, None] - np.arange(width), 0, len(own) - width))
        low = int(starts[0])
        sums = np.zeros((int(starts[-1]) + width - low + 1, 64), np.int32)
        np.cumsum(_signs(own[low:low + len(sums) - 1]), axis=0, out=sums[1:])
        prints = _prints(sums[starts - low + width] - sums[starts - low])
        windows = np.lib.stride_tricks.sliding_window_view(own, width)[starts]
        for item, (likeness, window) in self.groups[length, size].best(prints, windows, threshold).items():
            yield row, item, likeness, int(starts[window])


def _blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str | None]]]:
    block, n_bytes = [], 0
    for item, text in items.select(F.col(item_col).cast("long"), text_col).toLocalIterator():
        block.append((item, text))
        n_bytes += len(text or "")
        if n_bytes > BLOCK_BYTES:
            yield block
            block, n_bytes = [], 0
    yield block


def find_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity, first_word): a row for each document and item that it contains.

    Words are runs of letters and digits, in lower case.  An item of fewer words
    than a shingle must occur as a whole; one without words, or null, is in no
    document.  Repeated document rows each report their matches; of items with
    the same id and several texts, the best match counts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, similarity double, first_word long"

    def search(block: list[tuple[int, str | None]]) -> DataFrame:
        index = spark.sparkContext.broadcast(ItemIndex([(i, t) for i, t in block if i is not None], shingle, threshold))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = {}
                for part in pieces(batch.column(1)):
                    for row, item, likeness, word in index.value.matches(part, threshold):
                        key = part.first + row, item
                        found[key] = max(found.get(key, (0, 0)), (likeness, -word))
                if found:
                    ids = batch.column(0).take(pa.array([row for row, _ in found]))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([item for _, item in found]), pa.array([float(x) for x, _ in found.values()]),
                         pa.array([-w for _, w in found.values()])], ["doc_id", "item_id", "similarity", "first_word"])

        return rows.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(search, _blocks(items, item_col, item_text_col)))


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that contain no item; rows with a null id are searched and judged together."""
    id_col = options.get("id_col", "doc_id")
    found = find_items(docs, items, **options).select("doc_id").distinct()
    return docs.join(found, docs[id_col].cast("long").eqNullSafe(found["doc_id"]), "left_anti")
