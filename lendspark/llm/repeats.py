"""Passages that repeat across documents, removed byte by byte from all but the first.

Every string of ``length`` bytes has one anchor: the 16 bytes in it with the
least hash.  Equal strings have equal anchors, so only anchors that occur in
several documents need a closer look, and all places of one anchor meet in one
task with the text around them, its window.  Windows that are equal count once,
however many documents have them.

Where an anchor has different windows, an enhanced suffix array of the windows
shows what they share: suffixes are sorted, the lengths of their common
prefixes with their neighbours are scanned with a stack, and each interval of
the array whose suffixes continue differently to the left is a maximal repeat
with all of its occurrences.

Documents are dealt to batches once; the three steps that need their text read
the same shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import partitions_for
from .words import RunningHash, pieces

_U = np.uint64
ANCHOR = 16
BATCH_BYTES = 24 << 20
PACKET = "batch long, part long, data binary"
_LAST = np.iinfo(np.int64).max


class Anchors:
    """The anchors of a batch: where they are, and hashes of them and their windows."""

    def __init__(self, table: pa.Table, length: int):
        self.length, self.before = length, length - ANCHOR
        self.ids = table["id"].fill_null(_LAST).to_numpy()
        first_rows = np.cumsum([0, *map(len, table["text"].chunks)])
        keys, windows, docs, places, lefts, rights = [], [], [], [], [], []
        self.parts = []
        for chunk, first_row in zip(table["text"].chunks, first_rows):
            for part in pieces(chunk, lower=False):
                number, row = len(self.parts), first_row + part.first
                self.parts.append((row, part))
                hashes = RunningHash(part.data)
                at, doc = self._places(part, hashes)
                left = np.minimum(at - part.offsets[doc], self.before)
                right = np.minimum(part.offsets[doc + 1] - at, length)
                keys.append(hashes.of(at, at + ANCHOR))
                windows.append(hashes.of(at - left, at + right) + left.astype(_U))
                docs.append(row + doc), lefts.append(left), rights.append(right)
                places.append(np.column_stack([np.full(len(at), number), at]))
        join = lambda arrays, kind: np.concatenate(arrays) if arrays else np.zeros(0, kind)
        self.keys, self.windows = join(keys, _U), join(windows, _U)
        self.docs, self.lefts, self.rights = (join(a, np.int64) for a in (docs, lefts, rights))
        self.places = np.concatenate(places) if places else np.zeros((0, 2), np.int64)

    def _places(self, part, hashes: RunningHash) -> tuple[np.ndarray, np.ndarray]:
        n = len(part.data)
        if n < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        grams = np.arange(n - ANCHOR + 1)
        least = hashes.of(grams, grams + ANCHOR) & _U(0xFFFFFFFF00000000) | grams.astype(_U)
        width, span = self.length - ANCHOR + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        sizes = np.diff(part.offsets)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.flatnonzero(part.offsets[1:][doc[:len(least)]] - np.arange(len(least)) >= self.length)
        at, doc = (least[inside] & _U(0xFFFFFFFF)).astype(np.int64), doc[inside]
        new = np.ones(len(at), bool)
        new[1:] = at[1:] != at[:-1]
        return at[new], doc[new]

    def text(self, i: int) -> bytes:
        """The window of anchor i, filled up to full width; bytes are raised by one, so that 0 is no letter."""
        number, at = self.places[i]
        raised = self.parts[number][1].data[at - self.lefts[i]:at + self.rights[i]] + np.uint8(1)
        return bytes(self.before - self.lefts[i]) + raised.tobytes() + bytes(self.length - self.rights[i])


def _pack(*arrays: np.ndarray) -> bytes:
    """Equally long columns as compressed bytes."""
    raw = len(arrays[0]).to_bytes(8, "little") + b"".join(a.tobytes() for a in arrays)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes, *kinds) -> list[np.ndarray]:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    n, at, arrays = int.from_bytes(raw[:8], "little"), 8, []
    for kind in map(np.dtype, kinds):
        arrays.append(np.frombuffer(raw, kind, n, at))
        at += n * kind.itemsize
    return arrays


def _packets(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    batch, part, data = zip(*rows) if rows else ((), (), ())
    return pa.table({"batch": pa.array(batch, pa.int64()), "part": pa.array(part, pa.int64()), "data": pa.array(data, pa.binary())})


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.flatnonzero(new)


def _split(parts: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(parts, kind="stable")
    for part, own in enumerate(np.split(order, np.searchsorted(parts[order], np.arange(1, n)))):
        if len(own):
            yield part, own


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, begin, end) of the suffix-array intervals that are maximal repeats of ``least`` letters or more.

    ``common[i]`` is the length of the prefix that suffixes i - 1 and i share;
    ``left`` is the letter before each suffix, 0 where there is none, which
    differs from any other.  An interval whose suffixes all have the same letter
    before them is part of a longer repeat.
    """
    various = -1
    open_: list[list[int]] = []  # length, begin, and the letter before all suffixes so far
    letters = [int(x) or various for x in left]
    for i, length in enumerate([*common[1:].tolist(), 0]):
        length = length if length >= least else 0
        begin, letter = i, letters[i]
        while open_ and open_[-1][0] > length:
            size, begin, own = open_.pop()
            letter = own if own == letter else various
            if letter == various:
                yield size, begin, i + 1
        if open_ and open_[-1][0] == length:
            open_[-1][2] = open_[-1][2] if open_[-1][2] == letter else various
        elif length:
            open_.append([length, begin, letter])


def shared_parts(windows: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """For each window, the letters that lie in a string of ``length`` also found in a window of a smaller first document."""
    n, width = windows.shape
    covered = np.zeros((n, width + 1), np.int32)
    padded = np.concatenate([windows, np.zeros((n, width), np.uint8)], axis=1)
    filled = windows > 0
    begins = np.arange(width - length + 1)
    row, at = np.nonzero(filled[:, begins] & filled[:, begins + length - 1])
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[row, at]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    row, at, suffixes = row[order], at[order], suffixes[order]
    common = np.zeros(len(order), np.int64)
    same = (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] > 0)
    common[1:] = np.where(same.all(axis=1), width, same.argmin(axis=1))
    left = np.where(at > 0, windows[row, np.maximum(at, 1) - 1], 0)
    for size, begin, end in maximal_repeats(common, left, length):
        own = firsts[row[begin:end]]
        later = begin + np.flatnonzero(own > own.min())
        np.add.at(covered, (row[later], at[later]), 1)
        np.add.at(covered, (row[later], at[later] + size), -1)
    return np.cumsum(covered, axis=1)[:, :width] > 0


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", with_kept: bool = False) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) for every row, and with ``with_kept`` the kept bytes.

    A byte goes if a string of ``length`` bytes around it also starts in a
    document with a smaller id.  Null texts count as empty.  Rows with a null id
    come last, and rows with equal ids don't count as smaller than each other.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0]
    n = partitions_for(total, BATCH_BYTES)
    before, width = length - ANCHOR, 2 * length - ANCHOR
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("batch", F.pmod(F.xxhash64("id", F.length("text")), F.lit(n))).repartition("batch")

    def anchors(table: pa.Table) -> pa.Table:
        """Each anchor of a batch once, and whether several documents in it have it."""
        found, batch = Anchors(table, length), table["batch"][0].as_py()
        order = np.argsort(found.keys, kind="stable")
        keys, ids = found.keys[order], found.ids[found.docs[order]]
        runs = _runs(keys)
        if not len(keys):
            return _packets([])
        several = np.minimum.reduceat(ids, runs) != np.maximum.reduceat(ids, runs)
        return _packets([(batch, part, _pack(keys[runs][own], several[own])) for part, own in _split(keys[runs] % _U(n), n)])

    def repeated(table: pa.Table) -> pa.Table:
        """Each batch's anchors that occur in several documents anywhere."""
        sent = [_unpack(data, _U, bool) for data in table["data"].to_pylist()]
        keys = np.concatenate([k for k, _ in sent])
        several = np.concatenate([s for _, s in sent])
        order = np.argsort(keys, kind="stable")
        runs = _runs(keys[order])
        sizes = np.diff(np.append(runs, len(keys)))
        wanted = np.zeros(len(keys), bool)
        wanted[order] = np.repeat((sizes > 1) | np.logical_or.reduceat(several[order], runs), sizes)
        parts = np.split(wanted, np.cumsum([len(k) for k, _ in sent])[:-1])
        return _packets([(b, p, _pack(k[w])) for b, p, (k, _), w in zip(table["batch"].to_pylist(), table["part"].to_pylist(), sent, parts) if w.any()])

    def windows(table: pa.Table, asked: pa.Table) -> pa.Table:
        """Each different window of repeated anchors, with the first document in the batch that has it."""
        if not asked.num_rows or not table.num_rows:
            return _packets([])
        found, batch = Anchors(table, length), table["batch"][0].as_py()
        keys = np.sort(np.concatenate([_unpack(data, _U)[0] for data in asked["data"].to_pylist()]))
        hits = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, found.keys), len(keys) - 1)] == found.keys)
        ids = found.ids[found.docs[hits]]
        order = np.lexsort([ids, found.windows[hits]])
        first = order[_runs(found.windows[hits][order])]
        chosen, ids = hits[first], ids[first]
        rows = []
        for part, own in _split(found.keys[chosen] % _U(n), n):
            text = np.frombuffer(b"".join(map(found.text, chosen[own].tolist())), f"V{width}")
            rows.append((batch, part, _pack(found.keys[chosen[own]], found.windows[chosen[own]], ids[own], text)))
        return _packets(rows)

    def matched(table: pa.Table) -> pa.Table:
        """For each batch's windows: the first document anywhere, and what of the window even that one shares with earlier ones."""
        sent = [_unpack(data, _U, _U, np.int64, f"V{width}") for data in table["data"].to_pylist()]
        keys, names, ids, texts = (np.concatenate(column) for column in zip(*sent))
        order = np.lexsort([ids, names, keys])
        runs = _runs(keys[order], names[order])
        firsts, place = ids[order[runs]], np.zeros(len(keys), np.int64)
        place[order] = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(keys))))
        alike = _runs(keys[order[runs]])
        sizes = np.diff(np.append(alike, len(runs)))
        differing = np.flatnonzero(np.repeat(sizes > 1, sizes))
        left, right = np.zeros(len(runs), np.uint8), np.zeros(len(runs), np.uint8)
        some = texts[order[runs[differing]]].view(np.uint8).reshape(-1, width)
        cuts = np.flatnonzero(np.diff(np.repeat(np.arange(len(sizes)), sizes)[differing])) + 1
        begin = 0
        while begin < len(differing):  # whole anchors, about 20,000 windows at a time
            end = cuts[np.searchsorted(cuts, begin + 20_000)] if len(cuts) and cuts[-1] >= begin + 20_000 else len(differing)
            shared = shared_parts(some[begin:end], firsts[differing[begin:end]], length)
            left[differing[begin:end]], right[differing[begin:end]] = shared[:, :before].sum(axis=1), shared[:, before:].sum(axis=1)
            begin = end
        rows, at = [], 0
        for batch, part, (_, own_names, own_ids, _) in zip(table["batch"].to_pylist(), table["part"].to_pylist(), sent):
            own = place[at:at + len(own_names)]
            at += len(own)
            telling = (firsts[own] < own_ids) | (left[own] + right[own] > 0)
            if telling.any():
                own = own[telling]
                rows.append((batch, part, _pack(own_names[telling], firsts[own], left[own], right[own])))
        return _packets(rows)

    def removed(table: pa.Table, told: pa.Table) -> pa.Table:
        found = Anchors(table, length)
        ids = found.ids[found.docs]
        order = np.lexsort([ids, found.windows])
        runs = _runs(found.windows[order]) if len(order) else np.zeros(0, np.int64)
        names, firsts = found.windows[order[runs]], ids[order[runs]]
        left, right = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
        for data in told["data"].to_pylist():
            own_names, own_firsts, own_left, own_right = _unpack(data, _U, np.int64, np.uint8, np.uint8)
            place = np.searchsorted(names, own_names)
            firsts[place], left[place], right[place] = own_firsts, own_left, own_right
        place = np.zeros(len(order), np.int64)
        place[order] = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(order))))
        again = (ids > firsts[place]) & (found.lefts + found.rights >= length)
        left = np.where(again, found.lefts, left[place])
        right = np.where(again, found.rights, right[place])
        out = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
        owner = found.places[:, 0]
        for number, (_, part) in enumerate(found.parts):
            own = np.flatnonzero((owner == number) & (left + right > 0))
            at = found.places[own, 1]
            change = np.bincount(at - left[own], minlength=len(part.data) + 1) - np.bincount(at + right[own], minlength=len(part.data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            for a, b in zip(part.offsets, part.offsets[1:]):
                here = gone[a:b]
                kept = part.data[a:b][~here].tobytes()
                out["n_bytes"].append(b - a), out["n_removed"].append(int(here.sum()))
                out["n_spans"].append(int(here[:1].sum() + (here[1:] & ~here[:-1]).sum()))
                out["kept_sha256"].append(sha256(kept).hexdigest()), out["kept"].append(kept if with_kept else None)
        return pa.table({"id": table["id"], **{c: pa.array(v, pa.binary() if c == "kept" else pa.string() if c == "kept_sha256" else pa.int64())
                                               for c, v in out.items()}})

    asked = texts.groupBy("batch").applyInArrow(anchors, PACKET).groupBy("part").applyInArrow(repeated, PACKET)
    sent = texts.groupBy("batch").cogroup(asked.groupBy("batch")).applyInArrow(windows, PACKET)
    told = sent.groupBy("part").applyInArrow(matched, PACKET)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    found = texts.groupBy("batch").cogroup(told.groupBy("batch")).applyInArrow(removed, schema)
    return found if with_kept else found.drop("kept")
