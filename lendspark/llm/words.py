"""Words of many texts at once, as arrays.

Texts arrive as Arrow columns; all of their UTF-8 bytes are cut and hashed with
a few array operations instead of a Python loop over words.  A word's hash is
its polynomial over the bytes modulo 2**64, taken from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
_UNSIGNED = np.uint64
_powers: dict[int, np.ndarray] = {}

WORD_BYTES = np.zeros(256, bool)
"""Letters, digits and every byte of a non-ASCII character; the rest separates words."""
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        row = np.full(max(n, 1 << 21), base, _UNSIGNED)
        row[0] = 1
        have = _powers[base] = np.cumprod(row, dtype=_UNSIGNED)
    return have[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = (values ^ (values >> _UNSIGNED(33))) * _UNSIGNED(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> _UNSIGNED(33))) * _UNSIGNED(0xC4CEB9FE1A85EC53)
    return values ^ (values >> _UNSIGNED(33))


class RunningHash:
    """Hashes of any byte ranges of ``data``."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, _UNSIGNED)
        np.cumsum(data * powers(BASE, len(data)), out=self.sums[1:])
        self.shift = powers(pow(BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts] + (ends - starts).astype(_UNSIGNED))


@dataclass
class Texts:
    """Some rows of a table: their bytes one after another, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """``doc`` is the row within the texts; words of a row are adjacent and in order."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    ranges: RunningHash

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of n adjacent words within a row, and the position of the first word of each."""
        if len(self.doc) < n:
            return np.zeros(0, _UNSIGNED), np.zeros(0, np.int64)
        last = len(self.doc) - n + 1
        total = np.zeros(last, _UNSIGNED)
        for i in range(n):
            total = total * _UNSIGNED(BASE) + self.hashes[i:i + last]
        at = np.flatnonzero(self.doc[:last] == self.doc[n - 1:])
        return mixed(total[at]), at


def pieces(column: pa.Array | pa.ChunkedArray, lower: bool = True, most: int = 1 << 20) -> Iterator[Texts]:
    """Whole texts in runs of about ``most`` bytes (one longer text makes a run of its own); null is empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        if lower:
            chunk = pc.utf8_lower(chunk)
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        begin = 0
        while begin < len(chunk):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
            yield Texts(begin, data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin])
            begin = end


def words_of(texts: Texts, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    inside = word_bytes[texts.data]
    borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    before = np.concatenate([[False], inside[:-1]])[:len(inside)]
    after = np.concatenate([inside[1:], [False]])[:len(inside)]
    before[borders] = False
    after[borders - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    ranges = RunningHash(texts.data)
    return Words(starts, ends, np.repeat(np.arange(len(texts)), counts), counts, ranges.of(starts, ends), ranges)
