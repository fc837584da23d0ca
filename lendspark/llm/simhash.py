"""Near-duplicate texts by SimHash: fingerprints of word shingles that differ in few bits.

Fingerprints that are equal collapse to one before any comparison.  Two
fingerprints within ``radius`` bits agree wholly in all but ``radius`` of their
bit ranges, so each one is filed under every choice of the remaining ranges,
and only fingerprints filed together are compared.  The comparison is
bit-sliced: 64 fingerprints are turned into 64 words that each hold one bit of
all of them, the differing bits are added up by carry-save counters for 64
fingerprints at a time, and a block is given up once every counter in it is
past the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import least_reachable
from .scratch import saved

_U = np.uint64
#: Above this many fingerprints under one key, they are compared tile by tile in separate tasks.
TILE_ROWS = 8192
#: Fingerprints that a task compares, about.
TASK_ROWS = 200_000


def _shingle_hashes(text: str, shingle: int) -> list[bytes]:
    words = text.encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return []
    data = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_digest
    return [digest(data[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])]


def fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """A bit is set where more than half of the text's shingle hashes have it; without words it is 0."""
    out = np.zeros(len(texts), _U)
    rows: list[int] = []
    counts: list[int] = []
    hashes: list[bytes] = []

    def add_up() -> None:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1)
        begins = np.cumsum([0, *counts[:-1]])
        ones = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        major = np.packbits(2 * ones > np.array(counts)[:, None], axis=1)
        out[rows] = major.view(">u8").ravel()
        rows.clear(), counts.clear(), hashes.clear()

    for row, text in enumerate(texts):
        if found := _shingle_hashes(text or "", shingle):
            rows.append(row), counts.append(len(found)), hashes.extend(found)
        if len(hashes) > 50_000:
            add_up()
    if rows:
        add_up()
    return out


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column(1).to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def filing_masks(n: int, radius: int, in_common: int = 64) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree under one of them at least.

    More and narrower ranges give more selective keys; the fewest that leave
    about ``in_common`` of n fingerprints under a key are taken.
    """
    for ranges in range(radius + 1, radius + 5):
        cuts = [round(64 * i / ranges) for i in range(ranges + 1)]
        parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, ranges - radius)]
        if n <= in_common << min(mask.bit_count() for mask in masks):
            break
    return masks


def _bit_planes(tiles: np.ndarray) -> np.ndarray:
    """(tiles, 64 fingerprints) to (tiles, 64 planes): bit j of plane i is bit i of fingerprint j."""
    bits = np.unpackbits(tiles.view(np.uint8).reshape(len(tiles), 64, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")).view(_U)[:, :, 0]


def _near(queries: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For blocks of 64 queries against 64 fingerprints: the blocks with a match, and a bit for each match.

    Counters start so that they overflow just past the radius; an overflow stays.
    """
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    counters = [np.full(queries.shape, _U(-(start >> i & 1) & (2 ** 64 - 1))) for i in range(digits)]
    past = np.zeros(queries.shape, _U)
    block = np.arange(len(queries))
    for plane in range(64):
        carry = planes[:, plane, None] ^ -(queries >> _U(plane) & _U(1))
        for i in range(digits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        past |= carry
        if plane % 8 == 7:
            alive = ~(past == _U(2 ** 64 - 1)).all(axis=1)
            if not alive.all():
                queries, planes, past, block = queries[alive], planes[alive], past[alive], block[alive]
                counters = [counter[alive] for counter in counters]
        if not len(block):
            break
    return block, ~past


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows, and all that hang on them, one common least root."""
    while len(a):
        x, y = root[a], root[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root[:] = root[root]


def linked_roots(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by key: each row's least row that links within the radius reach under equal keys."""
    n = len(keys)
    root = np.arange(n)
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(begins, n))
    begins, sizes = begins[sizes > 1], sizes[sizes > 1]
    per_key = -(-sizes // 64)
    first = np.repeat(begins, per_key) + 64 * (np.arange(per_key.sum()) - np.repeat(np.cumsum(per_key) - per_key, per_key))
    end = np.repeat(begins + sizes, per_key)
    rows = first[:, None] + np.arange(64)
    filled = rows < end[:, None]
    tiles = np.where(filled, prints[np.minimum(rows, n - 1)], _U(0))
    valid = np.packbits(filled, axis=1, bitorder="little").view(_U)[:, 0]
    planes = _bit_planes(tiles)
    last_tile = np.repeat(np.cumsum(per_key), per_key)
    for apart in range(int(per_key.max(initial=0))):
        left = np.flatnonzero(np.arange(len(tiles)) + apart < last_tile)
        for some in np.array_split(left, -(-len(left) // 1024) or 1):
            block, match = _near(tiles[some], planes[some + apart], radius)
            match &= valid[some + apart][block][:, None]
            match[~filled[some][block]] = 0
            b, q = np.nonzero(match)
            bits = np.unpackbits(match[b, q].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            pair, other = np.nonzero(bits)
            _join(root, first[some][block[b[pair]]] + q[pair], first[some + apart][block[b[pair]]] + other)
    return root


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius``; ``prints`` has (node, fingerprint), each once."""
    n = prints.count()
    masks = filing_masks(n, radius)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    filed = prints.select("*", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "key"))
    large = filed.groupBy("mask", "key").count().where(F.col("count") > TILE_ROWS).select(
        "mask", "key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles"))
    # A key with many fingerprints is split into tiles, and each pair of tiles is a group of its own.
    tiled = (filed.join(large, ["mask", "key"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.expr("pmod(xxhash64(node), tiles)"))
             .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select("node", "fingerprint", F.xxhash64("mask", "key", F.least("tile", "other"), F.greatest("tile", "other")).alias("key")))
    tasks = max(1, -(-n * len(masks) // TASK_ROWS))

    def link(table: pa.Table) -> pa.Table:
        node, found, key = (table[c].to_numpy() for c in ("node", "fingerprint", "key"))
        order = np.lexsort([node, key])
        node = node[order]
        root = linked_roots(key[order], found[order].view(_U), radius)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": node[moved], "b": node[root[moved]]})

    return tiled.groupBy(F.expr(f"pmod(key, {tasks})").alias("task")).applyInArrow(link, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component) for every row of ``docs``.

    ``component`` is the least id reachable over links of ``radius`` differing
    bits or fewer.  Null and wordless texts have fingerprint 0 and link like any
    other.  Rows with a null id carry the component of their fingerprint;
    repeated rows are returned as often as they come.
    """
    rows = saved(with_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("node")), "prints")
    components = least_reachable(near_links(prints.where("node is not null"), radius))
    named = saved(prints.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")), "components")
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component")


def one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the least id of their group.

    Rows that repeat this id all stay; rows with a null id stay where no near copy has an id.
    """
    groups = near_groups(docs, shingle, radius, id_col, text_col)
    staying = groups.where(F.col("id").eqNullSafe(F.col("component"))).select("id").distinct()
    return docs.join(staying, docs[id_col].cast("long").eqNullSafe(staying["id"]), "left_semi")
