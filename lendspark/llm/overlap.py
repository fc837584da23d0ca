"""Groups of texts that share most of their word shingles, found without comparing all pairs.

Two sets of a and b shingles with similarity t differ in at most
(a + b)(1 - t)/(1 + t) shingles.  Each set is drawn as a parity sketch: a
shingle flips one bit, so that sketches differ in no more bits than the sets
have different shingles.  Sets of about the same size, a band, cut their
sketches into the same number of blocks, more than may differ.  Sets that are
similar enough therefore agree in some blocks at least, and are joined on them:
the more blocks two sets agree in, the nearer they may be, and pairs with too
few are dropped before their sets are compared exactly.

A block that many sets share, say from a passage in all of them, brings no
pairs forth.  Most sets have other blocks, by which their partners find them.
Sets with too many common blocks to be sure of that form a crowd of their band.
A crowd that is too large for one task is dealt to tiles, and each pair of tiles
is searched by a task of its own; sets that are already linked are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import least_reachable
from .repeats import _pack, _packets, _runs, _split, _unpack
from .scratch import partitions_for, saved
from .words import mixed, pieces, words_of

_U = np.uint64
#: Sets that may share a block and still be paired by it.
GROUP = 32
#: Bytes of the sets in a tile of a crowd.
TILE_BYTES = 32 << 20
#: Bytes of text whose shingles are held at once; a longer text is held on its own.
TEXT_BYTES = 8 << 20
WORD_BYTES = np.ones(256, bool)
"""Everything but ASCII white space."""
WORD_BYTES[[32, *range(9, 14)]] = False


class Bands:
    """Sizes of sets in bands, each half as large again as the one before, and the number of their blocks.

    A set also has the blocks of the band below if a smaller set there may be similar to it.
    """

    def __init__(self, percent: int):
        if not 70 <= percent < 100:
            raise ValueError("percent must be from 70 to 99")
        self.percent = percent
        limits = [1]
        while limits[-1] < 1 << 40:
            limits.append(max(limits[-1] + 1, -(-limits[-1] * 3 // 2)))
        self.limits = np.array(limits)
        top = self.limits[1:] - 1
        most = self.differing(top, 100 * top // percent)
        self.blocks = most + 2 + most // 10

    def differing(self, a, b):
        """How many shingles similar sets of sizes a and b have apart at most."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.limits, sizes, side="right") - 1

    def reach_below(self, sizes: np.ndarray) -> np.ndarray:
        band = self.of(sizes)
        return (band > 0) & (100 * (self.limits[band] - 1) >= self.percent * sizes)


class Sets:
    """The distinct shingles of some texts, hashed: ``hashes`` text by text in order, ``sizes`` of each, ``nodes`` to name equal sets."""

    def __init__(self, column: pa.Array, shingle: int):
        hashes, sizes = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
        for texts in pieces(pc.ascii_lower(column), lower=False):
            words = words_of(texts, WORD_BYTES)
            found, at = words.ngrams(shingle)
            docs = words.doc[at]
            for length in range(1, shingle):  # a text with fewer words is one shingle
                short, at = words.ngrams(length)
                own = words.counts[words.doc[at]] == length
                found = np.concatenate([found, mixed(short[own] + _U(length))])
                docs = np.concatenate([docs, words.doc[at][own]])
            order = np.lexsort([found, docs])
            found, docs = found[order], docs[order]
            new = _runs(docs, found) if len(docs) else order
            hashes.append(found[new]), sizes.append(np.bincount(docs[new], minlength=len(texts)))
        self.hashes, self.sizes = np.concatenate(hashes), np.concatenate(sizes)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.nodes = np.zeros(len(self.sizes), _U)
        if len(self.hashes):
            some = self.sizes > 0
            self.nodes[some] = np.add.reduceat(mixed(self.hashes), self.begins[some])

    def blocks(self, which: np.ndarray, bands: Bands, band: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the filled blocks of some sets in a band, the set of each, and how many blocks of each set are empty.

        A key stands for the number and the bits of a block; its last six bits are the band.
        """
        sizes, blocks = self.sizes[which], bands.blocks[band]
        if not sizes.sum():
            return np.zeros(0, _U), np.zeros(0, np.int64), blocks
        own = np.repeat(np.arange(len(which)), sizes)
        found = self.hashes[np.arange(len(own)) + np.repeat(self.begins[which] - np.cumsum(sizes) + sizes, sizes)]
        block = (found >> _U(32)) * blocks[own].astype(_U) >> _U(32)
        first = _runs(own, block)
        # The bits of a block are held by the exclusive or of a random number for each.
        parity = np.bitwise_xor.reduceat(mixed(found), first)
        owner = own[first]
        keys = mixed(parity + mixed(block[first] + _U(1)))
        return keys & ~_U(63) | band[owner].astype(_U), owner, blocks - np.bincount(owner, minlength=len(which))

    def both_blocks(self, which: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys and sets of ``which`` in their own bands and the ones below, and the empty blocks in either."""
        band = bands.of(self.sizes[which])
        keys, owner, empty = self.blocks(which, bands, band)
        low = np.flatnonzero(bands.reach_below(self.sizes[which]))
        more, low_owner, low_empty = self.blocks(which[low], bands, band[low] - 1)
        below = np.full(len(which), -1)
        below[low] = low_empty
        return np.concatenate([keys, more]), np.concatenate([which[owner], which[low[low_owner]]]), empty, below


def is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of a hundred of their union."""
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def crowd_links(sets: list[np.ndarray], tiles: np.ndarray, bands: Bands) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two tiles; pairs that are connected already are skipped."""
    sizes = np.array([len(s) for s in sets])
    width = max(8, int(sizes.max()) // 32)
    sketches = np.zeros((len(sets), width), _U)
    every = np.concatenate(sets)
    np.bitwise_xor.at(sketches, (np.repeat(np.arange(len(sets)), sizes), (every >> _U(6)) % _U(width)), _U(1) << (every & _U(63)))
    root, links = np.arange(len(sets)), []
    across = tiles.min() != tiles.max()
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        open_ = rest[(root[rest] != root[i]) & ((tiles[rest] != tiles[i]) | (not across))]
        for some in np.array_split(open_, max(1, len(open_) * width >> 20)):
            apart = np.bitwise_count(sketches[some] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            for j in some[apart <= bands.differing(sizes[some], sizes[i])].tolist():
                if root[j] != root[i] and is_similar(sets[i], sets[j], bands.percent):
                    links.append((i, j))
                    root[root == root[j]] = root[i]
    return links


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
    begin = 0
    while begin < len(batch):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + TEXT_BYTES, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def shingle_sets(texts: DataFrame, shingle: int, bands: Bands) -> DataFrame:
    """(id, node, n, empty, empty_below, common) for every text.

    ``node`` names the set, null if it is empty, and n is its size.  ``common``
    counts, once a batch, the blocks that one in a hundred of its texts have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in _slices(whole)):
            sets = Sets(batch.column(1), shingle)
            filled = np.flatnonzero(sets.sizes)
            keys, _, empty, below = sets.both_blocks(filled, bands)
            keys, counts = np.unique(keys, return_counts=True)
            often = counts > max(GROUP, len(sets.sizes) // 100)
            common = [list(zip(keys[often].view(np.int64).tolist(), counts[often].tolist()))] + [None] * (len(sets.sizes) - 1)
            gaps = np.full((2, len(sets.sizes)), -1)
            gaps[:, filled] = empty, below
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets.nodes.view(np.int64), mask=sets.sizes == 0), pa.array(sets.sizes), pa.array(gaps[0]),
                 pa.array(gaps[1]), pa.array(common, pa.map_(pa.int64(), pa.int64()))], ["id", "node", "n", "empty", "empty_below", "common"])

    return texts.mapInArrow(run, "id long, node long, n long, empty long, empty_below long, common map<long, long>")


def shared_blocks(texts: DataFrame, shingle: int, bands: Bands, crowded: np.ndarray, parts: int) -> DataFrame:
    """(band, a, b, blocks): how many blocks two nodes share; where b is null, how many of a's blocks are crowded.

    Blocks known to be ``crowded`` are dealt out by node, so that no task has all sets of one.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, _U), np.zeros(0, _U))]
            for some in _slices(batch):
                sets = Sets(some.column(1), shingle)
                _, first = np.unique(sets.nodes, return_index=True)
                keys, owner, _, _ = sets.both_blocks(first[sets.sizes[first] > 0], bands)
                found.append((keys, sets.nodes[owner]))
            keys, nodes = (np.concatenate(column) for column in zip(*found))
            place = (np.where(np.isin(keys, crowded), nodes, keys >> _U(6)) % _U(parts)).astype(np.int64)
            yield from _packets([(0, part, _pack(keys[own], nodes[own])) for part, own in _split(place, parts)]).to_batches()

    def pair(table: pa.Table) -> pa.Table:
        sent = [_unpack(data, _U, _U) for data in table["data"].to_pylist()]
        keys, nodes = (np.concatenate(column) for column in zip(*sent))
        order = np.lexsort([nodes, keys])
        order = order[_runs(keys[order], nodes[order])]
        keys, nodes = keys[order], nodes[order]
        first = _runs(keys)
        sizes = np.diff(np.append(first, len(keys)))
        full = (sizes > GROUP) | np.isin(keys[first], crowded)
        hot = np.repeat(full, sizes)
        found = [(keys[hot] & _U(63), nodes[hot], np.zeros(hot.sum(), _U), np.zeros(hot.sum(), bool))]
        last = np.repeat(first + np.where(full, 0, sizes), sizes)
        for apart in range(1, GROUP):
            at = np.flatnonzero(np.arange(len(keys)) + apart < last)
            if not len(at):
                break
            found.append((keys[at] & _U(63), nodes[at], nodes[at + apart], np.ones(len(at), bool)))
        band, a, b, paired = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort([b, a, paired, band])
        new = _runs(band[order], paired[order], a[order], b[order]) if len(order) else order
        chosen = order[new]
        return pa.table({"band": pa.array(band[chosen].astype(np.int32)), "a": _signed(a[chosen]),
                         "b": pa.array(b[chosen].view(np.int64), mask=~paired[chosen]), "blocks": pa.array(np.diff(np.append(new, len(order))))})

    packets = texts.mapInArrow(send, "batch long, part long, data binary")
    return packets.groupBy("part").applyInArrow(pair, "band int, a long, b long, blocks long")


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component) for every row of ``docs``.

    Texts are linked if they share ``percent`` of a hundred of all their
    distinct shingles, that is, ``shingle`` words in a row after lower-casing
    A-Z; a shorter text is one shingle.  ``component`` is the least id reachable
    over links.  Null texts and texts without words have no shingles and are
    linked with nothing.  Rows with a null id link nothing; they carry the
    component of rows with the same shingles, or null.  Repeated rows are
    returned as often as they come.
    """
    bands = Bands(percent)
    texts = _texts(docs, id_col, text_col)
    rows = saved(shingle_sets(texts, shingle, bands), "shingle-sets")
    count, total = rows.count(), docs.agg(F.sum(F.octet_length(text_col))).first()[0]
    # A block is crowded if a thousandth of all texts have it; they are at most a thousand times the blocks of one text.
    crowded = rows.select(F.explode("common").alias("key", "texts")).groupBy("key").agg(F.sum("texts").alias("texts"))
    crowded = np.array([r.key for r in crowded.where(F.col("texts") > max(GROUP, count // 1000)).select("key").collect()], np.int64).view(_U)

    nodes = saved(rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), *[F.min(c).alias(c) for c in ("n", "empty", "empty_below")]).where("id is not null"), "nodes")
    shared = saved(shared_blocks(texts, shingle, bands, crowded, partitions_for(total)), "shared-blocks")

    blocks = F.array(*[F.lit(int(n)) for n in bands.blocks])
    limits = F.array(*[F.lit(int(n)) for n in bands.limits])
    differing = lambda a, b: F.floor((a + b) * (100 - percent) / (100 + percent))
    hot = shared.where("b is null").groupBy("band", F.col("a").alias("node")).agg(F.sum("blocks").alias("hot"))
    own = F.size(F.filter(limits, lambda limit: limit <= F.col("n"))) - 1
    places = nodes.select("node", "n", F.explode(F.array(F.struct(own.alias("band"), F.col("empty").alias("unseen")),
                                                         F.struct((own - 1).alias("band"), F.col("empty_below").alias("unseen")))).alias("p"))
    places = places.where("p.unseen >= 0").select("node", "n", "p.band", "p.unseen").join(hot, ["band", "node"], "left").select(
        "band", "node", "n", (F.col("unseen") + F.coalesce("hot", F.lit(0))).alias("unseen"), F.col("hot").isNotNull().alias("hot"),
        F.get(blocks, F.col("band")).alias("all"))
    places = saved(places, "places")

    def end(name: str) -> DataFrame:
        return places.select("band", F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("unseen").alias(f"unseen_{name}"), "all")

    pairs = shared.where("b is not null").groupBy("band", "a", "b").agg(F.sum("blocks").alias("blocks"))
    pairs = pairs.join(end("a"), ["band", "a"]).join(end("b").drop("all"), ["band", "b"]).where(
        F.col("blocks") + F.least("unseen_a", "unseen_b") >= F.col("all") - differing(F.col("n_a"), F.col("n_b")))
    clusters = least_reachable(pairs.select("a", "b")).select(F.col("component").alias("crowd"), "node")
    places = places.where("hot").where(F.col("unseen") >= F.col("all") - differing(F.col("n"), F.floor(100 * F.col("n") / percent)))
    crowds = saved(clusters.unionAll(places.select(F.col("band").cast("long").alias("crowd"), "node")).distinct(), "crowds")

    # Written first, so that Spark knows its size and moves the texts only if the list is long.
    wanted = saved(nodes.join(crowds.select("node").distinct(), "node", "left_semi").select("id", F.col("node").alias("named")), "wanted")
    chosen = whole_sets(texts.join(wanted, "id", "left_semi"), shingle)
    sets = saved(chosen.join(wanted.select(F.col("named").alias("node")), "node", "left_semi").dropDuplicates(["node"]), "sets")
    links = links_in_crowds(crowds.join(sets, "node"), bands)
    ids = nodes.select("node", "id")
    edges = links.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    components = least_reachable(edges).withColumnRenamed("node", "id")
    named = saved(ids.join(components, "id", "left").select("node", F.coalesce("component", "id").alias("component")), "components")
    alone = F.when(F.col("n") == 0, F.col("id"))
    return rows.join(named, "node", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", alone).alias("component"))


def whole_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """(node, hashes) for every text with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in _slices(whole)):
            sets = Sets(batch.column(1), shingle)
            filled = np.flatnonzero(sets.sizes)
            found = [sets.hashes[a:a + n].tobytes() for a, n in zip(sets.begins[filled], sets.sizes[filled])]
            yield pa.RecordBatch.from_arrays([_signed(sets.nodes[filled]), pa.array(found, pa.binary())], ["node", "hashes"])

    return texts.mapInArrow(run, "node long, hashes binary")


def links_in_crowds(crowds: DataFrame, bands: Bands) -> DataFrame:
    """Links (a, b) that connect the similar sets of each crowd; ``crowds`` has (crowd, node, hashes)."""
    sizes = crowds.select("crowd", F.length("hashes").alias("bytes")).groupBy("crowd").agg(
        F.ceil(F.sum("bytes") / TILE_BYTES).cast("int").alias("tiles")).where("tiles > 1")
    dealt = crowds.join(sizes, "crowd", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn(
        "tile", F.expr("cast(pmod(xxhash64(node), tiles) as int)")).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [np.frombuffer(data, _U) for data in table["hashes"].to_pylist()]
        links = crowd_links(sets, table["tile"].to_numpy(), bands)
        a, b = (np.array(side, np.int64) for side in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return dealt.select("crowd", "tile", "node", "hashes", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y")).groupBy(
        "crowd", "x", "y").applyInArrow(link, "a long, b long")
