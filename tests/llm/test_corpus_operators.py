"""Corpus operators against brute force and hand-made cases. All texts here are made up for the tests."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lendspark.llm import contamination, exact, mixing, quotes, repeats, shards, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, shard string, id string, _found string"


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 8))) for _ in range(400)]


def prose(draw, words, n):
    return " ".join(draw.choice(words) for _ in range(n))


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
    return spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in rows], SCHEMA)


def odd_rows():
    return [(1, None), (2, ""), (3, "  \n"), (4, "one"), (4, "one"), (None, "one"), (None, None), (5, "long word " * 30_000)]


def test_shards_reach_the_least_possible_maximum(spark, words):
    draw = random.Random(1)
    texts = [prose(draw, words, draw.choice([1, 5, 80])) for _ in range(300)] + ["copy of a copy"] * 60
    docs = frame(spark, texts)
    for n in (1, 7, 40):
        rows = shards.shard_list(docs, n).collect()
        sizes = {t: 0 for t in texts}
        for t in texts:
            sizes[t] += len(t.encode()) + 16
        key = {r.doc_id: r.key for r in docs.select("doc_id", shards.text_key("text").alias("key")).collect()}
        order = [sizes[t] for t in sorted(sizes, key=lambda t: key[texts.index(t)])]
        feasible = lambda most: len(greedy(order, most)) <= n
        best = next(c for c in range(max(order), sum(order) + 1) if feasible(c))
        got = [sum(r["size"] for r in rows if r.shard == s) for s in range(n)]
        assert max(got) == best and sum(got) == sum(order)
        for s in range(n):
            slots = sorted(r.slot for r in rows if r.shard == s)
            assert slots == list(range(len(slots)))
        assert len({r.shard for r in rows if texts[r.id] == "copy of a copy"}) == 1


def test_a_heavy_group_leaves_no_shard_empty(spark, words):
    draw = random.Random(2)
    texts = [prose(draw, words, 20) for _ in range(400)]
    docs = frame(spark, texts + ["copy of a copy"] * 900 + ["another copy"] * 300)
    rows = shards.shard_list(docs, 40).collect()
    got = [sum(r["size"] for r in rows if r.shard == s) for s in range(40)]
    key = {r.doc_id: r.key for r in docs.select("doc_id", shards.text_key("text").alias("key")).collect()}
    order = [len(texts[i].encode()) + 16 for i in sorted(range(400), key=key.get)]
    best = next(c for c in range(max(order), sum(order) + 1) if len(greedy(order, c)) <= 38)
    assert sorted(got)[-3:] == [best, 300 * 28, 900 * 30] and min(got) > 0


def greedy(sizes, most):
    runs, room = [], 0
    for size in sizes:
        if not runs or size > room:
            runs.append([])
            room = most
        runs[-1].append(size)
        room -= size
    return runs


def test_every_digest_has_its_own_slot():
    digests = np.random.default_rng(0).integers(0, 2 ** 63, (5000, 4), dtype=np.uint64)
    slots = exact.slots_of(digests, exact.build_levels(digests))
    assert sorted(slots) == list(range(5000))


@pytest.mark.parametrize("history", ["id < 100", "id is null", "true", "id % 3 = 0"])
def test_exact_duplicates_are_the_same_for_any_history(spark, history):
    texts = [f"text {i % 70}" for i in range(200)] + ["", None, "Text 1", "text 1 "]
    rows = exact.duplicates(frame(spark, texts), F.expr(history)).collect()
    by_text = {}
    for i, text in enumerate(texts):
        by_text.setdefault(text or "", []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = by_text[texts[r.id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.id == max(own))
        assert r.text_sha256 == hashlib.sha256((texts[r.id] or "").encode()).hexdigest()


def test_fingerprints_follow_their_definition():
    text = "The\tquick É brown  fox\x0bJumps the quick É brown"
    tokens = "the quick É brown fox jumps the quick É brown".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 4]), 42) for i in range(len(tokens) - 3)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    short = xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprints([text, None, " \n", "Two words"], 4).tolist() == [wanted, 0, 0, short]


@pytest.mark.parametrize("tile_rows", [8192, 40])
def test_near_groups_equal_brute_force(spark, tile_rows, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    draw = random.Random(2)
    prints = [draw.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        flips = sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 7)))
        prints.append(draw.choice(prints) ^ flips)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(dict.fromkeys(prints))]
    found = simhash.least_reachable(simhash.near_links(spark.createDataFrame(rows, "node long, fingerprint long"), 4)).collect()
    root = list(range(len(rows)))
    for (i, a), (j, b) in combinations(rows, 2):
        if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    assert dict(enumerate(root)) == dict(enumerate(range(len(rows)))) | {r.node: r.component for r in found}


def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 8000)
    draw = random.Random(3)
    passages = ["".join(draw.choice("ab é\n") for _ in range(draw.randrange(40, 300))) for _ in range(8)]
    docs = [(i, "".join(p[draw.randrange(9):draw.randrange(20, 300)] + draw.choice(["", "xyz"]) for p in draw.choices(passages, k=i % 4)))
            for i in range(120)] + [(200, "a" * 49), (201, "a" * 49), (202, "a" * 90), (203, "a" * 51), (204, None)]
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], i)
    found = {r.id: r for r in repeats.without_repeats(frame(spark, docs), with_kept=True).collect()}
    for i, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(data), sum(gone), len(gone.split(b"\0")) - gone.split(b"\0").count(b""), kept)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_contaminated_documents_are_found_and_clean_ones_left(spark, words):
    draw = random.Random(4)
    items = [prose(draw, words, n) for n in (15, 30, 59, 3)]
    edited = items[2].split()
    edited[0] = "changed"
    docs = [prose(draw, words, 100) for _ in range(40)]
    docs += [prose(draw, words, 50) + " " + items[0].upper() + ". " + prose(draw, words, 50), items[1].replace(" ", ",\n"),
             "so " + " ".join(edited) + " on", " ".join(items[2].split()[:30]), "before " + items[3] + " after", items[0] + " " + items[1]]
    items = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contamination.find_items(frame(spark, docs), items).collect()}
    assert set(found) == {(40, 0), (41, 1), (42, 2), (44, 3), (45, 0), (45, 1)}
    assert found[42, 2] == pytest.approx(54 / 56) and found[40, 0] == 1
    assert contamination.without_items(frame(spark, docs), items).count() == 41


def test_ordinal_grades_are_learned(spark, words):
    """Held-out severity rises with the grade; the grade is the number of bad words, in any inflection."""
    draw = random.Random(6)
    make = lambda grade: " ".join(draw.sample([prose(draw, words, 1) for _ in range(60)] + [f"zonk{draw.choice(words)}" for _ in range(grade)], 60 + grade))
    texts = [(i, make(i % 2 * 1)) for i in range(1200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)] + [(None, 1), (3, None)], "doc_id long, grade int")
    docs = frame(spark, texts)
    model = toxicity.train(docs, labels, "grade", per_grade=300)
    held = [r for r in toxicity.with_severity(docs, model).collect() if r.id >= 800]
    assert np.mean([(r.chance >= 0.5) == r.id % 2 for r in held]) > 0.98
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_thresholds_are_shared_and_ordered():
    """Feature k is in every text of grade k or more."""
    grades = np.arange(900) % 3
    rows = np.concatenate([np.flatnonzero(grades >= k) for k in (1, 2)] + [np.arange(900)])
    features = np.concatenate([np.full((grades >= k).sum(), k) for k in (1, 2)] + [np.arange(900) % 7 + 10])
    model = toxicity.fit(rows, features, grades, np.ones(900))
    weight = dict(zip(model.features.tolist(), model.weights))
    chances = model.at_least(np.array([0, weight[1], weight[1] + weight[2]]))
    assert model.thresholds[0] < model.thresholds[1]
    assert np.all(np.diff(chances.sum(axis=1)) > 0.5)


def test_mixture_moves_towards_its_weights(spark, words):
    draw = random.Random(7)
    texts = [prose(draw, words, 50) if i % 3 else prose(draw, words, 50).upper() for i in range(600)]
    labels = spark.createDataFrame([(i, "good" if i % 3 else "poor") for i in range(0, 600, 2)], "id long, domain string")
    docs = frame(spark, texts)
    rates = mixing.form_rates(docs, labels, {"good": 0.9, "poor": 0.1}, anchor="good", anchor_rate=1.2)
    mixed = [r.doc_id for r in mixing.mixed(docs, rates).collect()]
    assert {i for i in range(600) if i % 3} <= set(mixed)
    assert 0.07 < sum(i % 3 == 0 for i in mixed) / len(mixed) < 0.14
    assert mixing.mixed(docs, rates).columns == docs.columns


@pytest.mark.parametrize("poor, weights", [(75, {"good": 0.98, "poor": 0.02}), (3, {"good": 0.8, "poor": 0.2})])
def test_expected_tokens_of_every_domain_meet_their_weight(spark, words, poor, weights):
    draw = random.Random(11)
    texts = [prose(draw, words, 50).upper() if i < poor else prose(draw, words, 50) for i in range(600)]
    labels = spark.createDataFrame([(i, "poor" if i < poor else "good") for i in range(600)], "id long, domain string")
    docs = frame(spark, texts)
    mix = mixing.with_copies(docs, mixing.form_rates(docs, labels, weights, anchor="good")).select("mix.*")
    good, bad = mix.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("chances")[i]) for i in range(2)]).first()
    assert bad / (good + bad) == pytest.approx(weights["poor"], rel=0.005)


def is_part(some, every):
    rest = iter(every)
    return all(x in rest for x in some)


def test_replies_are_ordered_by_their_quotes(spark):
    rows = [(1, "ann", "bob", "Lunch at noon?\nOr later?"), (2, "bob", "ann", "Later.\n> lunch at NOON?\n> Or later?"),
            (3, "ann", "bob", "> Later.\n>> Or later?\nFine, at one."), (4, "bob", "ann", "See you.\n> Fine, at one"),
            (5, "bob", "ann", "On second thought, noon.\n> Lunch at noon?"), (6, "eve", "bob", "> Lunch at noon?\nWhat lunch?"),
            (7, "eve", None, None), (None, "eve", "bob", "lost"), (4, "bob", "ann", "See you.\n> Fine, at one")]
    messages = spark.createDataFrame(rows, "message_id long, sender string, recipient string, text string")
    found = {r.message_id: (r.conversation_id, r.turn, r.text) for r in quotes.conversations(messages).collect()}
    assert found == {1: (1, 0, "Lunch at noon?\nOr later?"), 2: (1, 1, "Later."), 3: (1, 2, "Fine, at one."), 4: (1, 3, "See you."),
                     5: (1, 1, "On second thought, noon."), 6: (6, 0, "What lunch?"), 7: (7, 0, "")}


def test_a_reply_to_a_lost_message_joins_the_one_before(spark):
    """Made-up mail: the nearest quotes are known to nobody, or say nothing."""
    rows = [(1, "ann", "bob", "Lunch at noon?"), (3, "ann", "bob", "Fine.\n> At one, then.\n>> Lunch at noon?"), (4, "bob", "ann", "Good.\n> ...\n> > Fine!")]
    messages = spark.createDataFrame(rows, "message_id long, sender string, recipient string, text string")
    assert {(r.message_id, r.conversation_id, r.turn) for r in quotes.conversations(messages).collect()} == {(1, 1, 0), (3, 1, 1), (4, 1, 2)}
