"""Groups of overlapping texts against a comparison of all pairs. All texts are made up for the tests."""

import random
import re
from itertools import combinations

import pytest

from lendspark.llm import overlap


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_comparison(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    root = {i: i for i, _ in rows}
    for (i, a), (j, b) in combinations(zip([i for i, _ in rows], sets), 2):
        if a and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(s), root[i]) for (i, _), s in zip(rows, sets)}


def edited(draw, text, most):
    words = text.split()
    for _ in range(draw.randrange(most)):
        words[draw.randrange(len(words))] = draw.choice(["new", "words", "Here", "é"])
    return " ".join(words[draw.randrange(3):])


@pytest.mark.parametrize("group, tile", [(32, 32 << 20), (3, 32 << 20), (3, 20_000)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, group, tile):
    monkeypatch.setattr(overlap, "GROUP", group)
    monkeypatch.setattr(overlap, "TILE_BYTES", tile)
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=3)) for _ in range(n))
    passage = prose(60)
    texts = [prose(draw.choice([1, 3, 4, 8, 9, 10, 40, 130])) for _ in range(60)]
    texts += [edited(draw, draw.choice(texts[:40]), 6) for _ in range(120)]
    texts += [passage + " " + prose(draw.choice([6, 9, 12, 20])) for _ in range(60)]
    texts += [edited(draw, passage, 4) for _ in range(60)] + [None, "", " \n\t", "one", "ONE", "one\x0btwo"]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    found = overlap.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shingle=4, percent=85).collect()
    assert len(found) == len(rows)
    assert {r.id: (r.n_shingles, r.component) for r in found} == groups_by_comparison(rows, 4, 85)


def test_odd_rows_and_columns(spark):
    rows = [(1, None), (2, "the same few words"), (2, "the same few words"), (None, "the same few words"), (None, None), (None, "alone"), (5, "word " * 100_000)]
    docs = spark.createDataFrame([(i, text, 0, 0) for i, text in rows], "doc_id long, text string, node int, n int")
    found = [tuple(r) for r in overlap.similar_groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 0, 1), (2, 1, 2), (2, 1, 2), (None, 1, 2), (None, 0, None), (None, 1, None), (5, 1, 5)], key=str)
    assert overlap.similar_groups(docs.limit(0)).count() == 0
