"""Benchmark items in documents, against a comparison of every window with every item. All texts are made up."""

import random
from collections import Counter

from lendspark.llm import contamination


def shingles(text):
    words = text.lower().split()
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def similar_by_search(docs, items):
    found = {}
    for doc_id, text in docs:
        own = shingles(text)
        for item_id, item in items:
            wanted = Counter(shingles(item))
            width = min(wanted.total(), len(own))
            for start in range(len(own) - width + 1):
                shared = (Counter(own[start:start + width]) & wanted).total()
                likeness = shared / (width + wanted.total() - shared)
                if likeness >= 0.8:
                    found[doc_id, item_id] = max(likeness, found.get((doc_id, item_id), 0))
    return found


def made_up(items=40):
    """Items that begin with the same phrase, and documents with items of which up to two words are changed."""
    draw = random.Random(17)
    some = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    phrase = some(12)
    questions = [(i, " ".join(phrase + some(draw.choice([20, 40, 60])))) for i in range(items)]
    docs = []
    for i in range(100):
        words = questions[draw.randrange(items)][1].split() if i % 4 else phrase + some(30)
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = "changed"
        docs.append((i, " ".join(some(draw.randrange(60)) + words + some(draw.randrange(60)))))
    return docs, questions


def test_finds_what_a_search_of_all_windows_finds(spark):
    docs, items = made_up()
    found = contamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    expected = similar_by_search(docs, items)
    assert len(expected) > 30 and found.keys() == expected.keys()
    assert all(abs(found[pair] - likeness) < 1e-9 for pair, likeness in expected.items())


def test_a_phrase_of_all_items_files_none_of_its_words():
    _, items = made_up()
    index = contamination.ItemIndex(items, 5, 0.8)
    alone = contamination.ItemIndex([(0, " ".join(items[0][1].split()[:12]))], 5, 0.8)
    assert not set(index.shingles[5][0].tolist()) & set(alone.shingles[5][0].tolist())
