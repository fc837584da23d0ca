"""Repeating stretches against a search of every period. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from lendspark.llm import periods


def runs_by_search(words, times, least):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(times * period, least):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_words(draw):
    words = []
    for _ in range(draw.randrange(4)):
        words += [draw.choice("abc") for _ in range(draw.randrange(10))]
        words += ([draw.choice("ab") for _ in range(draw.randrange(1, 5))] * 9)[:draw.randrange(30)]
    return words


@pytest.mark.parametrize("times, least", [(2, 2), (3, 6), (4, 6)])
def test_runs_of_several_texts_equal_a_search(times, least):
    draw = random.Random(1)
    for _ in range(400):
        texts = [looping_words(draw) for _ in range(draw.randrange(1, 5))]
        sizes = np.array([len(words) for words in texts])
        numbers = np.array([ord(word) for words in texts for word in words], np.int64)
        found = list(zip(*(column.tolist() for column in periods.runs_of(numbers, sizes, times, least))))
        borders = np.cumsum(sizes) - sizes
        assert found == [(start + int(border), length, period) for words, border in zip(texts, borders)
                         for start, length, period in runs_by_search(words, times, least)]


def test_odd_texts_and_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "no\x0bno no\n no no  no", "x"), (4, "no\x0bno no\n no no  no", "x"),
            (None, "é é é é é é é", "x"), (5, "long word " * 50_000 + "end", "x"), (6, "one two three", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in periods.with_runs(docs).collect()))
    assert found == [(0, [(0, 7, 1)], "é"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "no"), (4, [(0, 6, 1)], "no"),
                     (5, [(0, 100_000, 2)], "long word end"), (6, [], "one two three")]
    assert periods.with_runs(docs.limit(0)).count() == 0


def test_small_batches_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(periods, "LOOKUPS", 7)
    words = np.array([1, 2] * 6 + [3] * 9 + [1, 2, 3] * 5)
    assert [tuple(map(int, run)) for run in zip(*periods.runs_of(words, np.array([21, 15]), 4, 6))] == [(0, 12, 2), (12, 9, 1), (21, 15, 3)]
