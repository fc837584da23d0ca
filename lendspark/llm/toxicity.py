"""Severity of toxic language: cumulative-link ordinal regression on sparse text features.

The chance that a text is at most grade k is the logistic function of
``threshold[k] - w . x``: one weight vector for all grades, and thresholds in
rising order.  Features are hashed words and word beginnings, present or absent,
so that inflected forms of one root share a weight.  Weights are fitted with an
L1 penalty, which leaves those of the telling words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import pieces, words_of

_U = np.uint64
FEATURE_BITS = 22
#: Lengths in bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (3, 4, 5, 6, 7, 8)


@dataclass
class SeverityModel:
    """``features`` are sorted; the thresholds part grade 0 from 1, 1 from 2, and so on."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Chance of each grade from 1 on, or worse: (texts, grades - 1)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _features(part) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every word and word beginning."""
    words = words_of(part)
    lengths = words.ends - words.starts
    rows, hashes = [words.doc], [words.hashes]
    for length in BEGINNINGS:
        longer = np.flatnonzero(lengths > length)
        starts = words.starts[longer]
        rows.append(words.doc[longer])
        hashes.append(words.ranges.of(starts, starts + length))
    return np.concatenate(rows), (np.concatenate(hashes) >> _U(64 - FEATURE_BITS)).astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows << FEATURE_BITS | features)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _telling(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, most: int) -> np.ndarray:
    """The features whose presence goes with higher or lower grades most surely."""
    n = len(grades)
    centred = grades - grades.mean()
    df = np.bincount(features, minlength=1 << FEATURE_BITS)
    lean = np.bincount(features, weights=centred[rows], minlength=1 << FEATURE_BITS)
    sure = np.abs(lean) / np.sqrt(np.maximum(df * (1 - df / n), 1) * max(centred.var(), 1e-9))
    chosen = np.flatnonzero((df >= 3) & (sure > 3))
    return np.sort(chosen[np.argsort(-sure[chosen], kind="stable")[:most]])


def fit(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, importance: np.ndarray, penalty: float = 2e-4,
        steps: int = 400, most_features: int = 20_000) -> SeverityModel:
    """Accelerated proximal gradient over (row, feature) pairs; ``importance`` weighs the rows."""
    n, top = len(grades), int(grades.max(initial=0))
    chosen = _telling(rows, features, grades, most_features)
    place = np.minimum(np.searchsorted(chosen, features), max(len(chosen) - 1, 0))
    used = chosen[place] == features if len(chosen) else np.zeros(len(features), bool)
    rows, columns = rows[used], place[used]
    importance = importance / importance.sum()
    shares = np.array([importance[grades >= k].sum() for k in range(1, top + 1)])
    thresholds = np.log(1 / np.clip(shares, 1e-6, 1 - 1e-6) - 1)
    w = np.zeros(len(chosen))
    ahead, momentum = w.copy(), 1.0
    score = lambda v: np.bincount(rows, weights=v[columns], minlength=n)
    pull = lambda v: np.bincount(columns, weights=v[rows], minlength=len(chosen)).astype(float)
    direction = np.ones(len(chosen))
    for _ in range(20):  # the largest curvature, by power iteration
        direction = pull(importance * score(direction))
        curvature = float(np.linalg.norm(direction)) or 1.0
        direction /= curvature
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for _ in range(steps if top else 0):
        s = score(ahead)
        below = np.column_stack([np.zeros(n), logistic(thresholds - s[:, None]), np.ones(n)])
        slope = below * (1 - below)
        each = np.arange(n)
        chance = np.maximum(below[each, grades + 1] - below[each, grades], 1e-12)
        upward = importance * (slope[each, grades + 1] - slope[each, grades]) / chance
        new = ahead - pull(upward) / curvature
        new = np.sign(new) * np.maximum(np.abs(new) - penalty / curvature, 0)
        for k in range(top):
            push = importance * ((grades == k + 1).astype(float) - (grades == k)) * slope[:, k + 1] / chance
            thresholds[k] -= push.sum() / 0.5
        thresholds = np.maximum.accumulate(thresholds)
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, w, momentum = new + (momentum - 1) / faster * (new - w), new, faster
    kept = np.flatnonzero(w)
    return SeverityModel(chosen[kept], w[kept], thresholds)


def train(docs: DataFrame, labels: DataFrame, grade_col: str, per_grade: int = 4000, id_col: str = "doc_id",
          text_col: str = "text") -> SeverityModel:
    """Fit on up to ``per_grade`` labelled documents of each grade (0, 1, 2, ...), drawn by a hash of the id.

    Rows weigh as much as the labelled rows they stand for.  Null grades and ids are left out.
    """
    spark = docs.sparkSession
    graded = labels.select(F.col(id_col).cast("long").alias("id"), F.col(grade_col).cast("int").alias("grade")).where(
        "id is not null and grade >= 0").groupBy("id").agg(F.max("grade").alias("grade"))
    sizes = {r.grade: r["count"] for r in graded.groupBy("grade").count().collect()}
    drawn = None
    for grade, size in sorted(sizes.items()):
        part = graded.where(F.col("grade") == grade).orderBy(F.xxhash64("id"), "id").limit(per_grade)
        drawn = part if drawn is None else drawn.unionAll(part)
    if drawn is None:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([50.0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch.column(1)):
                rows, features = _distinct(*_features(part))
                cuts = np.searchsorted(rows, np.arange(len(part) + 1))
                own = pa.array([features[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), own], ["grade", "features"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # per_grade bounds the broadcast side.
    sample = rows.join(F.broadcast(drawn), "id").select("grade", "text").mapInArrow(run, "grade int, features binary").collect()
    if not sample:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([50.0]))
    grades = np.array([r.grade for r in sample])
    found = np.bincount(grades)
    importance = np.array([sizes[g] / found[g] for g in grades])
    owns = [np.frombuffer(r.features, np.int32) for r in sample]
    return fit(np.repeat(np.arange(len(owns)), [len(o) for o in owns]), np.concatenate(owns).astype(np.int64), grades, importance)


def _chances(model: SeverityModel, known: np.ndarray, column: pa.Array) -> np.ndarray:
    scores = np.zeros(len(column))
    for part in pieces(column):
        rows, features = _features(part)
        telling = known[features] != 0
        rows, features = _distinct(rows[telling], features[telling])
        scores[part.first:part.first + len(part)] = np.bincount(rows, weights=known[features], minlength=len(part))
    return model.at_least(scores)


def _weights(model: SeverityModel) -> np.ndarray:
    known = np.zeros(1 << FEATURE_BITS, np.float32)
    known[model.features] = model.weights
    return known


def with_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, severity, chance) for every row: the expected grade, and the chance of grade 1 or worse.

    Texts without known features, null and empty ones among them, get the
    model's base chance.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _weights(shared.value)
        for batch in batches:
            chances = _chances(shared.value, known, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0])],
                                             ["id", "severity", "chance"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, severity double, chance double")


def without_toxic(docs: DataFrame, model: SeverityModel, chance: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose chance of grade 1 or worse is below ``chance``, as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _weights(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(_chances(shared.value, known, batch.column(place))[:, 0] < chance))

    return docs.mapInArrow(run, docs.schema)
