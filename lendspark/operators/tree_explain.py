"""Path-dependent Shapley contributions under a boosted-tree model.

Each leaf is a small game among the features on its path: a feature that is
known lets the row through or not, one that is unknown lets through the share
of training rows that went this way.  The Shapley values of these games have a
closed form and add up to those of the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A model is sent to every executor; one with more nodes than this is refused.
MOST_NODES = 2_000_000


def _leaves(nodes: list) -> list[tuple[float, dict[str, tuple[float, list]]]]:
    """(value, {feature: (share of training rows let through, its splits)}) of every leaf.

    A split is (threshold, whether the path goes left, whether a null does).
    """
    at = {(n.tree, n.position): n for n in nodes}
    found = []
    for leaf in nodes:
        if leaf.feature:
            continue
        path, position = {}, leaf.position
        while position > 1:
            node, parent = at[leaf.tree, position], at[leaf.tree, position // 2]
            share, splits = path.get(parent.feature, (1.0, []))
            path[parent.feature] = (share * node.cover / parent.cover if parent.cover else 0.0,
                                    [*splits, (parent.threshold, position % 2 == 0, parent.null_left)])
            position //= 2
        found.append((leaf.leaf_value, path))
    return found


def leaves_and_base(nodes: list) -> tuple[list, float]:
    """What ``contributions`` needs of a model, and the model's mean over its training rows."""
    leaves = _leaves(nodes)
    return leaves, float(sum(value * np.prod([share for share, _ in path.values()]) for value, path in leaves))


def _passes(values: np.ndarray, splits: list) -> np.ndarray:
    """1 where a value takes the path at every split."""
    missing, passed = np.isnan(values), np.ones(len(values), bool)
    for threshold, left, null_left in splits:
        passed &= np.where(missing, null_left, values <= threshold) == left
    return passed.astype(float)


def contributions(leaves: list, rows: pd.DataFrame, features: list[str]) -> np.ndarray:
    """Rows by features: how far each value moves the log-odds from the model's mean."""
    result = np.zeros((len(rows), len(features)))
    values = {f: rows[f].to_numpy(float) for f in features}
    for leaf_value, path in leaves:
        passes = {f: _passes(values[f], splits) for f, (_, splits) in path.items()}
        n = len(path)
        weights = [factorial(k) * factorial(n - k - 1) / factorial(n) for k in range(n)]
        for feature, (share, _) in path.items():
            # Coefficient k: the summed products over all sets of k known features among the others.
            sets = np.zeros((n, len(rows)))
            sets[0] = 1.0
            for other, (other_share, _) in path.items():
                if other != feature:
                    sets[1:], sets[0] = sets[1:] * other_share + sets[:-1] * passes[other], sets[0] * other_share
            result[:, features.index(feature)] += leaf_value * (passes[feature] - share) * np.dot(weights, sets)
    return result


def tree_shap(frame: DataFrame, trees: DataFrame, key: str = "loan_id") -> DataFrame:
    """(key, feature, value, contribution, base_value, log_odds) for every row and feature of the model.

    ``base_value`` is the model's mean over its training rows; with the
    contributions of a row it adds up to its ``log_odds``.  Nulls follow the
    direction that the model learned for them.
    """
    nodes = trees.limit(MOST_NODES + 1).collect()
    if len(nodes) > MOST_NODES:
        raise ValueError(f"the model has more than {MOST_NODES} nodes")
    features = sorted({n.feature for n in nodes if n.feature})
    leaves, base = leaves_and_base(nodes)
    shared = frame.sparkSession.sparkContext.broadcast(leaves)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = contributions(shared.value, batch, features)
            yield pd.DataFrame({
                key: np.repeat(batch[key].to_numpy(), len(features)), "feature": np.tile(features, len(batch)),
                "value": batch[features].to_numpy(float).ravel(), "contribution": found.ravel(), "base_value": base,
                "log_odds": np.repeat(base + found.sum(axis=1), len(features))})

    rows = frame.select(F.col(key).cast("long").alias(key), *[F.col(f).cast("double").alias(f) for f in features])
    return rows.mapInPandas(explain, f"{key} long, feature string, value double, contribution double, base_value double, log_odds double")
