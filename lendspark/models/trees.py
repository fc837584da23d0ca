"""Boosted trees fitted by Spark as a table of nodes, and what they say about single rows."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import tree_explain
from ..session import ensure_checkpoint_dir
from ..sources.schemas import MODEL_TREES


def tree_nodes(model: GBTClassificationModel, names: list[str]) -> list[Row]:
    """The nodes of a fitted model in the layout of the table model_trees; ``names`` are its features in order.

    Leaf values are log-odds and add up over the trees.  The model is saved to
    the checkpoint folder and read back as a table.
    """
    spark = SparkSession.getActiveSession()
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/trees-{uuid.uuid4().hex}"
    model.save(path)
    trees: dict[int, dict[int, Row]] = {}
    for row in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(row.treeID, {})[row.id] = row
    found = []
    for tree, nodes in sorted(trees.items()):
        open_ = [(0, 1)]
        while open_:
            at, position = open_.pop()
            node, leaf = nodes[at], nodes[at].leftChild < 0
            if not leaf:
                open_ += [(node.leftChild, 2 * position), (node.rightChild, 2 * position + 1)]
            # The margin is half the log-odds.
            found.append(Row(node_id=len(found), tree=tree, position=position, feature="" if leaf else names[node.split.featureIndex],
                             threshold=0.0 if leaf else node.split.leftCategoriesOrThreshold[0], null_left=False, cover=node.rawCount,
                             leaf_value=2.0 * model.treeWeights[tree] * node.prediction if leaf else 0.0))
    return found


def tree_table(model: GBTClassificationModel, names: list[str]) -> DataFrame:
    """The same as a table."""
    nodes = tree_nodes(model, names)
    return SparkSession.getActiveSession().createDataFrame([tuple(n[f] for f in MODEL_TREES.names) for n in nodes], MODEL_TREES)


def contributions(model: GBTClassificationModel, names: list[str], features: str | Column) -> tuple[Column, float]:
    """What each feature adds to a row's log-odds, as an array in the order of ``names``, and the value that they are added to."""
    nodes = tree_nodes(model, names)
    leaves, base = tree_explain.leaves_and_base(nodes)
    used = sorted({n.feature for n in nodes if n.feature})
    places = [names.index(feature) for feature in used]

    @F.pandas_udf("array<double>")
    def explain(rows: pd.Series) -> pd.Series:
        values = np.stack(rows.to_numpy()) if len(rows) else np.zeros((0, len(names)))
        every = np.zeros(values.shape)
        every[:, places] = tree_explain.contributions(leaves, pd.DataFrame(values[:, places], columns=used), used)
        return pd.Series(list(every))

    return explain(vector_to_array(features)), base
