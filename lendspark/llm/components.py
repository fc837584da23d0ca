"""Connected components of a graph that no single machine holds.

Alternating star contraction: each round points every node at the least node
among its neighbours, until all edges lead straight to the least node of their
component.  A round is two grouped minima and joins; rounds grow with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import saved


def _to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Large star: neighbours above a node move to the least node around it."""
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _to_least_below(edges: DataFrame) -> DataFrame:
    """Small star: a node and its neighbours below it move to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b")))


def least_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; edges are the columns a and b, in any direction.

    ``component`` is the least node that can be reached.  Null ends, loops and
    repeated edges count for nothing.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ordered = saved(ordered.where("a > b").distinct(), "edges")
    before = None
    while True:
        state = tuple(ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                ordered.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        ordered = saved(_to_least_below(_to_least_neighbour(ordered).distinct()).distinct(), "edges")
