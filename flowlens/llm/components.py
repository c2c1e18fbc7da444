"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import materialize


def _larger_to_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it or itself."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge to another; the component is its smallest node.

    ``edges`` has two columns of longs.  Large-star and small-star steps alternate
    until every node points at its component; the number of steps grows with the
    logarithm of the number of nodes, and no step gathers a component in one task.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b").distinct(), "edges")
    seen = None
    while True:
        edges = materialize(_smaller_to_least(_larger_to_least(edges)).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state


def least_linked(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through the links of a tile."""
    top = np.iinfo(np.int64).max
    rows, columns = left.copy(), right.copy()
    while True:
        new_rows = np.minimum(rows, np.where(links, columns[None, :], top).min(axis=1, initial=top))
        new_columns = np.minimum(columns, np.where(links, new_rows[:, None], top).min(axis=0, initial=top))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns
