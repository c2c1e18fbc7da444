"""Totals over every subtree of a forest, however deep or wide, by parallel tree contraction.

Each round first rakes: all leaves give their totals to their parents and go.  Then it
compresses: in chains of nodes with one child each, about a third of the nodes go, and
their child hangs from their parent.  Rounds grow with the logarithm of the number of
nodes.  Afterwards the removed nodes are put back, last round first, and each gets its
total from the child that outlived it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import materialize


def _priority(node: str | Column, turn: int) -> Column:
    return F.xxhash64(F.lit(turn), node)


def _rake(live: DataFrame, measures: list[str], turn: int) -> DataFrame:
    """The nodes with children, after their childless children have given them their totals.

    ``child`` is one of the children that stay.  ``spliced`` tells whether the node goes
    next: it has one child, and comes before both its neighbours in this round's order.
    """
    leaf = F.col("children") == 0
    given = live.groupBy(F.col("parent").alias("of")).agg(
        F.count_if(~leaf).alias("left"),
        F.max(F.when(~leaf, F.struct("node", *[f"above_{m}" for m in measures]))).alias("child"),
        *[F.sum(F.when(leaf, F.col(m) + F.col(f"above_{m}"))).alias(f"given_{m}") for m in measures])
    inner = live.where(~leaf).join(given, F.col("node") == F.col("of"))
    first = (_priority("node", turn) > _priority("child.node", turn)) & (_priority("node", turn) > _priority("parent", turn))
    return inner.select(
        "node", "parent", F.col("left").alias("children"), *[(F.col(m) + F.coalesce(f"given_{m}", F.lit(0))).alias(m) for m in measures],
        *[f"above_{m}" for m in measures], "child", ((F.col("left") == 1) & F.col("parent").isNotNull() & first).alias("spliced"))


def _compress(inner: DataFrame, measures: list[str]) -> DataFrame:
    """The nodes that stay; a child of a spliced node moves up and carries that node's own totals above it."""
    moved = inner.where("spliced").select(
        F.col("child.node").alias("of"), F.col("parent").alias("up"),
        *[(F.col(m) + F.col(f"above_{m}")).alias(f"more_{m}") for m in measures])
    kept = inner.where("not spliced").join(moved, F.col("node") == F.col("of"), "left")
    return kept.select("node", F.coalesce("up", "parent").alias("parent"), "children", *measures,
                       *[(F.col(f"above_{m}") + F.coalesce(f"more_{m}", F.lit(0))).alias(f"above_{m}") for m in measures])


def subtree_totals(tree: DataFrame, measures: list[str]) -> DataFrame:
    """``node`` and, for each measure, its total over the node and all below it.

    ``tree`` has one row per ``node`` with its ``parent``, null for a root, and the
    measures as longs that are not null.  Every parent must be a node, and no node may
    be below itself.  No step gathers the children of one node in one task.
    """
    counts = tree.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("children"))
    live = materialize(tree.join(counts, F.col("node") == F.col("of"), "left").select(
        "node", "parent", F.coalesce("children", F.lit(0)).alias("children"), *measures,
        *[F.lit(0).cast("long").alias(f"above_{m}") for m in measures]), "tree")
    done, spliced = [], []
    while not live.isEmpty():
        inner = materialize(_rake(live, measures, len(done)), "tree")
        done.append(live.where("children = 0").select("node", *measures))
        spliced.append(inner.where("spliced").select(
            "node", F.col("child.node").alias("child"), *[(F.col(m) + F.col(f"child.above_{m}")).alias(m) for m in measures]))
        live = materialize(_compress(inner, measures), "tree")
    totals: list[DataFrame] = []
    for leaves, chain in zip(reversed(done), reversed(spliced), strict=True):
        if totals and not chain.isEmpty():
            later = reduce(DataFrame.union, totals).toDF("of", *[f"below_{m}" for m in measures])
            totals.append(materialize(chain.join(later, F.col("child") == F.col("of")).select(
                "node", *[(F.col(m) + F.col(f"below_{m}")).alias(m) for m in measures]), "tree"))
        totals.append(leaves)
    return reduce(DataFrame.union, totals) if totals else tree.select("node", *measures)
