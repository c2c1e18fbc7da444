"""Merge conversations that begin alike into a prefix trie, and measure what sharing saves.

A node stands for a beginning: the first turns of one or more conversations.  Training on
the trie instead of the conversations reads every shared beginning once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tree_contraction import subtree_totals
from flowlens.session import materialize

TURN_BLOCK = 4096  # turn numbers of a conversation put in order together in one task
ID_BLOCK = 8192  # conversation ids listed together in one row
SHARES = 32  # tasks over which the children of one node are spread


def _running(turns: DataFrame, values: list[str], total: Callable, add: Callable, *order: str) -> DataFrame:
    """Replace each value by its total over the conversation up to this turn.

    A turn's total within its ``block`` is added to that of the earlier blocks, so no
    task orders the whole of a long conversation.
    """
    so_far = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(*[total(v).alias(v) for v in values])
    earlier = blocks.select("conv_id", "block", *[F.coalesce(total(v).over(before), F.lit(0)).alias(f"earlier_{v}") for v in values])
    within = turns.withColumns({v: total(v).over(so_far) for v in values})
    return within.join(earlier, ["conv_id", "block"]).withColumns({v: add(F.col(v), F.col(f"earlier_{v}")) for v in values})


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` of each turn, with positions from 1 by ``turn``, null first.

    A null role or text becomes empty.  Turns with equal numbers are ordered by role,
    then text.  Rows without a conv_id are left out; other columns are not read.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 60))).alias("block"), F.lit(1).cast("long").alias("position"))
    return _running(rows, ["position"], F.sum, Column.__add__, "turn", "role", "text").select("conv_id", "position", "role", "text")


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included.

    ``node`` tells beginnings apart by two 64-bit hashes; ``parent`` is the node without
    the last turn, whose length in characters is ``chars``.
    """
    content = [F.xxhash64(F.lit(seed), "role", "text") for seed in (1, 2)]
    keys = [F.xxhash64("position", *content), F.xxhash64(*reversed(content), "position")]
    rows = ordered_turns(turns).select(
        "conv_id", "position", F.floor(F.col("position") / TURN_BLOCK).alias("block"), F.length("text").cast("long").alias("chars"),
        *[k.alias(f"own_{c}") for k, c in zip(keys, "ab", strict=True)], *[k.alias(c) for k, c in zip(keys, "ab", strict=True)])
    rows = _running(rows, ["a", "b"], F.bit_xor, Column.bitwiseXOR, "position")
    without_last = F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))
    found = rows.select("conv_id", F.col("position").alias("depth"), F.struct("a", "b").alias("node"), without_last.alias("parent"), "chars")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    everyone = conversations.where("conv_id is not null").select("conv_id").union(found.select("conv_id")).distinct()
    return found.union(everyone.select("conv_id", F.lit(0).cast("long"), root, F.lit(None).cast(found.schema["parent"].dataType), F.lit(0).cast("long")))


def id_digests(members: DataFrame) -> DataFrame:
    """``node`` and ``sha256`` of its ``conv_id``s in decimal, ascending, with commas between them.

    Ids are joined in blocks first.  A node's blocks then pass through one task in order,
    which holds no more of them than it reads at a time.
    """
    blocks = members.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node.a", "node.b", "ids")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in batch.itertuples(index=False):
                if (a, b) == node:
                    state.update(b",")
                else:
                    done.append((node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame([(*n, d) for n, d in done if n is not None], columns=["a", "b", "sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "sha256"])

    return ordered.mapInPandas(digest, "a long, b long, sha256 string").select(F.struct("a", "b").alias("node"), "sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``conv_id, turn, role, text`` rows.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin like this, and
    with ``depth``, the number of turns, it names the node.  ``parent_conv_id`` does so for
    the node above, null for the root.  ``n_children`` counts the nodes right below,
    ``n_leaves`` those at or below this one without any.  ``saved_tokens`` is the number of
    characters that need no second reading, at and below this node.  ``ends_sha256``
    digests the ids of the conversations that end here.

    ``conversations`` may name more conversations, by ``conv_id``, that have no turns.
    Turns are ordered as in ``ordered_turns``.  An empty table has no nodes.
    """
    found = materialize(beginnings(turns, turns if conversations is None else conversations), "beginnings")
    nodes = materialize(found.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
        .withColumn("share", F.pmod(F.xxhash64("node"), F.lit(SHARES))), "nodes")
    # A node may have very many children: they ask for its conv_id in shares.
    asked = nodes.where("parent is not null").groupBy(F.col("parent").alias("above"), F.col("share").alias("part")).agg(F.count("*").alias("n"))
    children = asked.groupBy(F.col("above").alias("of")).agg(F.sum("n").alias("n_children"))
    told = asked.join(nodes.select(F.col("node").alias("of"), F.col("conv_id").alias("parent_conv_id")), F.col("above") == F.col("of")).drop("of")
    nodes = materialize(nodes.join(children, F.col("node") == F.col("of"), "left").drop("of").na.fill(0, ["n_children"])
                        .join(told, (F.col("parent") == F.col("above")) & (F.col("share") == F.col("part")), "left"), "nodes")
    totals = subtree_totals(nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = id_digests(found.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    return (nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children").join(totals, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
