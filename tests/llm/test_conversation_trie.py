"""The trie and its subtree totals against brute force on small made-up trees and conversations."""

import hashlib
import random

from flowlens.llm import conversation_trie as ct
from flowlens.llm.tree_contraction import subtree_totals


def _totals(spark, parents):
    tree = spark.createDataFrame([(n, p, 1, n) for n, p in parents.items()], "node long, parent long, one long, id long")
    return {r["node"]: (r["one"], r["id"]) for r in subtree_totals(tree, ["one", "id"]).collect()}


def test_subtree_totals_of_chains_stars_and_random_trees(spark):
    draw = random.Random(4)
    parents = {0: None, **{n: n - 1 for n in range(1, 60)}}  # a chain
    parents |= {100: None, **{n: 100 for n in range(101, 160)}}  # a star
    parents |= {200: None, **{n: draw.randrange(max(200, n - 6), n) for n in range(201, 300)}, 300: None}
    want = {n: [1, n] for n in parents}
    for n in sorted(parents, reverse=True):  # parents have smaller numbers
        if parents[n] is not None:
            want[parents[n]] = [a + b for a, b in zip(want[parents[n]], want[n], strict=True)]
    assert _totals(spark, parents) == {n: tuple(w) for n, w in want.items()}
    assert _totals(spark, {}) == {}


def _brute(rows, extra=()):
    talks = {c: [] for c in extra}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ct, "TURN_BLOCK", 3)
    monkeypatch.setattr(ct, "ID_BLOCK", 4)
    draw = random.Random(8)
    # made-up chat turns for the test, with nulls, repeated rows and equal turn numbers
    rows = [(c, t, draw.choice(["user", "bot", None]) if t == 5 else "user", draw.choice(["hi", "héllo", None]) if t % 4 else "hi")
            for c in range(30) for t in range(draw.randrange(1, 12))]
    rows += [(3, None, "user", "first"), (4, 2, "user", "hi"), (4, 2, "user", "hi"), (-7, 0, "user", "hi"), (None, 0, "user", "hi"), (40, 0, None, "")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, node string")
    got = ct.conversation_trie(frame, spark.createDataFrame([(50,), (51,), (3,)], "conv_id long"))
    assert {tuple(r) for r in got.collect()} == _brute(rows, (50, 51)) and got.count() == len(_brute(rows, (50, 51)))
    assert ct.conversation_trie(frame.limit(0)).collect() == []
