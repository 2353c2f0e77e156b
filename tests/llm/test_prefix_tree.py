"""The prefix tree against one built by brute force, over one and many shards."""

import hashlib

import numpy as np
import pytest

from postlens.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, node string, ends string"


def brute_force(conversations):
    paths = [(i, tuple((t and t[0] or "", t and t[1] or "") for t in turns or [])) for i, turns in conversations if i is not None]
    starts = {path[:d] for _, path in paths for d in range(len(path) + 1)}
    members = {s: [i for i, path in paths if path[: len(s)] == s] for s in starts}
    rows = []
    for s in starts:
        below = [x for x in starts if x[: len(s)] == s]
        children = {x for x in below if len(x) == len(s) + 1}
        leaves = [x for x in below if not any(y[: len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(map(str, sorted(i for i, path in paths if path == s)))
        rows.append((min(members[s]), len(s), min(members[s[:-1]]) if s else None, len(members[s]), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations():
    # Chat turns made up for the test.
    rng = np.random.default_rng(9)
    texts = ["hi", "héllo", "", "what now?", "ok"]
    turn = lambda: (str(rng.choice(["user", "assistant"])), str(rng.choice(texts)))
    rows = [(int(i), [turn() for _ in range(int(rng.integers(0, 6)))]) for i in rng.permutation(150)]
    rows += [(1000 + i, [("system", "be kind"), ("user", "the same")]) for i in range(70)]
    return rows + [(7, [("user", "hi")]), (7, [("user", "hi")]), (2000, None), (2001, []), (2002, [None, (None, None)]), (None, [("user", "x")]),
                   (2003, [("user", "long")] * 300), (2004, [("user", "long")] * 299 + [("user", "x" * 5000)])]


@pytest.mark.parametrize("shard_turns", [400_000, 40, 7])
def test_tree_equals_brute_force(spark, shard_turns):
    conversations = made_up_conversations()
    rows = spark.createDataFrame([(*row, "x", "y") for row in conversations], SCHEMA)
    found = [tuple(r) for r in prefix_tree(rows, shard_turns).collect()]
    assert sorted(found, key=str) == sorted(brute_force(conversations), key=str)


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = prefix_tree(spark.createDataFrame([(4, None, None, None)], SCHEMA)).collect()
    assert [tuple(r)[:7] for r in alone] == [(4, 0, None, 1, 0, 1, 0)]
