"""The prefix tree of conversations: which openings they share, and what storing each once saves.

Conversations are range-partitioned by their turns into sorted shards. Only a common
beginning of two neighbouring shards can have members in several of them. The tree of
these beginnings, the skeleton, goes to every task. A shard finishes all other nodes by
itself; what it knows of skeleton nodes is added up over the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import materialize

DIGEST = 16
ENDS_PER_ROW = 1000
SHARD_SCHEMA = ("node int, conv_id long, depth long, parent_node int, parent_conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_tokens long, text_bytes long, ends string")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@dataclass(slots=True)
class Node:
    """An open node of a shard. ``skeleton`` is its number there; ``finished`` holds children that wait for its conv_id."""

    depth: int
    text_bytes: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    finished: list[tuple] = field(default_factory=list)

    def add_members(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share at their beginning."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * DIGEST] == b[: middle * DIGEST] else (low, middle - 1)
    return low


def skeleton_of(edges: list[tuple[bytes, bytes]]) -> dict[tuple[int, bytes], int]:
    """(parent node, turn) to node, for all common beginnings of neighbouring shards.

    ``edges`` has the first and last path of every shard, in order. The root is node 0; children have higher numbers.
    """
    nodes: dict[tuple[int, bytes], int] = {}
    for (_, last), (first, _) in zip(edges, edges[1:]):
        node = 0
        for at in range(0, common_turns(last, first) * DIGEST, DIGEST):
            node = nodes.setdefault((node, first[at : at + DIGEST]), len(nodes) + 1)
    return nodes


def shard_nodes(conversations: list[tuple[bytes, int, list[int]]], skeleton: dict[tuple[int, bytes], int]) -> Iterator[tuple]:
    """Rows of SHARD_SCHEMA for sorted (path, conv_id, bytes of each text).

    Finished nodes have no ``node``. A skeleton node gives one row with its partial sums, which leave out
    its skeleton children, and rows with the conversations that end there.
    """
    def close(node: Node) -> Iterator[tuple]:
        parent = stack[-1] if stack else None
        if parent is not None:
            parent.add_members(node.conv_id, node.n_convs)
        for child in node.finished:
            yield (None, *child[:2], node.skeleton, None if node.skeleton is not None else node.conv_id, *child[2:])
        if node.skeleton is not None:
            yield (node.skeleton, node.conv_id, node.depth, None, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.text_bytes, None)
            for at in range(0, len(node.ends), ENDS_PER_ROW):
                part = node.ends[at : at + ENDS_PER_ROW]
                yield (node.skeleton, part[0], *[None] * 8, ",".join(map(str, part)))
            return
        node.saved += (node.n_convs - 1) * node.text_bytes
        node.n_leaves = node.n_leaves or 1
        parent.n_children += 1
        parent.n_leaves += node.n_leaves
        parent.saved += node.saved
        ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        parent.finished.append((node.conv_id, node.depth, node.n_convs, node.n_children, node.n_leaves, node.saved, node.text_bytes, ends))

    stack, before = [Node(0, 0, 0)], b""
    for path, conv_id, sizes in conversations:
        shared = common_turns(before, path)
        while len(stack) > shared + 1:
            yield from close(stack.pop())
        for depth in range(shared, len(path) // DIGEST):
            above = stack[-1].skeleton
            turn = path[depth * DIGEST : (depth + 1) * DIGEST]
            stack.append(Node(depth + 1, int(sizes[depth]), None if above is None else skeleton.get((above, turn))))
        stack[-1].add_members(conv_id, 1)
        stack[-1].ends.append(conv_id)
        before = path
    while stack:
        yield from close(stack.pop())


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """ends_sha256 of each node, from its sorted ``ends``; only one hash is held, however many end there."""
    node, state = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch["node"], batch["ends"]):
            if own != node:
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = own, hashlib.sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if state is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def prefix_tree(conversations: DataFrame, shard_turns: int = 400_000) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id, turns: array of role and text).

    conv_id is the smallest member, that is, conversation that begins so; depth its number of turns (0: the root
    of all); n_convs its members; n_children the beginnings one turn longer; n_leaves those in its subtree that
    nothing continues; saved_tokens the text bytes that its subtree repeats; ends_sha256 the hash of the comma-joined
    ids of the conversations that end there. Null roles and texts are empty ones, null turns none; rows without an id
    are left out; rows that share an id are members of their own. An empty table has no root.
    """
    text = lambda turn, name: F.coalesce(turn[name].cast("string"), F.lit(""))
    turns = F.coalesce(F.col("turns"), F.array().cast(conversations.schema["turns"].dataType))
    digest = lambda turn: F.md5(F.concat_ws(":", F.length(text(turn, "role")), text(turn, "role"), text(turn, "text")))
    paths = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.octet_length(text(turn, "text"))).alias("sizes"))
    paths = materialize(paths, "conversation_paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    # Copies of one conversation are told apart by id, so that they spread over shards too.
    shards = materialize(paths.repartitionByRange(max(1, -(-total // shard_turns)), "path", "conv_id").withColumn(
        "shard", F.spark_partition_id()), "conversation_shards")
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    skeleton = skeleton_of([(bytes(r["first"]), bytes(r["last"])) for r in edges])
    # At most one path per shard.
    shared = conversations.sparkSession.sparkContext.broadcast(skeleton)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ordered = sorted(zip(map(bytes, rows["path"]), rows["conv_id"], rows["sizes"]), key=lambda x: x[:2])
        columns = [part.split()[0] for part in SHARD_SCHEMA.split(", ")]
        return pd.DataFrame(list(shard_nodes(ordered, shared.value)), columns=columns, dtype=object)

    found = materialize(shards.groupBy("shard").applyInPandas(build, SHARD_SCHEMA), "conversation_nodes")
    top = _finish_skeleton(found, skeleton)
    ends = found.where("ends is not null and node is not null").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions(
        "node", "conv_id").mapInPandas(_hash_ends, "node int, ends_sha256 string")
    top_rows = top.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    parents = F.broadcast(top.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("top_conv_id")))
    rest = found.where("node is null").join(parents, "parent_node", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).withColumnRenamed("ends", "ends_sha256")
    return rest.select(*COLUMNS).unionAll(top_rows.select(*COLUMNS))


def _finish_skeleton(found: DataFrame, skeleton: dict[tuple[int, bytes], int]) -> DataFrame:
    """The skeleton's nodes, their shards' partial sums added up and passed from children to parents."""
    sums = found.where("node is not null and n_convs is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("text_bytes").alias("text_bytes"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = {row.node: row.asDict() for row in sums.collect()}
    parent_of = {node: parent for (parent, _), node in skeleton.items()}
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["text_bytes"]
        node["n_leaves"] = node["n_leaves"] or 1
        node["parent_conv_id"] = None
        if number:
            parent = nodes[parent_of[number]]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    names = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.sparkSession.createDataFrame(
        [tuple(node[name] for name in names) for node in nodes.values()], "node int, " + ", ".join(f"{name} long" for name in names[1:]))
