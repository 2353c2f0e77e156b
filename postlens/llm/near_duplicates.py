"""Near duplicates by a similarity join over randomly chosen paths of minwise tokens.

In each of several trees, documents are sent down a path of minwise shingles until
few enough share a node; there all of them are compared by sketch. The pairs found
tie documents into candidate clusters, and within each cluster links are confirmed
on full shingle sets. Equal sets are joined first and travel as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.id_filter import join_listed
from postlens.llm.storage import materialize

STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Shingle length, least similarity in percent, and the effort spent on candidates.

    A pair at the threshold shares a first-level node of one of ``trees`` trees with a
    probability of 1 - 0.2 ** trees. ``sketch_cut`` lies four deviations below the threshold.
    """

    words: int = 4
    percent: int = 80
    trees: int = 10
    depth: int = 3
    sketch: int = 64
    sketch_cut: float = 0.6
    node_rows: int = 2000
    task_shingles: int = 4_000_000


class WordIds(dict):
    """Word to a 64-bit hash, kept per task and emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, words: int, ids: WordIds) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle, an empty one none."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(ids.__getitem__, found), np.uint64, len(found))
    span = min(words, len(found))
    out = np.full(len(found) - span + 1, span, np.uint64)
    for i in range(span):
        out = (out ^ hashed[i : len(hashed) - span + 1 + i]) * STEP
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _signatures(docs: DataFrame, how: Similarity) -> DataFrame:
    """doc_id, n_shingles, a mark of the set, its sketch, and per tree the nodes it visits, root first."""
    rng = np.random.default_rng(17)
    factors = rng.integers(1, 1 << 63, how.sketch, np.uint64) * np.uint64(2) + np.uint64(1)
    picks = np.stack([rng.permutation(how.sketch)[: how.depth] for _ in range(how.trees)])

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, how.words, ids)
                if not len(found):
                    rows.append((0, b"", b"", []))
                    continue
                least = np.full(how.sketch, np.iinfo(np.uint64).max, np.uint64)
                for part in np.array_split(found, -(-len(found) // 2000)):
                    np.minimum(least, (part[:, None] * factors).min(axis=0), out=least)
                nodes, path = [], np.arange(1, how.trees + 1, dtype=np.uint64)
                for level in range(how.depth):
                    path = (path ^ least[picks[:, level]]) * STEP
                    path ^= path >> np.uint64(31)
                    nodes.append(path)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), (least >> np.uint64(20)).astype("u1").tobytes(),
                             np.stack(nodes, axis=1).astype("i8").ravel()))
            out = pd.DataFrame(rows, columns=["n_shingles", "mark", "sketch", "nodes"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null").mapInPandas(
        sign, "doc_id long, n_shingles long, mark binary, sketch binary, nodes array<long>")


def _stars(ids: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id that isn't the least of its label, and that least id."""
    order = np.lexsort((ids, labels))
    first = np.flatnonzero(np.append(True, labels[order][1:] != labels[order][:-1]))
    roots = np.repeat(ids[order][first], np.diff(np.append(first, len(ids))))
    return ids[order][roots != ids[order]], roots[roots != ids[order]]


def _alike(ids: np.ndarray, sketches: np.ndarray, cut: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare all sketches of a node; tie what is alike to its least id."""
    labels = np.arange(len(ids))
    for i in range(len(ids) - 1):
        near = labels[i + 1 :][(sketches[i + 1 :] == sketches[i]).mean(axis=1) >= cut]
        if len(near):
            labels[np.isin(labels, near)] = labels[i]
    return _stars(ids, labels)


def candidate_links(classes: DataFrame, how: Similarity) -> DataFrame:
    """Edges (a, b) that tie together all documents whose sketches are alike in some tree's node."""
    path = F.slice("nodes", F.col("tree") * how.depth + 1, how.depth)
    level = classes.select("doc_id", "sketch", "nodes", F.explode(F.sequence(F.lit(0), F.lit(how.trees - 1))).alias("tree")).select(
        "doc_id", "sketch", path.alias("path"))
    leaves, n = [], classes.count() * how.trees
    for depth in range(how.depth):
        level = level.withColumn("node", F.get("path", F.lit(depth)))
        crowded = materialize(level.groupBy("node").count().where(F.col("count") > how.node_rows).select("node"), "near_nodes")
        if crowded.isEmpty():
            leaves.append(level)
            level = None
            break
        leaves.append(level.join(crowded, "node", "left_anti").select("doc_id", "sketch", "path", "node"))
        level = level.join(crowded, "node", "left_semi").select("doc_id", "sketch", "path", "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", kind="stable")
        ids, nodes = rows["doc_id"].to_numpy(), rows["node"].to_numpy()
        first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        sizes = np.diff(np.append(first, len(nodes)))
        sketches = np.frombuffer(b"".join(rows["sketch"]), "u1").reshape(len(rows), how.sketch)
        twos = first[sizes == 2]
        twos = twos[(sketches[twos] == sketches[twos + 1]).mean(axis=1) >= how.sketch_cut]
        found = [(ids[twos], ids[twos + 1])]
        found += [_alike(ids[at : at + size], sketches[at : at + size], how.sketch_cut) for at, size in zip(first, sizes) if size > 2]
        return pd.DataFrame(dict(zip("ab", map(np.concatenate, zip(*found)))))

    edges = None
    for leaf in leaves:
        tasks = F.pmod(F.xxhash64("node"), F.lit(max(1, n // 50_000)))
        own = leaf.select("doc_id", "sketch", "node").groupBy(tasks.alias("task")).applyInPandas(compare, "a long, b long")
        edges = own if edges is None else edges.unionAll(own)
    if level is not None:
        # Nodes that stay crowded share a whole path: all their documents are candidates of one another.
        least = level.groupBy("node").agg(F.min("doc_id").alias("b"))
        edges = edges.unionAll(level.join(least, "node").select(F.col("doc_id").alias("a"), "b"))
    return edges


def _confirm(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Tie documents whose full sets are similar enough to the least id they reach; connected ones aren't compared again."""
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    labels, marked = np.arange(len(ids)), np.zeros(len(names), bool)
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        others = others[(100 * sizes[others] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[others])]
        if not len(others):
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        ends = np.cumsum(sizes[others])
        places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
        shared = np.add.reduceat(marked[flat[places]].astype("i8"), ends - sizes[others])
        marked[own] = False
        near = labels[others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]]
        if len(near):
            labels[np.isin(labels, near)] = labels[i]
    return _stars(ids, labels)


def confirmed_links(docs: DataFrame, clusters: DataFrame, how: Similarity) -> DataFrame:
    """Edges (a, b) that connect exactly what links on full sets connect within each cluster.

    ``clusters`` has doc_id, cluster and n_shingles. A cluster too large for one task is cut into
    parts, and every pair of parts is compared in a task of its own.
    """
    totals = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    parts = F.ceil(F.col("weight") / how.task_shingles).cast("int")
    all_weight = totals.agg(F.sum("weight")).first()[0] or 0
    shared_tasks = max(1, -(-4 * all_weight // how.task_shingles))
    members = clusters.join(totals.select("cluster", parts.alias("parts")), "cluster").select("doc_id", "cluster", "parts")

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds()
        for batch in batches:
            sets = [shingles(text, how.words, ids).tobytes() for text in batch["text"]]
            yield batch.drop(columns="text").assign(shingles=sets)

    members = materialize(members, "near_members")
    sets = join_listed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), members).select(
        "doc_id", "text", "cluster", "parts").mapInPandas(
        compute, "doc_id long, cluster long, parts int, shingles binary")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = sets.withColumn("part", part).withColumn("other", other).select(
        "doc_id", "cluster", "shingles",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("cluster"), F.lit(shared_tasks))).otherwise(
            F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other"))).alias("task"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64),) * 2]
        for _, own in rows.groupby("cluster"):
            own = own.drop_duplicates("doc_id")
            found.append(_confirm(own["doc_id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in own["shingles"]], how.percent))
        return pd.DataFrame(dict(zip("ab", map(np.concatenate, zip(*found)))))

    return placed.groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles, component_id (least doc_id reachable over links) and kept of every document.

    Null, empty and blank texts have no shingles and link with nothing; texts shorter than a
    shingle count as one. Rows without an id are left out; rows that repeat an id count as one
    document each. An empty table gives no rows.
    """
    signed = materialize(_signatures(docs, how), "near_signatures")
    full = signed.where(F.col("n_shingles") > 0)
    first = materialize(full.groupBy("mark").agg(F.min_by(F.struct("doc_id", "n_shingles", "sketch", "nodes"), "doc_id").alias("x"))
                        .select("mark", "x.*"), "near_classes")
    clusters = connected_components(candidate_links(first, how)).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = materialize(clusters.join(first.select("doc_id", "n_shingles"), "doc_id"), "near_clusters")
    reached = connected_components(confirmed_links(docs, clusters, how))
    named = first.select("mark", F.col("doc_id").alias("node")).join(reached, "node", "left").select(
        "mark", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "mark").join(named, "mark", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
