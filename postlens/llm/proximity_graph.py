"""Approximate nearest neighbours by inner product on robustly pruned directed graphs.

Distinct vectors are spread over shards by hash. Each shard's graph starts random;
greedy searches then propose neighbours for every node, and pruning with a relaxed
distance keeps edges that point in different directions. A query runs a beam search
in each shard. Inner product is turned into distance by one added coordinate that
brings every stored vector to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import materialize
from postlens.llm.vector_blocks import best_hits, pack, search_blocks, stack, top_rows, unpack, usable_vectors

EXPAND = 4


def beam_search(points: np.ndarray, edges: np.ndarray, start: np.ndarray, queries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes met for each query, nearest first, and their squared distances.

    All queries advance together: each step opens the nearest unopened nodes of every beam.
    Places that stay free hold -1 and an infinite distance.
    """
    rows, n = np.arange(len(queries))[:, None], len(points)
    squares = np.einsum("ij,ij->i", points, points)
    beam = np.full((len(queries), width), -1)
    far = np.full((len(queries), width), np.inf, np.float32)
    opened = np.ones((len(queries), width), bool)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    fresh = np.broadcast_to(start, (len(queries), len(start)))
    active = rows[:, 0]
    closed = np.vstack([edges, np.full((1, edges.shape[1]), -1)])
    while len(active):
        flat = np.sort(np.where(fresh < 0, n, fresh), axis=1)
        new = ~seen[active[:, None], flat]
        new[:, 1:] &= flat[:, 1:] != flat[:, :-1]
        seen[active[:, None], flat] = True
        ids = np.where(new, flat, 0)
        gap = squares[ids] - 2 * np.matmul(points[ids], queries[active][:, :, None])[:, :, 0]
        all_far = np.concatenate([far[active], np.where(new, gap, np.inf)], axis=1)
        order = np.argpartition(all_far, width - 1, axis=1)[:, :width]
        take = lambda a, b: np.take_along_axis(np.concatenate([a, b], axis=1), order, axis=1)
        beam[active] = take(beam[active], np.where(new, ids, -1))
        opened[active] = take(opened[active], ~new)
        far[active] = np.take_along_axis(all_far, order, axis=1)
        waiting = np.where(opened[active], np.inf, far[active])
        nearest = np.argpartition(waiting, min(EXPAND, width) - 1, axis=1)[:, :EXPAND]
        more = np.isfinite(np.take_along_axis(waiting, nearest, axis=1))
        going = more.any(axis=1)
        active, nearest, more = active[going], nearest[going], more[going]
        opened[active[:, None], nearest] |= more
        heads = np.where(more, beam[active[:, None], nearest], n)
        fresh = closed[heads].reshape(len(active), nearest.shape[1] * edges.shape[1])
    order = np.argsort(far, axis=1)
    return np.take_along_axis(beam, order, axis=1), np.take_along_axis(far, order, axis=1)


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int,
                 alpha: float) -> np.ndarray:
    """Up to ``degree`` candidates per node such that none is much nearer to a kept one than to the node."""
    at = points[candidates]
    gap = ((at - points[nodes][:, None]) ** 2).sum(axis=2)
    again = np.sort(candidates, axis=1)
    repeated = np.zeros_like(candidates, bool)
    if (again[:, 1:] == again[:, :-1]).any():
        order = np.argsort(candidates, axis=1, kind="stable")
        flags = np.concatenate([np.zeros((len(nodes), 1), bool), again[:, 1:] == again[:, :-1]], axis=1)
        np.put_along_axis(repeated, order, flags, axis=1)
    gap[(candidates < 0) | (candidates == nodes[:, None]) | repeated] = np.inf
    kept, rows = np.full((len(nodes), degree), -1), np.arange(len(nodes))
    for place in range(degree):
        best = gap.argmin(axis=1)
        open_rows = np.isfinite(gap[rows, best])
        if not open_rows.any():
            break
        kept[open_rows, place] = candidates[rows, best][open_rows]
        between = ((at - at[rows, best][:, None]) ** 2).sum(axis=2)
        gap[alpha * alpha * between <= gap] = np.inf
        gap[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = 32, width: int = 64, alpha: float = 1.2,
                batch: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Edges (-1: none) of a searchable graph over ``points``, and the nodes where searches start."""
    n, rng = len(points), np.random.default_rng(7)
    edges = rng.integers(0, n, (n, degree)) if n > 1 else np.full((n, degree), -1)
    start = np.unique(np.append(rng.integers(0, n, 8), ((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin()))
    for nodes in np.array_split(rng.permutation(n), -(-n // batch)):
        found, _ = beam_search(points, edges, start, points[nodes], width)
        edges[nodes] = robust_prune(points, nodes, np.concatenate([found, edges[nodes]], axis=1), degree, alpha)
        heads, tails = edges[nodes].ravel(), np.repeat(nodes, degree)
        heads, tails = heads[heads >= 0], tails[heads >= 0]
        order = np.argsort(heads, kind="stable")
        targets, first, counts = np.unique(heads[order], return_index=True, return_counts=True)
        place = np.arange(len(heads)) - np.repeat(first, counts)
        # Backward edges beyond one batch's room stay reachable by their forward twin.
        back = np.full((len(targets), degree), -1)
        fits = place < degree
        back[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = tails[order][fits]
        edges[targets] = robust_prune(points, targets, np.concatenate([edges[targets], back], axis=1), degree, alpha)
    return edges, start


def _distinct(vectors: DataFrame, copies: int) -> DataFrame:
    """Each distinct vector with its ``copies`` smallest ids; ties mean larger ids can never be returned."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    first = vectors.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= copies)
    return first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def approximate_neighbours(vectors: DataFrame, queries: DataFrame, k: int, width: int = 128,
                           shard_rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products found for each query.

    ``vectors`` and ``queries`` have vec_id and vector. Scores are exact, in double precision;
    ties go to the smaller vec_id; a query never meets its own id. Equal vectors share one node,
    which keeps the k + 1 smallest ids: no other copy can rank among the first k. Zero vectors
    take no part; vectors of different sizes count as padded with zeros; empty tables give no rows.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    vectors, queries = vectors.where(squared > 0), queries.where(squared > 0)
    stats = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dim"), F.max(squared).alias("top")).first()
    dim, top = max(1, stats.dim or 1), stats.top or 0.0
    shards = max(1, -(-stats.n // shard_rows))

    def index_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A partition holds one shard, which is bounded.
        for shard, rows in pd.concat([pd.DataFrame({"shard": []}), *batches]).groupby("shard"):
            exact = stack(rows["vector"], dim)
            lift = np.sqrt(np.maximum(0.0, top - np.einsum("ij,ij->i", exact, exact)))
            edges, start = build_graph(np.column_stack([exact, lift]).astype("f4"))
            owners = np.repeat(np.arange(len(rows)), rows["ids"].map(len))
            yield pd.DataFrame({
                "block": [int(shard)], "vectors": [exact.tobytes()], "lifts": [lift.tobytes()], "edges": [edges.astype("<i4").tobytes()],
                "start": [start.astype("<i4").tobytes()], "owners": [owners.astype("<i4").tobytes()],
                "ids": [np.concatenate(rows["ids"].to_numpy()).astype("<i8").tobytes()]})

    def search(shard, block) -> pd.DataFrame:
        exact = np.frombuffer(shard.vectors).reshape(-1, dim)
        points = np.column_stack([exact, np.frombuffer(shard.lifts)]).astype("f4")
        edges = np.frombuffer(shard.edges, "<i4").reshape(len(points), -1)
        owners, ids = np.frombuffer(shard.owners, "<i4"), np.frombuffer(shard.ids, "<i8")
        first = np.searchsorted(owners, np.arange(len(points) + 1))
        query_ids, queries, _ = unpack(block, dim)
        lifted = np.column_stack([queries, np.zeros(len(queries))]).astype("f4")
        beams, _ = beam_search(points, edges, np.frombuffer(shard.start, "<i4"), lifted, max(width, k + 1))
        found = []
        for query_id, query, beam in zip(query_ids, queries, beams):
            nodes = beam[beam >= 0]
            scores = exact[nodes] @ query
            copies = first[nodes + 1] - first[nodes]
            places = np.concatenate([np.arange(first[x], first[x + 1]) for x in nodes])
            hit_ids, hit_scores = ids[places], np.repeat(scores, copies)
            other = hit_ids != query_id
            hit_ids, hit_scores = hit_ids[other], hit_scores[other]
            best = top_rows(hit_scores, hit_ids, k)
            found.append((np.full(len(best), query_id), hit_ids[best], hit_scores[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    index = materialize(
        _distinct(vectors, k + 1).withColumn("shard", shard).repartitionByRange(shards, "shard").mapInPandas(
            index_shards, "block long, vectors binary, lifts binary, edges binary, start binary, owners binary, ids binary"),
        "proximity_graph")
    blocks = pack(queries.withColumn("floor", F.lit(0.0)).repartition(max(1, -(-stats.n // (20 * query_rows))), "vec_id"),
                  dim, query_rows)
    hits = search_blocks(index, F.col("block"), shards, blocks, queries.count(), search)
    return best_hits(hits, k).select("query_id", "rank", "vec_id", "score")


def nearest_rows(df: DataFrame, id_col: str, vector_col: str, query_every: int = 20, k: int = 20) -> DataFrame:
    """Approximate top ``k`` for the rows whose id is divisible by ``query_every``, against all rows."""
    vectors = usable_vectors(df, id_col, vector_col)
    return approximate_neighbours(vectors, vectors.where(F.col("vec_id") % query_every == 0), k)
