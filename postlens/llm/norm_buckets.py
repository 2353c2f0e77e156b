"""Exact top-k inner products with vectors grouped into buckets of similar length.

A bucket's longest vector bounds every score in it. With the score a query has
already reached, the bound becomes a cosine that a vector of the bucket must
exceed: above 1 the bucket is skipped, near 1 single coordinates rule out most
vectors, and below that only vectors too short for the score are ruled out.
Products of the rest are computed in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import materialize
from postlens.llm.vector_blocks import HIT_SCHEMA, best_hits, pack, search_blocks, top_rows, unpack, usable_vectors

# Cosine from which coordinates prune better than lengths, and how many are tested.
COORDINATE_COSINE = 0.6
COORDINATES = 4
SLACK = 1e-9


def bucket_candidates(query: np.ndarray, floor: float, matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions in a bucket that can reach ``floor``, by length or coordinate pruning."""
    size, longest = float(np.sqrt(query @ query)), float(lengths.max(initial=0.0))
    if not np.isfinite(floor) or floor <= 0 or size == 0 or longest == 0:
        # No positive score to beat: a zero or short vector may still qualify.
        return np.arange(len(lengths)) if floor <= 0 else np.empty(0, int)
    cosine = floor / (size * longest) - SLACK
    if cosine > 1:
        return np.empty(0, int)
    keep = lengths >= floor / size * (1 - SLACK)
    if cosine >= COORDINATE_COSINE:
        unit, rest = query / size, np.sqrt(max(0.0, 1 - cosine * cosine))
        for axis in np.argsort(-np.abs(unit))[:COORDINATES]:
            middle, reach = unit[axis] * cosine, rest * np.sqrt(max(0.0, 1 - unit[axis] ** 2))
            # A unit vector within the cosine cone has this coordinate in [low, high].
            low = -1.0 if -unit[axis] >= cosine else middle - reach
            high = 1.0 if unit[axis] >= cosine else middle + reach
            column = matrix[:, axis]
            keep &= (column >= (low - SLACK) * lengths) & (column <= (high + SLACK) * lengths)
    return np.flatnonzero(keep)


def _search(dim: int, k: int) -> Callable[..., pd.DataFrame]:
    """A function that finds the ``k`` best vectors of a bucket for each query of a block, if they reach its floor."""
    def search(bucket, block) -> pd.DataFrame:
        ids, matrix, _ = unpack(bucket, dim)
        lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_id, query, floor in zip(*unpack(block, dim)):
            at = bucket_candidates(query, floor, matrix, lengths)
            at = at[ids[at] != query_id]
            scores = matrix[at] @ query
            best = top_rows(scores, ids[at], k)
            best = best[scores[best] >= floor]
            found.append((np.full(len(best), query_id), ids[at[best]], scores[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def _search_bucket(beside: DataFrame, dim: int, k: int) -> DataFrame:
    """What ``_search`` finds in rows that hold a bucket and a query block."""
    search = _search(dim, k)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = batch[[f"q_{c}" for c in ("ids", "vectors", "floors")]].rename(columns=lambda c: c[2:])
            yield from map(search, batch.itertuples(), blocks.itertuples())

    return beside.mapInPandas(rows, HIT_SCHEMA)


def beside_bucket(bucket: DataFrame, queries: DataFrame) -> DataFrame:
    """Each query block beside one bucket, which is sent to where the query blocks lie.

    ``queries`` columns get the prefix ``q_``.
    """
    return queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns]).crossJoin(F.broadcast(bucket))


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """Components as floor(scale * x): whole numbers, whose products doubles hold exactly."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, bucket_rows: int = 4096,
                query_rows: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` largest inner products.

    ``vectors`` and ``queries`` have vec_id and vector; a query never meets its own id.
    Fewer than ``k`` candidates give them all; ties go to the smaller vec_id; vectors of
    different sizes count as padded with zeros; empty tables give no rows. The bucket of
    the longest vectors is searched first, and the k-th score found there is the one that
    later buckets have to reach.
    """
    stats = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dim")).first()
    dim, buckets = max(1, stats.dim or 1), max(1, -(-stats.n // bucket_rows))
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    ranged = vectors.withColumn("floor", F.lit(0.0)).withColumn("squared", squared)
    ranged = ranged.repartitionByRange(buckets, F.desc("squared"), F.asc("vec_id"))
    index = materialize(pack(ranged, dim, bucket_rows), "norm_buckets")
    open_queries = queries.withColumn("floor", F.lit(float("-inf")))
    blocks = lambda df: pack(df.repartition(max(1, -(-stats.n // (50 * query_rows))), "vec_id"), dim, query_rows)

    longest = index.where(F.col("block") == F.lit(index.agg(F.min("block")).first()[0]))
    first = best_hits(_search_bucket(beside_bucket(longest, blocks(open_queries)), dim, k), k)
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    informed = queries.join(floors, "vec_id", "left").fillna(float("-inf"), ["floor"])
    # A block's number starts with that of its bucket.
    hits = search_blocks(index, F.shiftright("block", 32), buckets, blocks(informed), queries.count(), _search(dim, k))
    return best_hits(hits, k).select("query_id", "rank", "vec_id", "score")


def quantized_neighbours(df: DataFrame, id_col: str, vector_col: str, query_every: int = 50, k: int = 5,
                         scale: int = 256) -> DataFrame:
    """Exact top ``k`` on quantized vectors, for the rows whose id is divisible by ``query_every``."""
    vectors = quantized(usable_vectors(df, id_col, vector_col), scale)
    hits = exact_top_k(vectors, vectors.where(F.col("vec_id") % query_every == 0), k)
    return hits.withColumn("score", F.col("score").cast("long"))
