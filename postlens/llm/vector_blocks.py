"""Vectors packed into blocks, and the pairing of query blocks with index blocks.

A search compares a stated set of queries with every stored vector. Both sides
are packed into blocks of bounded size, so one row holds a few thousand vectors,
and a task holds an index block and some of the queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block long, n int, ids binary, vectors binary, floors binary"
QUERIES_BESIDE = 32_768
HIT_SCHEMA = "query_id long, vec_id long, score double"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector has only finite components.

    Null and empty vectors and rows without an id are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
        .where(F.coalesce(finite, F.lit(False)))
    )


def stack(vectors: pd.Series, dim: int) -> np.ndarray:
    """Vectors as a matrix of ``dim`` columns; shorter ones are padded with zeros."""
    out = np.zeros((len(vectors), dim))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def pack(df: DataFrame, dim: int, rows: int) -> DataFrame:
    """One row for up to ``rows`` vectors that follow each other in a partition of ``df``.

    ``df`` has vec_id, vector and floor: the score below which a query needs no hit.
    """
    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                yield pd.DataFrame({
                    "block": [block], "n": [len(part)], "ids": [part["vec_id"].to_numpy("<i8").tobytes()],
                    "vectors": [stack(part["vector"], dim).tobytes()], "floors": [part["floor"].to_numpy("<f8").tobytes()]})
                block += 1

    return df.select("vec_id", "vector", "floor").mapInPandas(pack_partition, BLOCK_SCHEMA)


def unpack(row, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, matrix and floors of a packed block."""
    return (np.frombuffer(row.ids, "<i8"), np.frombuffer(row.vectors).reshape(-1, dim), np.frombuffer(row.floors))


def search_blocks(index: DataFrame, lane: Column, lanes: int, queries: DataFrame, n_queries: int,
                  search: Callable[..., pd.DataFrame]) -> DataFrame:
    """What ``search(block, query_block)`` finds for every row of ``index`` and every query block.

    ``lane`` numbers the index rows, which are dealt to ``lanes`` tasks in turn. An index row moves once for every
    QUERIES_BESIDE queries, and query blocks, which are far smaller, once per lane.
    """
    spans = max(1, -(-n_queries // QUERIES_BESIDE))
    placed = index.withColumn("lane", F.pmod(lane.cast("long"), F.lit(lanes))).withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))))
    copies = queries.withColumn("query_span", F.pmod(F.xxhash64("block"), F.lit(spans)).cast("int")).withColumn(
        "query_lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))

    def meet(blocks: pd.DataFrame, query_blocks: pd.DataFrame) -> pd.DataFrame:
        found = [search(block, query) for block in blocks.itertuples() for query in query_blocks.itertuples()]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return placed.groupBy("lane", "span").cogroup(copies.groupBy("query_lane", "query_span")).applyInPandas(meet, HIT_SCHEMA)


def best_hits(hits: DataFrame, k: int, score: Column | str = "score") -> DataFrame:
    """The ``k`` highest scores per query, ranked from 1, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc(score), F.asc("vec_id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return np.lexsort((ids, -scores))
