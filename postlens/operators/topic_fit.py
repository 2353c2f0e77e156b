"""Latent Dirichlet allocation by variational Bayes, with the documents spread over the tasks.

Every pass reads every document once. Tasks infer the topics of their documents against the current
topics and return, per term, how often each topic used it; Spark adds these up, and the sums make the
next topics. Documents with equally many distinct terms are inferred together as arrays, so a pass costs
microseconds a document. Early topics are rough, so the first passes infer roughly and each later one
twice as closely. The documents are first packed into a few large rows, as reading them one by one would
take most of a pass. Only the terms-by-topics matrix passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir

# A document's topics are found once their weights change by less than this share of the mean weight.
TOLERANCE = 1e-3
# The same while the topics themselves are rough.
ROUGH_TOLERANCE = 0.1
# Terms inferred together: enough to keep array operations busy, few enough for a processor's cache or a task's memory.
_BLOCK_TERMS, _BUFFER_TERMS = 1 << 16, 1 << 20


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the logarithm of the gamma function, for positive numbers."""
    below = sum(1 / (x + i) for i in range(6))
    y = x + 6
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - below


def _shares(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) in single precision, at most 0.02 % off for x of 0.1 or more."""
    y = x + 1.5
    inverse = 1 / y
    return (y + inverse * (1 / 24 - 0.00642 * inverse * inverse)) * np.exp(-(2 * x + 1) / (x * (x + 1)))


def _infer(likely: np.ndarray, counts: np.ndarray, alpha: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights (topics, documents) of documents with equally many terms, and their terms' uses by topic.

    ``likely`` holds how likely each topic makes each term (topics, terms, documents), ``counts`` has (terms, documents).
    """
    k, at = len(likely), np.arange(counts.shape[1])
    now = np.repeat(alpha + counts.sum(axis=0)[None] / k, k, axis=0)
    gamma, some, n = np.empty_like(now), likely, counts
    while len(at):
        shares = _shares(now)
        new = alpha + shares * np.einsum("knd,nd->kd", some, n / np.einsum("knd,kd->nd", some, shares))
        moving = np.abs(new - now).sum(axis=0) > tolerance * new.sum(axis=0)
        now = new
        if 2 * np.count_nonzero(moving) <= len(at):
            # Most have settled: go on with the others alone.
            gamma[:, at] = now
            at, now, some, n = at[moving], now[:, moving], some[:, :, moving], n[:, moving]
    uses = likely * _shares(gamma)[:, None]
    uses *= counts / uses.sum(axis=0)
    return gamma, uses


def _infer_all(sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, likely: np.ndarray, alpha: float,
               tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights (documents, topics), and each term's uses by topic (topics, terms), of documents laid end to end."""
    k, counts, alpha = likely.shape[1], counts.astype(np.float32), np.float32(alpha)
    gamma, uses = np.full((len(sizes), k), float(alpha)), np.empty((k, len(terms)))
    starts = np.cumsum(sizes) - sizes
    by_size = np.argsort(sizes, kind="stable")
    for docs in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        n = int(sizes[docs[0]]) if len(docs) else 0
        step = max(1, _BLOCK_TERMS // max(n, 1))
        for some in (docs[i : i + step] for i in range(0, len(docs) if n else 0, step)):
            at = starts[some] + np.arange(n)[:, None]
            found, used = _infer(np.ascontiguousarray(np.moveaxis(likely[terms[at]], 2, 0)), counts[at], alpha, tolerance)
            gamma[some], uses[:, at] = found.T, used
    return gamma, uses


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, numbers of terms, terms and counts of many documents at a time."""
    def joined(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        vectors = pa.concat_arrays([batch.column("features") for batch in held])
        indices, values = vectors.field("indices"), vectors.field("values")
        return pa.Table.from_batches(held), np.diff(indices.offsets.to_numpy()), indices.flatten().to_numpy(), values.flatten().to_numpy()

    held, terms = [], 0
    for batch in batches:
        held.append(batch)
        terms += len(batch.column("features").field("indices").flatten())
        if terms >= _BUFFER_TERMS:
            yield joined(held)
            held, terms = [], 0
    if held:
        yield joined(held)


def _packed(features: DataFrame) -> DataFrame:
    """Numbers of terms, terms and counts of all documents, many documents a row, kept in the shared folder."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sizes, terms, counts in _documents(batches):
            arrays = sizes.astype(np.int32), terms.astype(np.int32), counts.astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays], ["sizes", "terms", "counts"])

    ensure_checkpoint_dir(features.sparkSession)
    return features.select("features").mapInArrow(pack, "sizes binary, terms binary, counts binary").checkpoint(eager=True)


class TopicModel:
    """Fitted topics: the weight of every vocabulary term in every topic."""

    def __init__(self, spark: SparkSession, matrix: np.ndarray) -> None:
        self.spark, self.matrix = spark, matrix

    def vocabSize(self) -> int:
        return len(self.matrix)

    @property
    def k(self) -> int:
        return self.matrix.shape[1]

    def likely(self) -> np.ndarray:
        """How likely each topic makes each term, as inference weighs it: (terms, topics).

        Each term's values are relative to its highest, which changes no document's topics and keeps rare terms in range.
        """
        logs = digamma(self.matrix) - digamma(self.matrix.sum(axis=0))
        return np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -60)).astype(np.float32)

    def weights(self) -> DataFrame:
        """index and weights of every term, a topic's weights adding up to 1."""
        beta = self.matrix / self.matrix.sum(axis=0)
        return _rows(self.spark, beta)

    def describeTopics(self, maxTermsPerTopic: int = 10) -> DataFrame:
        """topic (from 0), termIndices and termWeights of each topic's strongest terms, strongest first."""
        beta = self.matrix / self.matrix.sum(axis=0)
        tops = [np.argsort(-beta[:, t], kind="stable")[:maxTermsPerTopic] for t in range(self.k)]
        return self.spark.createDataFrame([(t, top.tolist(), beta[top, t].tolist()) for t, top in enumerate(tops)],
                                          "topic int, termIndices array<int>, termWeights array<double>")

    def save(self, path: str) -> None:
        """Store the model, replacing what was there. One file, so that it is there whole or not at all."""
        _rows(self.spark, self.matrix).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """The model that ``save`` stored."""
        stored = spark.read.parquet(path).toArrow().sort_by("index")["weights"].combine_chunks()
        return cls(spark, stored.flatten().to_numpy().reshape(len(stored), -1))

    def mix(self, features: DataFrame) -> DataFrame:
        """id and gamma, the topic proportions of each document."""
        shared, alpha = self.spark.sparkContext.broadcast(self.likely()), 1 / self.k

        def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, *documents in _documents(batches):
                gamma, _ = _infer_all(*documents, shared.value, alpha)
                gamma /= gamma.sum(axis=1, keepdims=True)
                ends = pa.array(np.arange(len(gamma) + 1, dtype=np.int32) * gamma.shape[1])
                ids = rows["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, pa.array(gamma.ravel()))], ["id", "gamma"])

        return features.select("id", "features").mapInArrow(infer, "id string, gamma array<double>")


def _rows(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """index and weights of each row of a matrix."""
    ends = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
    return spark.createDataFrame(pa.table({"index": pa.array(np.arange(len(matrix), dtype=np.int32)),
                                           "weights": pa.ListArray.from_arrays(ends, pa.array(matrix.ravel()))}))


def fit_topics(features: DataFrame, k: int, seed: int, passes: int) -> TopicModel:
    """Fit ``k`` topics to the term counts of all documents, each read once in every pass."""
    spark = features.sparkSession
    size = features.select("features").first()[0].size
    alpha = eta = 1 / k
    model = TopicModel(spark, np.random.default_rng(seed).gamma(100, 1 / 100, (size, k)))
    names, packed = [f"topic_{t}" for t in range(k)], _packed(features)
    for left in reversed(range(passes)):
        shared = spark.sparkContext.broadcast(model.likely())
        tolerance = min(ROUGH_TOLERANCE, TOLERANCE * 2**left)

        def count(batches: Iterator[pa.RecordBatch], shared=shared, tolerance=tolerance) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k, size))
            for row in (row for batch in batches for row in batch.to_pylist()):
                sizes, terms, counts = (np.frombuffer(row[x], t) for x, t in (("sizes", "i4"), ("terms", "i4"), ("counts", "f4")))
                _, uses = _infer_all(sizes, terms, counts, shared.value, alpha, tolerance)
                for t in range(k):
                    total[t] += np.bincount(terms, uses[t], size)
            met = np.flatnonzero(total.any(axis=0)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(x[met]) for x in total)], ["index", *names])

        found = packed.mapInArrow(count, ", ".join(["index int", *(f"{x} double" for x in names)])).groupBy("index").agg(
            *(F.sum(x).alias(x) for x in names)).toArrow()
        matrix = np.full((size, k), eta)
        matrix[found["index"].to_numpy()] += np.column_stack([found[x].to_numpy() for x in names])
        model = TopicModel(spark, matrix)
        shared.destroy()
    return model
