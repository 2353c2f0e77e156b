"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every coordinate has its own learning rate,
and an L1 penalty leaves only features with steady evidence. The few hundred weights
that remain are sent to all tasks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import materialize

# Odd multipliers that tell word pairs, pairs around one word, and single words apart.
PAIR, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
TABLE_BITS = 20
COUNT_BITS = 25
COUNT_MASK = np.uint64((1 << COUNT_BITS) - 1)
# Inflected and compound words share their first letters.
STEM = 5
WORD = re.compile(r"\w+")


class WordHashes(dict):
    """Word to the 32-bit hashes of the word (low half) and its stem (high half), emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = zlib.crc32(word.encode()) | zlib.crc32(b"stem " + word[:STEM].encode()) << 32
        return value


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's words, their stems, neighbouring pairs and pairs with one word between, repeats included."""
    words = WORD.findall(text.lower())
    both = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    one, stem = both & np.uint64(0xFFFFFFFF), both >> np.uint64(32)
    two, gap = (one[:-1] * PAIR + one[1:]), (one[:-2] * SKIP + one[2:])
    return np.concatenate([one, stem, two >> np.uint64(16), gap >> np.uint64(16)])


@dataclass(frozen=True)
class Rates:
    """FTRL-proximal parameters: learning rate, its smoothing, penalties, passes over the sample."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    passes: int = 4


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, rates: Rates) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes, their non-zero weights, and the intercept."""
    names = np.unique(np.concatenate([np.empty(0, np.uint64), *rows]))
    # Looked up row by row: far less memory at once than an inverse of all rows together.
    rows = [np.searchsorted(names, x).astype(np.int32) for x in rows]
    # The last coordinate is the intercept, which carries no penalty.
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    l1 = np.append(np.full(len(names), rates.l1), 0.0)

    def weights(at) -> np.ndarray:
        rate = (rates.beta + np.sqrt(n[at])) / rates.alpha + rates.l2
        return -np.sign(z[at]) * np.maximum(0.0, np.abs(z[at]) - l1[at]) / rate

    order = np.random.default_rng(3)
    for _ in range(rates.passes):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], len(names))
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / rates.alpha * w
            n[at] += squared
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return names[kept], w[kept], float(w[-1])


def found_often(rows: Iterable[np.ndarray], times: float) -> np.ndarray:
    """Which features are found in more than ``times`` rows (below 255), by the last bits of their hashes.

    Features may share a count, so some may be let through, but none is missed.
    """
    found = np.zeros(1 << COUNT_BITS, np.uint8)
    for row in rows:
        at = row & COUNT_MASK
        found[at] = np.minimum(found[at], 254) + 1
    return found > times


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 12_000,
        rates: Rates = Rates()) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label (null: not used). The sample
    is trained in one task; only the non-zero weights reach the driver. Features found in at most
    l1 / passes documents are left out before: a pass moves a feature by less than one per document,
    so they can never outgrow the penalty, and the others' weights stay the same. Without labelled
    rows every score is one half.
    """
    chosen = labels.select(F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("ftrl_label")).where(
        F.col("doc_id").isNotNull() & F.col("ftrl_label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most ``max_rows`` pairs of numbers: small enough to send everywhere.
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ftrl_label": batch["ftrl_label"], "hashes": [
                np.unique(features(text or "", hashes)).tobytes() for text in batch["text"]]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often = found_often((np.frombuffer(x, np.uint64) for batch in batches for x in batch["hashes"]), rates.l1 / rates.passes)
        yield pd.DataFrame({"often": [np.packbits(often).tobytes()]})

    stored = materialize(sample.mapInPandas(hashed, "doc_id long, ftrl_label int, hashes binary"), "toxicity_sample")
    # The sample is bounded, so one task counts it, as one trains on it; a bitmap of fixed size reaches the driver.
    counted = stored.select("hashes").coalesce(1).mapInPandas(count, "often binary").first()
    is_often = counted.often if counted else b""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        useful = np.unpackbits(np.frombuffer(is_often, np.uint8)).view(bool)
        for batch in batches:
            rows = (np.frombuffer(x, np.uint64) for x in batch["hashes"])
            yield batch.assign(hashes=[x[useful[x & COUNT_MASK]].tobytes() for x in rows])

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "hashes"])
        names, weights, intercept = train_ftrl(
            [np.frombuffer(x, np.uint64) for x in rows["hashes"]], rows["ftrl_label"].to_numpy(float), rates)
        return pd.DataFrame({"names": [names.tobytes()], "weights": [weights.tobytes()], "intercept": [intercept]})

    model = stored.mapInPandas(keep, stored.schema).groupBy().applyInPandas(
        train, "names binary, weights binary, intercept double").first()
    if model is None:
        return np.empty(0, np.uint64), np.empty(0), 0.0
    return np.frombuffer(model.names, np.uint64), np.frombuffer(model.weights), model.intercept


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text; null and empty texts get the base rate."""
    names, weights, intercept = model
    mask = np.uint64((1 << TABLE_BITS) - 1)

    def toxicity(texts: pd.Series) -> pd.Series:
        hashes, maybe = WordHashes(), np.zeros(1 << TABLE_BITS, bool)
        maybe[names & mask] = True
        out = np.full(len(texts), intercept)
        for i, text in enumerate(texts):
            found = features(text or "", hashes)
            found = np.unique(found[maybe[found & mask]])
            out[i] += weights[np.isin(names, found, assume_unique=True)].sum()
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return docs.withColumn(column, F.pandas_udf(toxicity, "double")(F.col("text").cast("string")))


def fold(buckets: int = 4) -> Column:
    """A document's fold, from the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, held_out_fold: int = 2) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; the held-out fold's labels are never read."""
    model = fit(docs, labels.where(fold() != held_out_fold))
    return score(docs.select("doc_id", "text"), model).select(
        F.col("doc_id").cast("long"), F.coalesce(fold() == held_out_fold, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
