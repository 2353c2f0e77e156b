"""Estimates in bounded memory: frequent words and distinct counts, from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators.trends import require_columns

DEFAULT_COUNTERS = 10_000
# Registers of a distinct-count sketch, as a power of two: a standard error below one percent.
SKETCH_BITS = 14


def frequent_words(cleaned: DataFrame, n: int = 100, k: int = DEFAULT_COUNTERS) -> DataFrame:
    """Estimated top-n words of cleaned text (word, est_freq), highest first, ties by word.

    At most ``k`` words are tracked at a time, whatever the vocabulary.
    """
    require_columns(cleaned, "cleaned")
    if k < n:
        raise ValueError("k must be at least n")
    words = cleaned.select(F.explode(tx.tokens("cleaned")).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {n}, {k})").alias("top"))
    return top.select(F.inline("top").alias("word", "est_freq")).orderBy(F.desc("est_freq"), "word")


def distinct_estimate(df: DataFrame, key: str, value: str, out: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct ``value`` count per ``key`` from one sketch each; null keys and values are not counted."""
    require_columns(df, key, value)
    pairs = df.select(key, value).where(F.col(value).isNotNull() & F.col(key).isNotNull())
    return pairs.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, bits)).cast("double").alias(out))
