"""Text jobs: the cleaning steps, cleaned posts, tokens, stop words and word counts.

Cleaning is one chain of native string expressions applied where the rows
already are: no shuffle, no Python. Jobs defined per distinct delivery
(id, ingested_at) drop exact re-deliveries first; the others keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators import approx
from postlens.operators import tokens as tk
from postlens.sources import tables

# Output column of each cleaning step, as its job names it.
STEP_COLUMNS = {
    "repair_text": "repaired",
    "emoji_to_words": "with_names",
    "lowercase": "lowered",
    "strip_urls": "no_urls",
    "strip_mentions": "no_mentions",
    "unwrap_hashtags": "unwrapped",
    "strip_punctuation": "alnum_only",
    "squish_whitespace": "squished",
}


def _deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = tables.feed_posts(spark, base_dir)
    return feed.select("id", "ingested_at", "text").distinct()


def cleaning_step(spark: SparkSession, base_dir: str, step: str) -> DataFrame:
    """One cleaning step's output per distinct delivery, after all earlier steps."""
    if step not in STEP_COLUMNS:
        raise ValueError(f"unknown cleaning step: {step!r}")
    replacements = tx.emoji_replacements(tables.emoji_names(spark, base_dir)) if step != "repair_text" else []
    chain = dict(tx.cleaning_chain("text", replacements))
    return _deliveries(spark, base_dir).select("id", "ingested_at", chain[step].alias(STEP_COLUMNS[step]))


def repair_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null text becomes ''; invalid UTF-8 becomes U+FFFD."""
    return cleaning_step(spark, base_dir, "repair_text")


def emoji_to_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed emoji replaced by their space-padded names."""
    return cleaning_step(spark, base_dir, "emoji_to_words")


def lowercase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased text with emoji names in place."""
    return cleaning_step(spark, base_dir, "lowercase")


def strip_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web addresses blanked."""
    return cleaning_step(spark, base_dir, "strip_urls")


def strip_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """@mentions blanked."""
    return cleaning_step(spark, base_dir, "strip_mentions")


def unwrap_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags without their '#'."""
    return cleaning_step(spark, base_dir, "unwrap_hashtags")


def strip_punctuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything but letters, digits and white space blanked."""
    return cleaning_step(spark, base_dir, "strip_punctuation")


def squish_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """White-space runs collapsed and both ends trimmed: the cleaned text."""
    return cleaning_step(spark, base_dir, "squish_whitespace")


def cleaned_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row (repeats included) with its cleaned text."""
    feed = tables.feed_posts(spark, base_dir)
    return tk.clean_posts(feed, tables.emoji_names(spark, base_dir))


def clean_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """id, ingested_at, text and cleaned for every feed row."""
    return cleaned_feed(spark, base_dir).select("id", "ingested_at", "text", "cleaned")


def nonempty_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows whose text is neither null nor empty (white space is kept)."""
    feed = tables.feed_posts(spark, base_dir)
    return feed.select(*tables.FEED_SCALAR_COLUMNS).where(F.col("text") != "")


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word of each distinct delivery's cleaned text."""
    delivered = _deliveries(spark, base_dir)
    cleaned = tk.clean_posts(delivered, tables.emoji_names(spark, base_dir))
    return tk.tokenize(cleaned, ["id", "ingested_at"])


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens that are in no stop-word list."""
    return tk.remove_stopwords(tokenize(spark, base_dir), tables.stopword_lists(spark, base_dir))


def all_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every feed row, repeats included (id, ingested_at, pos, word)."""
    return tk.tokenize(cleaned_feed(spark, base_dir), ["id", "ingested_at"])


def word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus word counts over every feed row, stop words kept."""
    return tk.word_frequency(all_tokens(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str, n: int = 100, min_freq: int = 3) -> DataFrame:
    """The word-cloud list: at most n words, most frequent first, each seen min_freq times."""
    return tk.top_words(word_frequency(spark, base_dir), n, min_freq)


def doc_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts per post id after stop-word removal, over every feed row.

    Posts are brought together by id before they are split into words, so that words need no exchange.
    """
    cleaned = tk.clean_posts(tables.feed_posts_by_id(spark, base_dir), tables.emoji_names(spark, base_dir))
    return tk.doc_term_counts(tk.tokenize(cleaned, ["id"]), tables.stopword_lists(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Estimated 100 most frequent words (stop words kept) from bounded per-task summaries."""
    return approx.frequent_words(cleaned_feed(spark, base_dir).select("cleaned"), n)
