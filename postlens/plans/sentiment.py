"""Sentiment jobs: per-post scores by method, labels, distributions and the post report.

Scoring is narrow (see ``postlens.operators.sentiment``), so these jobs scan
the feed once and shuffle only where a job groups, deduplicates or sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions import time as tm
from postlens.operators import sentiment as st
from postlens.operators import tokens as tk
from postlens.sources import tables


def _cleaned_deliveries(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    feed = tables.feed_posts(spark, base_dir).select("id", "ingested_at", "text", *extra)
    delivered = feed.distinct()
    return tk.clean_posts(delivered, tables.emoji_names(spark, base_dir))


def score_deliveries(spark: SparkSession, base_dir: str, method: str = st.DEFAULT_METHOD) -> DataFrame:
    """id, ingested_at, sentiment_score per distinct delivery."""
    st.check_method(method)
    scored = st.add_score_auto(_cleaned_deliveries(spark, base_dir), tables.sentiment_words(spark, base_dir),
                               tables.valence_shifters(spark, base_dir), method)
    return scored.select("id", "ingested_at", "sentiment_score")


def lexicon_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token (stop words kept) with its opinion-word polarity or null."""
    tokens = tk.tokenize(_cleaned_deliveries(spark, base_dir), ["id", "ingested_at"])
    return st.lexicon_join(tokens, tables.sentiment_words(spark, base_dir))


def sentiment_valence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valence score per distinct delivery."""
    return score_deliveries(spark, base_dir, "valence")


def sentiment_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarity score per distinct delivery."""
    return score_deliveries(spark, base_dir, "polarity")


def sentiment_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score per distinct delivery."""
    return score_deliveries(spark, base_dir, "lexicon")


def sentiment_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valence score and its label per distinct delivery."""
    return sentiment_valence(spark, base_dir).withColumn("sentiment_label", st.sentiment_label("sentiment_score"))


def scored_feed(spark: SparkSession, base_dir: str, method: str = st.DEFAULT_METHOD) -> DataFrame:
    """Every feed row (repeats included), cleaned, scored and labelled."""
    st.check_method(method)
    feed = tables.feed_posts(spark, base_dir)
    return st.score_posts(feed, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                          tables.valence_shifters(spark, base_dir), method)


def score_sentiment(spark: SparkSession, base_dir: str, method: str = st.DEFAULT_METHOD) -> DataFrame:
    """id, ingested_at, text, cleaned, score and label for every feed row."""
    return scored_feed(spark, base_dir, method).select(
        "id", "ingested_at", "text", "cleaned", "sentiment_score", "sentiment_label")


def sentiment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per sentiment label over every feed row."""
    return st.label_distribution(scored_feed(spark, base_dir))


def round_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valence score and its display rounding to three places."""
    return sentiment_valence(spark, base_dir).withColumn("rounded", st.round_score("sentiment_score"))


def truncate_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display text shortened to 70 code points per distinct delivery."""
    feed = tables.feed_posts(spark, base_dir).select("id", "ingested_at", "text")
    return feed.distinct().select(
        "id", "ingested_at", tx.truncate_text("text").alias("short_text"))


def report_rows(scored: DataFrame, keys: tuple[str, ...] = ("id", "ingested_at")) -> DataFrame:
    """The five-column post report over scored rows, after the given key columns."""
    return scored.select(
        *keys, tx.truncate_text("text").alias("text"), "cleaned",
        st.round_score("sentiment_score").alias("sentiment_score"), "sentiment_label", "created_at")


def post_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post report per distinct delivery: short text, cleaned, rounded score, label, raw time."""
    feed = tables.feed_posts(spark, base_dir).select("id", "ingested_at", "text", "created_at")
    delivered = feed.distinct()
    scored = st.score_posts(delivered, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                            tables.valence_shifters(spark, base_dir))
    return report_rows(scored)


def filter_report(report: DataFrame, search: str | None = None, labels: list[str] | None = None,
                  score_range: tuple[float, float] | None = None, text: str | None = None, cleaned: str | None = None,
                  created: tuple[str, str] | None = None) -> DataFrame:
    """Report rows that meet every condition given.

    ``search`` looks in all columns, ``text`` and ``cleaned`` in theirs; all ignore case. ``created``
    is a range of UTC times. Ranges include both ends; a null fails its column's condition.
    """
    cond = F.lit(True)
    for column, part in (("text", text), ("cleaned", cleaned)):
        if part is not None:
            cond = cond & F.coalesce(F.lower(column).contains(F.lower(F.lit(part))), F.lit(False))
    if created is not None:
        first, last = (F.lit(f"{x}Z").cast("timestamp") for x in created)
        cond = cond & F.coalesce(tm.parse_created_at("created_at").between(first, last), F.lit(False))
    if search:
        needle = F.lower(F.lit(search))
        fields = [F.col("id"), F.col("text"), F.col("cleaned"), F.col("sentiment_score").cast("string"),
                  F.col("sentiment_label"), F.col("created_at")]
        hit = F.lit(False)
        for f in fields:
            hit = hit | F.coalesce(F.lower(f).contains(needle), F.lit(False))
        cond = cond & hit
    if labels is not None:
        cond = cond & F.coalesce(F.col("sentiment_label").isin(list(labels)), F.lit(False))
    if score_range is not None:
        lo, hi = score_range
        cond = cond & F.coalesce(F.col("sentiment_score").between(lo, hi), F.lit(False))
    # The partition id is nondeterministic, so Catalyst keeps the filter above
    # the projection that scores each row instead of copying the scoring
    # expression into the filter once per reference.
    fenced = report.withColumn("_partition", F.spark_partition_id())
    return fenced.where(cond & (F.col("_partition") >= 0)).drop("_partition")


def table_filter(spark: SparkSession, base_dir: str, search: str = "Train",
                 labels: tuple[str, ...] = ("Negative", "Neutral"),
                 score_range: tuple[float, float] = (-1.0, 0.5)) -> DataFrame:
    """Post report rows passing the search, label and score filters."""
    return filter_report(post_table(spark, base_dir), search, list(labels), score_range)


def report_column_filters(spark: SparkSession, base_dir: str, text: str | None = "@", cleaned: str | None = "TRAIN",
                          score_range: tuple[float, float] | None = None, labels: list[str] | None = None,
                          created: tuple[str, str] | None = ("2024-03-08 00:00:00", "2024-03-22 00:00:00")) -> DataFrame:
    """Post report rows that meet a condition on each column, as the boxes above the report table set them."""
    return filter_report(post_table(spark, base_dir), None, labels, score_range, text, cleaned, created)


def page_report(report: DataFrame, sort_col: str = "sentiment_score", descending: bool = True,
                page: int = 3, page_size: int = 10) -> DataFrame:
    """One page of the report sorted by a column (nulls last), ties by id then ingested_at.

    Planned as a top-k of (page + 1) * page_size rows, so no full sort of the
    report is needed for early pages.
    """
    key = F.col(sort_col).desc_nulls_last() if descending else F.col(sort_col).asc_nulls_last()
    order = [key, F.col("id").asc(), F.col("ingested_at").asc()]
    upto = (page + 1) * page_size
    head = report.orderBy(*order).limit(upto)
    numbered = head.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("row_no") > page * page_size).select("row_no", *report.columns)


def table_page(spark: SparkSession, base_dir: str, sort_col: str = "sentiment_score",
               descending: bool = True, page: int = 3, page_size: int = 10) -> DataFrame:
    """Rows 31 to 40 of the post report sorted by score (defaults)."""
    return page_report(post_table(spark, base_dir), sort_col, descending, page, page_size)


def sampled_sentiment_distribution(spark: SparkSession, base_dir: str, fraction: float = 0.05,
                                   seed: int = 1234) -> DataFrame:
    """Label shares estimated from a seeded Bernoulli sample of feed rows.

    Only sampled rows are cleaned and scored. The sample size comes from the
    same sampled rows, so shares sum to 1.
    """
    feed = tables.feed_posts(spark, base_dir).select("text")
    sample = feed.sample(withReplacement=False, fraction=fraction, seed=seed)
    scored = st.score_posts(sample, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                            tables.valence_shifters(spark, base_dir))
    counts = scored.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("sentiment_label", total.cast("long").alias("sample_rows"),
                         (F.col("n") / total).alias("est_share"))
