"""Readers for the raw Parquet tables of the post workload.

Each reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postlens.session import table_path

METRIC_FIELDS = ("retweet_count", "reply_count", "like_count", "quote_count")

PUBLIC_METRICS_TYPE = T.StructType([T.StructField(f, T.LongType()) for f in METRIC_FIELDS])

FEED_POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("public_metrics", PUBLIC_METRICS_TYPE),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FEED_SCALAR_COLUMNS = ("id", "author_id", "text", "created_at", "lang", "source", "ingested_at")

# A split of a scan becomes so many parts where each of its rows makes many others.
PARTS_PER_SPLIT = 8


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition a scan that yields fewer splits than the cluster runs tasks at once.

    A table stored as one file with one row group is read by a single task,
    which would then clean and score every row alone. Large inputs already
    have many splits and are returned unchanged, so they pay no shuffle.
    Column pruning and filters still reach the scan below the repartition.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without RDD access (remote clients) keep the scan as it is.
        return df
    return df.repartition(target) if splits < target else df


def feed_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed posts, one row per delivery (re-deliveries and later versions included)."""
    return spread(spark.read.schema(FEED_POSTS_SCHEMA).parquet(table_path(base_dir, "feed_posts")))


def by_id(posts: DataFrame) -> DataFrame:
    """Posts with all rows of an id together, in small parts.

    For work that makes many rows of each post and then groups them by id: it needs no further
    exchange, and a part's groups fit into a task's memory.
    """
    try:
        splits = max(posts.rdd.getNumPartitions(), posts.sparkSession.sparkContext.defaultParallelism)
    except (PySparkAttributeError, PySparkNotImplementedError):
        return posts.repartition("id")
    return posts.repartition(PARTS_PER_SPLIT * splits, "id")


def feed_posts_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed posts with all rows of an id together, in small parts."""
    return by_id(spark.read.schema(FEED_POSTS_SCHEMA).parquet(table_path(base_dir, "feed_posts")))


def search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored responses of the recent-post search, one row per stored page."""
    return spread(read_table(spark, base_dir, "search_pages"))


def csv_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-uploaded CSV files, one row per file with its whole content."""
    return spread(read_table(spark, base_dir, "csv_uploads"))


def sentiment_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opinion-word lexicon: word, polarity in -1..1."""
    return read_table(spark, base_dir, "sentiment_words")


def valence_shifters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negators, amplifiers, de-amplifiers and adversatives, with intensities."""
    return read_table(spark, base_dir, "valence_shifters")


def stopword_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop words, possibly from several named lists."""
    return read_table(spark, base_dir, "stopword_lists")


def emoji_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emoji and the words they are replaced by during cleaning."""
    return read_table(spark, base_dir, "emoji_names")
