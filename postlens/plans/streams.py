"""Streaming jobs over the landed feed, run to the end of the available data.

Each job reads ``feed_posts`` as a stream (available-now trigger), keeps its
progress in a checkpoint folder and writes its table under a fresh run folder
of the shared work folder, then returns the table as it stands after the
whole feed has been read. Passing the same ``run_dir`` again resumes from
the recorded progress instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.session import new_run_dir
from postlens.sources import tables
from postlens.streaming import feed_stream as fs


def feed_glob(base_dir: str) -> str:
    """A path pattern selecting the feed table's files for the file stream source."""
    return f"{base_dir.rstrip('/')}/feed_posts.parque[t]"


def _dirs(spark: SparkSession, job: str, run_dir: str | None) -> tuple[str, str]:
    root = run_dir or new_run_dir(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def stream_post_upsert(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Current post versions kept up to date from the feed stream."""
    table, ck = _dirs(spark, "stream_post_upsert", run_dir)
    fs.run_to_end(fs.start_post_upsert(fs.feed_stream(spark, feed_glob(base_dir), max_files_per_trigger), table, ck))
    return fs.current_versions(spark, table)


def stream_clean_posts(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned rows appended exactly once as they land."""
    table, ck = _dirs(spark, "stream_clean_posts", run_dir)
    stream = fs.feed_stream(spark, feed_glob(base_dir), max_files_per_trigger)
    fs.run_to_end(fs.start_clean_posts(stream, tables.emoji_names(spark, base_dir), table, ck))
    return spark.read.parquet(table)


def stream_mention_edges(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Mention edges appended exactly once as posts land."""
    table, ck = _dirs(spark, "stream_mention_edges", run_dir)
    stream = fs.feed_stream(spark, feed_glob(base_dir), max_files_per_trigger)
    fs.run_to_end(fs.start_mention_edges(stream, table, ck))
    return spark.read.parquet(table)


def stream_hashtag_volume(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """On-time hashtag occurrences per hour (late rows go to a side table)."""
    table, ck = _dirs(spark, "stream_hashtag_volume", run_dir)
    stream = fs.feed_stream(spark, feed_glob(base_dir), max_files_per_trigger)
    fs.run_to_end(fs.start_hashtag_volume(stream, table, ck))
    return fs.hourly_volume(spark, table)


def stream_trend_metrics(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The trend table of on-time rows, kept up to date per batch."""
    table, ck = _dirs(spark, "stream_trend_metrics", run_dir)
    stream = fs.feed_stream(spark, feed_glob(base_dir), max_files_per_trigger)
    fs.run_to_end(fs.start_trend_metrics(stream, table, ck))
    return fs.current_trend(spark, table)


def stream_sentiment_by_hour(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count and mean valence score per creation hour and label."""
    table, ck = _dirs(spark, "stream_sentiment_by_hour", run_dir)
    stream = fs.feed_stream(spark, feed_glob(base_dir), max_files_per_trigger)
    fs.run_to_end(fs.start_sentiment_by_hour(stream, tables.emoji_names(spark, base_dir),
                                             tables.sentiment_words(spark, base_dir),
                                             tables.valence_shifters(spark, base_dir), table, ck))
    return fs.sentiment_by_hour(spark, table)


def stream_daily_trending_snapshots(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The ten hashtags rising fastest at the end of each day, emitted once rows land after it."""
    table, ck = _dirs(spark, "stream_daily_trending_snapshots", run_dir)
    fs.run_to_end(fs.start_daily_snapshots(fs.feed_stream(spark, feed_glob(base_dir), max_files_per_trigger), table, ck))
    return fs.daily_snapshots(spark, table)
