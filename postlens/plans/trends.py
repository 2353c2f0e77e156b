"""Trend jobs over the landed feed: parsing, buckets, volume, velocity, spikes, rankings.

Each job takes a SparkSession and the folder holding the raw tables and returns
a lazy DataFrame. Every feed row counts (re-deliveries included) unless a job
says it works per distinct delivery (id, ingested_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import time as tm
from postlens.operators import thresholds
from postlens.operators import trends as tr
from postlens.session import output_dir
from postlens.sources import tables
from postlens.sources.output_sets import OutputSets


def _distinct_deliveries(df: DataFrame, *cols: str) -> DataFrame:
    """One row per (id, ingested_at); rows equal in both are identical copies."""
    return df.select("id", "ingested_at", *cols).distinct()


def parse_created_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw created_at and its parsed UTC time per distinct delivery."""
    feed = _distinct_deliveries(tables.feed_posts(spark, base_dir), "created_at")
    return feed.select("id", "ingested_at", "created_at",
                       tm.parse_created_at("created_at").alias("created_ts"))


def valid_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows (repeats kept) whose created_at parses, with the parsed time."""
    feed = tables.feed_posts(spark, base_dir)
    return (feed.select(*tables.FEED_SCALAR_COLUMNS, tm.parse_created_at("created_at").alias("created_ts"))
            .where(F.col("created_ts").isNotNull()))


def time_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour, day-restarting 5-hour block and Sunday-started week of each parsable delivery."""
    parsed = parse_created_at(spark, base_dir).where(F.col("created_ts").isNotNull())
    return parsed.select(
        "id", "ingested_at", "created_ts",
        tm.time_bucket("created_ts", "1 hour").alias("bucket_1h"),
        tm.time_bucket("created_ts", "5 hours").alias("bucket_5h"),
        tm.time_bucket("created_ts", "week").alias("bucket_week"))


def explode_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hashtag occurrence of every feed row; untagged rows keep one null row."""
    feed = tables.feed_posts(spark, base_dir).select("id", "ingested_at", "text", "created_at")
    return tr.explode_hashtags(feed).select(
        "id", "ingested_at", F.col("pos").cast("int").alias("pos"), "hashtag", "created_at")


def default_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    """explode_hashtags with null or empty hashtags labelled no_hashtag."""
    return explode_hashtags(spark, base_dir).withColumn("hashtag", tr.default_hashtag("hashtag"))


def _tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.tagged_times(tables.feed_posts(spark, base_dir))


def hashtag_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per hashtag and UTC hour."""
    return tr.hashtag_volume(_tagged(spark, base_dir)).select("hashtag", "date", "volume")


def hashtag_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume change from the previous observed hour bucket per hashtag."""
    return tr.hashtag_velocity(tr.hashtag_volume(_tagged(spark, base_dir))).select(
        "hashtag", "date", "volume", "velocity")


def hashtag_spikes(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    """Hot/Normal per bucket against the hashtag's own exact velocity quantile."""
    return tr.trend_metrics_from_tagged(_tagged(spark, base_dir), "1 hour", threshold)


def trend_metrics(spark: SparkSession, base_dir: str, unit: str = "1 hour",
                  threshold: float = 0.95) -> DataFrame:
    """The trend table of the whole feed for a bucket unit and spike quantile."""
    return tr.trend_metrics(tables.feed_posts(spark, base_dir), unit, threshold)


def hashtag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total volume and peak velocity per hashtag."""
    return tr.hashtag_summary(trend_metrics(spark, base_dir))


def top_trending(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n hashtags rising fastest, ranked by peak velocity."""
    return tr.top_trending(hashtag_summary(spark, base_dir), n)


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean bucket volume per hashtag and hour of day."""
    return tr.hourly_activity(trend_metrics(spark, base_dir))


def approx_spike_detection(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    """Spike labels against an approximate (bounded-memory) velocity quantile."""
    return tr.trend_metrics_from_tagged(_tagged(spark, base_dir), "1 hour", threshold, exact=False)


def check_hours(hours: int) -> int:
    """Validate a look-back length (1 to 168 hours) before any data is read."""
    if not 1 <= hours <= 168:
        raise ValueError("hours must be between 1 and 168")
    return hours


def lookback_rows(posts: DataFrame, hours: int = 24, as_of=None) -> DataFrame:
    """Rows created in (as_of - hours, as_of]; as_of defaults to the latest parsed time.

    The default reference time is a scalar subquery: Spark computes the
    maximum in its own job and the filter stays a distributed scan.
    """
    check_hours(hours)
    parsed = posts.withColumn("created_ts", tm.parse_created_at("created_at")).where(
        F.col("created_ts").isNotNull())
    if as_of is None:
        ref = parsed.select(F.max("created_ts")).scalar()
    else:
        ref = F.lit(as_of).cast("timestamp")
    window_start = ref - F.make_interval(hours=F.lit(hours))
    return parsed.where((F.col("created_ts") > window_start) & (F.col("created_ts") <= ref))


def lookback(spark: SparkSession, base_dir: str, hours: int = 24, as_of=None) -> DataFrame:
    """Feed rows created within the last ``hours`` before the reference time."""
    check_hours(hours)
    feed = tables.feed_posts(spark, base_dir).select(*tables.FEED_SCALAR_COLUMNS)
    return lookback_rows(feed, hours, as_of)


def lookback_top_trending(spark: SparkSession, base_dir: str, hours: int = 24, n: int = 10) -> DataFrame:
    """The n fastest-rising hashtags among posts of the look-back window."""
    recent = lookback(spark, base_dir, hours)
    tagged = tr.tagged_times(recent, time_col="created_ts")
    return tr.top_trending(tr.hashtag_summary(tr.trend_metrics_from_tagged(tagged)), n)


def add_spike_days(sets: OutputSets, posts: DataFrame, history: DataFrame) -> DataFrame:
    """Publish spike thresholds for the days of ``posts`` with the ``history`` that later days start from."""
    added, following = thresholds.add_days(tr.hashtag_volume(tr.tagged_times(posts)), history)
    new = sets.start()
    new.write("history", following)
    found = new.write("thresholds", added)
    new.publish()
    return found


def spike_thresholds(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The velocity that counts as hot from each day on, per hashtag, knowing only the days up to it.

    Starts from no history. ``next_spike_thresholds`` then adds new days without reading earlier posts.
    """
    sets = OutputSets(spark, out_dir or output_dir(spark, "spike_thresholds", base_dir))
    return add_spike_days(sets, tables.feed_posts(spark, base_dir).select("text", "created_at"),
                          spark.createDataFrame([], thresholds.HISTORY_SCHEMA))


def next_spike_thresholds(posts: DataFrame, out_dir: str) -> DataFrame:
    """Thresholds for the days of ``posts``, which follow those already published under ``out_dir``."""
    sets = OutputSets(posts.sparkSession, out_dir)
    return add_spike_days(sets, posts, sets.read("history"))
