"""Hashtag trend operators: occurrences, volume, velocity, spikes and rankings.

The plan for the trend table has two exchanges: a partial-then-final
aggregation on (hashtag, bucket) and one hash partitioning on hashtag shared by
the velocity window, the spike quantile window and the per-hashtag summary.
Partial aggregation absorbs hot keys (the untagged label collects a large share
of all rows) before the first exchange, and after it each hashtag holds at most
one row per bucket, so no window partition grows with the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions import time as tm

NO_HASHTAG = "no_hashtag"


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ValueError naming the missing columns (starts no Spark job)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def explode_hashtags(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per hashtag occurrence (lower-cased, no '#'), with its 0-based ``pos``.

    Posts whose text is null, empty or has no hashtag keep one row with null
    ``pos`` and ``hashtag``. Other columns pass through.
    """
    require_columns(posts, text_col)
    others = [c for c in posts.columns if c not in ("pos", "hashtag")]
    return posts.select(*others, F.posexplode_outer(tx.hashtags(text_col)).alias("pos", "hashtag"))


def default_hashtag(c: Column | str = "hashtag") -> Column:
    """A null or empty hashtag becomes the label ``no_hashtag``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(NO_HASHTAG))


def tagged_times(posts: DataFrame, text_col: str = "text", time_col: str = "created_at") -> DataFrame:
    """(hashtag, created_ts) per hashtag occurrence of posts with a parsable time.

    The time filter runs before the explode, so unparsable rows never expand.
    """
    require_columns(posts, text_col, time_col)
    ts = F.col(time_col) if dict(posts.dtypes)[time_col].startswith("timestamp") \
        else tm.parse_created_at(time_col)
    timed = posts.select(F.col(text_col).alias("_text"), ts.alias("created_ts")).where(F.col("created_ts").isNotNull())
    return timed.select(
        F.explode_outer(tx.hashtags("_text")).alias("hashtag"), "created_ts"
    ).select(default_hashtag("hashtag").alias("hashtag"), "created_ts")


def hashtag_volume(tagged: DataFrame, unit: str = "1 hour") -> DataFrame:
    """Occurrences per (hashtag, date) bucket; empty buckets have no row."""
    require_columns(tagged, "hashtag", "created_ts")
    return (tagged.groupBy("hashtag", tm.time_bucket("created_ts", unit).alias("date"))
            .agg(F.count(F.lit(1)).alias("volume")))


def _by_hashtag() -> Window:
    return Window.partitionBy("hashtag")


def hashtag_velocity(volume: DataFrame) -> DataFrame:
    """Volume minus that of the previous observed bucket; 0 for the first bucket."""
    require_columns(volume, "hashtag", "date", "volume")
    w = _by_hashtag().orderBy("date")
    return volume.withColumn(
        "velocity", F.col("volume") - F.coalesce(F.lag("volume").over(w), F.col("volume")))


def hashtag_spikes(velocity: DataFrame, threshold: float = 0.95, exact: bool = True,
                   accuracy: int = 10_000) -> DataFrame:
    """'Hot' when velocity is strictly above the hashtag's own velocity quantile.

    The quantile covers the hashtag's whole history and interpolates linearly
    between order statistics. With ``exact=False`` an approximate quantile with
    rank error 1/accuracy is used instead, for very long histories.
    """
    require_columns(velocity, "hashtag", "date", "volume", "velocity")
    if exact:
        q = F.percentile("velocity", F.lit(threshold)).over(_by_hashtag())
    else:
        q = F.percentile_approx("velocity", F.lit(threshold), F.lit(accuracy)).over(_by_hashtag())
    return velocity.withColumn(
        "spike", F.when(F.col("velocity") > q, F.lit("Hot")).otherwise(F.lit("Normal")))


def trend_metrics_from_tagged(tagged: DataFrame, unit: str = "1 hour", threshold: float = 0.95,
                              exact: bool = True) -> DataFrame:
    """Volume, velocity and spike per hashtag and bucket from (hashtag, created_ts) rows."""
    vol = hashtag_volume(tagged, unit)
    return hashtag_spikes(hashtag_velocity(vol), threshold, exact=exact).select(
        "hashtag", "date", "volume", "velocity", "spike")


def trend_metrics(posts: DataFrame, unit: str = "1 hour", threshold: float = 0.95,
                  text_col: str = "text", time_col: str = "created_at") -> DataFrame:
    """The trend table of a post table: hashtag, date, volume, velocity, spike."""
    return trend_metrics_from_tagged(tagged_times(posts, text_col, time_col), unit, threshold)


def hashtag_summary(trend: DataFrame) -> DataFrame:
    """Total volume and peak velocity per hashtag."""
    require_columns(trend, "hashtag", "volume", "velocity")
    return trend.groupBy("hashtag").agg(
        F.sum("volume").cast("long").alias("total_volume"),
        F.max("velocity").cast("long").alias("peak_velocity"))


def top_trending(summary: DataFrame, n: int = 10) -> DataFrame:
    """The n hashtags with the highest peak velocity, ties by hashtag; adds ``rank``.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps n rows,
    so the ranking window only ever sees n rows.
    """
    require_columns(summary, "hashtag", "total_volume", "peak_velocity")
    order = [F.col("peak_velocity").desc(), F.col("hashtag").asc()]
    top = summary.orderBy(*order).limit(n)
    return top.select("hashtag", "total_volume", "peak_velocity",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def hourly_activity(trend: DataFrame) -> DataFrame:
    """Mean bucket volume per hashtag and UTC hour of day, over existing buckets."""
    require_columns(trend, "hashtag", "date", "volume")
    return trend.groupBy("hashtag", tm.hour_of_day_utc("date").alias("hour")).agg(
        F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("buckets"))


def spike_attribution(posts: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Who made each hot hashtag hour: distinct authors, the busiest one and its share.

    Needs text, created_at and author_id. Occurrences are first counted per author, so
    a promotional account or the untagged label is one row per hour and partition
    before any exchange. Null authors count in the volume only; ties go to the lesser id.
    """
    require_columns(posts, "text", "created_at", "author_id")
    timed = posts.select("author_id", "text", tm.parse_created_at("created_at").alias("created_ts")).where(
        F.col("created_ts").isNotNull())
    tagged = timed.select("author_id", "created_ts", F.explode_outer(tx.hashtags("text")).alias("hashtag"))
    by_author = tagged.groupBy(default_hashtag("hashtag").alias("hashtag"), tm.floor_hours("created_ts").alias("date"),
                               "author_id").agg(F.count(F.lit(1)).alias("posts"))
    busiest = F.min(F.when(F.col("author_id").isNotNull(), F.struct((-F.col("posts")).alias("least"), "author_id")))
    hours = by_author.groupBy("hashtag", "date").agg(
        F.sum("posts").alias("volume"), F.count("author_id").alias("authors"), busiest.alias("top"))
    hot = hashtag_spikes(hashtag_velocity(hours), threshold).where(F.col("spike") == "Hot")
    return hot.select("hashtag", "date", "volume", "velocity", "authors", F.col("top.author_id").alias("top_author"),
                      F.coalesce(-F.col("top.least") / F.col("volume"), F.lit(0.0)).alias("top_share"))


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Pairs of different hashtags found in one post: tag_a < tag_b, posts with both, and their Jaccard similarity.

    Each row of ``posts`` counts once, however often it repeats a hashtag. A hashtag paired
    with itself counts its posts, so one aggregation gives both the pairs and the totals.
    """
    require_columns(posts, "text")
    tags = posts.select(F.array_sort(F.array_distinct(tx.hashtags("text"))).alias("tags"))
    first = tags.select("tags", F.posexplode("tags").alias("pos", "tag_a"))
    both = first.select("tag_a", F.explode(F.expr("slice(tags, pos + 1, size(tags))")).alias("tag_b"))
    counts = both.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
    alone = counts.where(F.col("tag_a") == F.col("tag_b"))
    total = lambda tag: alone.select(F.col("tag_a").alias(tag), F.col("posts").alias(f"{tag}_posts"))
    return counts.where(F.col("tag_a") != F.col("tag_b")).join(total("tag_a"), "tag_a").join(total("tag_b"), "tag_b").select(
        "tag_a", "tag_b", "posts", (F.col("posts") / (F.col("tag_a_posts") + F.col("tag_b_posts") - F.col("posts"))).alias("jaccard"))
