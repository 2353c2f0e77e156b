"""Post-table operators: current versions, metrics, hashtag search, engagement and quality.

The landed feed holds re-deliveries and later versions of the same post.
Current versions come from one hash-partitioned aggregation on id; jobs that
need only some posts first restrict the ids with a semi join, which adaptive
execution turns into a broadcast when the id set turns out to be small.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions import time as tm
from postlens.operators.trends import require_columns
from postlens.sources.tables import METRIC_FIELDS

_VALID_TAG = re.compile(r"#?[A-Za-z0-9_]{1,50}")


def is_valid_hashtag(tag: str | None) -> bool:
    """Driver-side form of the search-tag rule: optional '#', 1 to 50 ASCII word characters."""
    return tag is not None and _VALID_TAG.fullmatch(tag) is not None


def normalize_tag(tag: str) -> str:
    """Drop one leading '#' and lower-case."""
    return (tag[1:] if tag.startswith("#") else tag).lower()


def normalize_tag_column(tag: Column | str) -> Column:
    """``normalize_tag`` as a column expression."""
    return F.lower(F.regexp_replace(tag, "^#", ""))


def latest_versions(feed: DataFrame, order_col: str = "ingested_at") -> DataFrame:
    """One row per id: the columns of its latest version, deliveries and first_ingested_at."""
    require_columns(feed, "id", order_col)
    cols = [c for c in feed.columns if c != "id"]
    latest = F.max_by(F.struct(*cols), F.col(order_col))
    return (feed.groupBy("id")
            .agg(latest.alias("_v"), F.count(F.lit(1)).alias("deliveries"),
                 F.min(order_col).alias("first_ingested_at"))
            .select("id", *[F.col("_v." + c).alias(c) for c in cols], "deliveries", "first_ingested_at"))


def flatten_metrics(df: DataFrame, struct_col: str = "public_metrics", prefix: str = "public_metrics_") -> DataFrame:
    """The engagement struct as top-level bigint columns, null when the struct is null."""
    require_columns(df, struct_col)
    flat = [F.col(f"{struct_col}.{f}").cast("long").alias(prefix + f) for f in METRIC_FIELDS]
    return df.select(*[c for c in df.columns if c != struct_col], *flat)


def posts_with_tag(feed: DataFrame, tag: str, lang: str | None = "en") -> DataFrame:
    """Current versions (lang filter applied) whose hashtags include the tag.

    Only ids with at least one matching version can qualify, so the feed is
    semi-joined to those ids before versions are resolved.
    """
    wanted = normalize_tag(tag)

    def matches(df: DataFrame) -> DataFrame:
        cond = F.array_contains(tx.hashtags("text"), F.lit(wanted))
        if lang is not None:
            cond = cond & (F.col("lang") == F.lit(lang))
        return df.where(cond)

    ids = matches(feed).select("id").distinct()
    return matches(latest_versions(feed.join(ids, "id", "left_semi")))


def newest_first(df: DataFrame, n: int) -> DataFrame:
    """Top n by parsed created time (unparsable last), then id; adds created_ts and rank."""
    parsed = df.withColumn("created_ts", tm.parse_created_at("created_at"))
    order = [F.col("created_ts").desc_nulls_last(), F.col("id").asc()]
    top = parsed.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hashtag_engagement(current: DataFrame) -> DataFrame:
    """Per hashtag over current versions: posts, distinct authors and summed counts.

    Each post counts once per distinct hashtag. Aggregates (hashtag, author)
    first so distinct authors need no separate distinct aggregation.
    """
    require_columns(current, "id", "author_id", "text", "public_metrics")
    metrics = {name: F.coalesce(F.col(f"public_metrics.{field}"), F.lit(0)).cast("long")
               for name, field in (("likes", "like_count"), ("retweets", "retweet_count"),
                                   ("replies", "reply_count"), ("quotes", "quote_count"))}
    tagged = current.select("author_id", *[v.alias(k) for k, v in metrics.items()],
                            F.explode(F.array_distinct(tx.hashtags("text"))).alias("hashtag"))
    per_author = tagged.groupBy("hashtag", "author_id").agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(k).alias(k) for k in metrics])
    return per_author.groupBy("hashtag").agg(
        F.sum("posts").cast("long").alias("posts"),
        F.count("author_id").cast("long").alias("authors"),
        *[F.sum(k).cast("long").alias(k) for k in metrics])


def quality_report(feed: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per source: rows, distinct ids, repeat rows, missing or blank text, bad times,
    missing author or language, and rows landing more than an hour after creation.

    Reduces to one row per delivery, then per (source, id), then per source, so
    the distinct counts need no separate distinct aggregation and the few
    sources are only grouped after the data is small.
    """
    require_columns(feed, "id", "ingested_at", "source", "text", "created_at", "author_id", "lang")
    ts = tm.parse_created_at("created_at")
    late_micros = late_after_hours * tm.MICROS_PER_HOUR

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    rows = feed.select(
        "source", "id", "ingested_at",
        flag(F.col("text").isNull()).alias("null_text"),
        flag(F.col("text").isNotNull() & F.col("text").rlike(r"^\p{IsWhite_Space}*$")).alias("blank_text"),
        flag(ts.isNull()).alias("bad_time"),
        flag(F.col("author_id").isNull()).alias("null_author"),
        flag(F.col("lang").isNull()).alias("null_lang"),
        flag(ts.isNotNull() & (F.unix_micros("ingested_at") - F.unix_micros(ts) > late_micros)).alias("late_rows"))
    flags = ["null_text", "blank_text", "bad_time", "null_author", "null_lang", "late_rows"]
    per_delivery = rows.groupBy("source", "id", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"), *[F.sum(f).alias(f) for f in flags])
    per_id = per_delivery.groupBy("source", "id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("deliveries"), *[F.sum(f).alias(f) for f in flags])
    return per_id.groupBy("source").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        (F.sum("rows") - F.sum("deliveries")).cast("long").alias("repeat_rows"),
        *[F.sum(f).cast("long").alias(f) for f in flags])
