"""Jobs over current post versions: search, engagement, drill-downs, quality and daily rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions import time as tm
from postlens.operators import association, daily
from postlens.operators import posts as po
from postlens.operators import sentiment as st
from postlens.operators import trends as tr
from postlens.plans import sentiment as sentiment_plans
from postlens.plans import trends as trend_plans
from postlens.session import ensure_checkpoint_dir, output_dir
from postlens.sources import tables


def latest_post_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per post id, with its number of deliveries and first arrival."""
    return po.latest_versions(tables.feed_posts(spark, base_dir))


def current_posts(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current versions carrying only the named columns (plus id), so the scan reads only those.

    The latest version is chosen inside one struct per id, which the
    optimizer cannot prune afterwards; projecting first keeps the scan narrow.
    """
    wanted = ["id", *[c for c in columns if c not in ("id", "ingested_at")], "ingested_at"]
    return po.latest_versions(tables.feed_posts(spark, base_dir).select(*wanted))


def flatten_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four engagement counts as columns, per distinct delivery."""
    feed = tables.feed_posts(spark, base_dir).select("id", "ingested_at", "public_metrics")
    return po.flatten_metrics(feed.distinct())


def hashtag_search(spark: SparkSession, base_dir: str, tag: str = "Breaking", n: int = 100) -> DataFrame:
    """The newest n English current posts carrying a hashtag."""
    feed = tables.feed_posts(spark, base_dir).select("id", "author_id", "text", "created_at", "lang", "ingested_at")
    found = po.newest_first(po.posts_with_tag(feed, tag, lang="en"), n)
    return found.select("id", "author_id", "text", "created_at", "created_ts", "lang", "rank")


def hashtag_fetch_report(spark: SparkSession, base_dir: str, tag: str = "Breaking", n: int = 100) -> DataFrame:
    """The post report of the newest n English posts carrying a validated hashtag.

    The tag is checked before any data is read; an invalid tag fails the job.
    """
    if not po.is_valid_hashtag(tag):
        raise ValueError(f"invalid hashtag: {tag!r}")
    found = hashtag_search(spark, base_dir, tag, n)
    scored = st.score_posts(found, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                            tables.valence_shifters(spark, base_dir))
    return sentiment_plans.report_rows(scored, keys=("id",))


def hashtag_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, authors and summed engagement per hashtag over current versions."""
    return po.hashtag_engagement(current_posts(spark, base_dir, "author_id", "text", "public_metrics"))


def trending_post_samples(spark: SparkSession, base_dir: str, n: int = 10, per_tag: int = 3) -> DataFrame:
    """For each top trending hashtag (not the untagged label), its newest current posts, scored.

    The trending list has at most n rows, so it is broadcast. The per-hashtag
    top posts use a ranking window with a row limit, which Spark applies per
    partition before the exchange, so a hot hashtag never gathers all its posts.
    """
    top = trend_plans.top_trending(spark, base_dir, n).where(F.col("hashtag") != tr.NO_HASHTAG).select(
        "hashtag", F.col("rank").alias("trend_rank"))
    current = current_posts(spark, base_dir, "text", "created_at").select("id", "text", "created_at")
    tagged = current.select("id", "text", tm.parse_created_at("created_at").alias("created_ts"),
                            F.explode(F.array_distinct(tx.hashtags("text"))).alias("hashtag")).where(
        F.col("created_ts").isNotNull())
    joined = tagged.join(F.broadcast(top), "hashtag")
    w = Window.partitionBy("hashtag").orderBy(F.col("created_ts").desc(), F.col("id").asc())
    picked = joined.withColumn("post_rank", F.row_number().over(w).cast("int")).where(F.col("post_rank") <= per_tag)
    scored = st.score_posts(picked, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                            tables.valence_shifters(spark, base_dir))
    return scored.select("hashtag", "trend_rank", "post_rank", "id", tx.truncate_text("text").alias("text"),
                         "created_ts", "sentiment_score", "sentiment_label")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-source validation report of the landed feed (not written)."""
    return po.quality_report(tables.feed_posts(spark, base_dir))


def post_quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-source validation report and return it as read back.

    The report goes to ``out_dir``, by default a folder for this input under
    the shared work folder; a rerun replaces it.
    """
    target = out_dir or output_dir(spark, "post_quality_report", base_dir)
    quality_report(spark, base_dir).coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def hashtag_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly volume, mean valence score and Positive/Negative occurrences per hashtag.

    Each occurrence carries its own row's score (scored before the explode),
    so no join back to scores is needed.
    """
    feed = tables.feed_posts(spark, base_dir).select("text", "created_at")
    timed = feed.withColumn("created_ts", tm.parse_created_at("created_at")).where(F.col("created_ts").isNotNull())
    scored = st.score_posts(timed, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                            tables.valence_shifters(spark, base_dir))
    tagged = scored.select("created_ts", "sentiment_score", "sentiment_label",
                           F.explode_outer(tx.hashtags("text")).alias("hashtag")).withColumn(
        "hashtag", tr.default_hashtag("hashtag"))
    return tagged.groupBy("hashtag", tm.floor_hours("created_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("volume"),
        F.avg("sentiment_score").alias("mean_score"),
        F.sum(F.when(F.col("sentiment_label") == st.POSITIVE, 1).otherwise(0)).cast("long").alias("positive"),
        F.sum(F.when(F.col("sentiment_label") == st.NEGATIVE, 1).otherwise(0)).cast("long").alias("negative"))


def daily_trending_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             n: int = 10) -> DataFrame:
    """Write one top-n snapshot per day (partitioned by day) and return them as read back.

    A rerun replaces all snapshots, so days that the feed no longer holds disappear.
    """
    target = out_dir or output_dir(spark, "daily_trending_snapshots", base_dir)
    ensure_checkpoint_dir(spark)
    counts = daily.known_counts(tables.feed_posts(spark, base_dir)).checkpoint()
    first, last = counts.agg(F.min("known_day"), F.floor(F.max("hour") / 24)).first()
    # Without posts there are no days.
    snaps = daily.daily_top(counts, first or 0, -1 if last is None else last, n)
    (snaps.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(target))
    return spark.read.schema(snaps.schema).parquet(target).select(*snaps.columns)


def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author over current post versions: posts, distinct hashtags, mentions made, likes and mean tone.

    Scores and tag/mention counts are computed per post (narrow), distinct
    hashtags come from (author, hashtag) pairs, and both aggregations are
    partial-then-final, so a prolific account costs one row per task before
    the exchange.
    """
    current = current_posts(spark, base_dir, "author_id", "text", "public_metrics").where(
        F.col("author_id").isNotNull()).select("id", "author_id", "text", "public_metrics")
    scored = st.score_posts(current, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                            tables.valence_shifters(spark, base_dir))
    per_post = scored.select(
        "author_id", "sentiment_score", F.size(tx.mentions("text")).alias("mentions"),
        F.coalesce(F.col("public_metrics.like_count"), F.lit(0)).alias("likes"))
    totals = per_post.groupBy("author_id").agg(
        F.count(F.lit(1)).cast("long").alias("posts"), F.sum("mentions").cast("long").alias("mentions_made"),
        F.sum("likes").cast("long").alias("likes"), F.avg("sentiment_score").alias("mean_score"))
    tags = (current.select("author_id", F.explode(tx.hashtags("text")).alias("hashtag")).distinct()
            .groupBy("author_id").agg(F.count(F.lit(1)).cast("long").alias("distinct_hashtags")))
    return totals.join(tags, "author_id", "left").select(
        "author_id", "posts", F.coalesce("distinct_hashtags", F.lit(0)).cast("long").alias("distinct_hashtags"),
        "mentions_made", "likes", "mean_score")


def hashtag_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current posts per hashtag and language (null language as its own group).

    Each post counts once per distinct hashtag it carries. One partial-then-
    final aggregation on (hashtag, lang).
    """
    current = current_posts(spark, base_dir, "lang", "text").select("lang", "text")
    tagged = current.select("lang", F.explode(F.array_distinct(tx.hashtags("text"))).alias("hashtag"))
    return tagged.groupBy("hashtag", "lang").agg(F.count(F.lit(1)).cast("long").alias("posts"))


def spike_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts made each hashtag spike and the busiest one's share: organic or promoted."""
    return tr.spike_attribution(tables.feed_posts(spark, base_dir).select("author_id", "text", "created_at"))


def hashtag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags used together in current posts, to find related tags to search or track."""
    return tr.hashtag_pairs(current_posts(spark, base_dir, "text"))


def sentiment_method_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current posts per combination of the three methods' labels, to choose a method.

    Texts are cleaned once and scored in place. Scores are rounded to nine places before
    labelling, so that sums of decimals meet the thresholds exactly.
    """
    posts = current_posts(spark, base_dir, "text").select(
        tx.clean_text("text", tx.emoji_replacements(tables.emoji_names(spark, base_dir))).alias("cleaned"))
    words, shifters = tables.sentiment_words(spark, base_dir), tables.valence_shifters(spark, base_dir)
    labels = []
    for method in ("valence", "polarity", "lexicon"):
        labels.append(f"{method}_label")
        scored = st.add_score_auto(posts, words, shifters, method)
        posts = scored.withColumn(labels[-1], st.sentiment_label(F.round("sentiment_score", 9))).drop("sentiment_score")
    return posts.groupBy(*labels).agg(F.count(F.lit(1)).alias("posts"))


def word_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring words of current posts and how much more often than chance they meet."""
    posts = current_posts(spark, base_dir, "text").select(
        tx.clean_text("text", tx.emoji_replacements(tables.emoji_names(spark, base_dir))).alias("cleaned"))
    return association.word_collocations(posts)
