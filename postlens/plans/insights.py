"""Jobs that explain or extend the dashboard: what spikes are about, new opinion words, gaps of the searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions import time as tm
from postlens.operators import sentiment as st
from postlens.operators import tokens as tk
from postlens.operators import trends as tr
from postlens.operators.association import log_likelihood
from postlens.operators.posts import normalize_tag_column
from postlens.plans.feed import current_posts
from postlens.plans.trends import hashtag_spikes
from postlens.session import ensure_checkpoint_dir
from postlens.sources import search_responses, tables

SEARCH_REACH_DAYS = 7


def _distinct_words(posts: DataFrame, emoji_df: DataFrame, *keys: str) -> DataFrame:
    """One row per post and distinct word of its cleaned text, with the named columns."""
    cleaned = tx.clean_text("text", tx.emoji_replacements(emoji_df))
    return posts.select(*keys, F.explode(F.array_distinct(tx.tokens(cleaned))).alias("word"))


def spike_keywords(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The words that set the posts of a hot hour apart from all other posts of its hashtag.

    Posts are counted per hashtag, hour and word once; the counts of a hashtag's whole history are sums of these.
    """
    ensure_checkpoint_dir(spark)
    posts = current_posts(spark, base_dir, "text", "created_at").withColumn("created_ts", tm.parse_created_at("created_at")).where(
        "created_ts is not null").select("text", tm.floor_hours("created_ts").alias("date"), F.array_distinct(tx.hashtags("text")).alias("tags"))
    tagged = lambda rows: rows.withColumn("hashtag", F.explode_outer("tags")).withColumn("hashtag", tr.default_hashtag("hashtag"))
    hot = hashtag_spikes(spark, base_dir).where(F.col("spike") == "Hot").select("hashtag", "date").checkpoint()

    hours = tagged(posts).groupBy("hashtag", "date").agg(F.count(F.lit(1)).alias("in_hour"))
    totals = hours.groupBy("hashtag").agg(F.sum("in_hour").alias("total"))
    words = tk.remove_stopwords(_distinct_words(posts, tables.emoji_names(spark, base_dir), "date", "tags"), tables.stopword_lists(spark, base_dir))
    counts = tagged(words).join(hot.select("hashtag").distinct(), "hashtag", "left_semi").groupBy("hashtag", "date", "word").agg(
        F.count(F.lit(1)).alias("posts")).checkpoint()
    with_word = counts.groupBy("hashtag", "word").agg(F.sum("posts").alias("with_word"))

    score = log_likelihood(F.col("posts"), F.col("in_hour"), F.col("with_word"), F.col("total"))
    scored = counts.join(hot, ["hashtag", "date"]).join(hours, ["hashtag", "date"]).join(totals, "hashtag").join(
        with_word, ["hashtag", "word"]).withColumn("score", score).where("score > 0")
    order = Window.partitionBy("hashtag", "date").orderBy(F.desc("score"), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n).select(
        "hashtag", "date", "rank", "word", "posts", "score")


def lexicon_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words in no dictionary that keep mostly positive or mostly negative company, to extend the opinion words."""
    ensure_checkpoint_dir(spark)
    words, shifters, stops = (read(spark, base_dir) for read in (tables.sentiment_words, tables.valence_shifters, tables.stopword_lists))
    scored = st.score_posts(current_posts(spark, base_dir, "text"), tables.emoji_names(spark, base_dir), words, shifters)
    # Rounded before labelling, so that sums of decimals meet the thresholds exactly. Stored before filtering: Catalyst
    # would copy the whole score into the filter.
    labelled = scored.select("cleaned", st.sentiment_label(F.round("sentiment_score", 9)).alias("label")).checkpoint().where(
        F.col("label").isin(st.POSITIVE, st.NEGATIVE))
    count = lambda label: F.count_if(F.col("label") == label)
    sums = labelled.agg(count(st.POSITIVE).alias("positive"), count(st.NEGATIVE).alias("negative")).first()
    listed = words.select("word").unionAll(shifters.select("word")).unionAll(stops.select("word"))
    found = labelled.select("label", F.explode(F.array_distinct(tx.tokens("cleaned"))).alias("word")).groupBy("word").agg(
        count(st.POSITIVE).alias("positive"), count(st.NEGATIVE).alias("negative")).join(listed, "word", "left_anti")
    lean = F.log((F.col("positive") + 1) / F.lit(sums.positive + 1)) - F.log((F.col("negative") + 1) / F.lit(sums.negative + 1))
    return found.select("word", "positive", "negative", F.round(lean, 3).alias("lean"))


def search_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per searched hashtag: its fetches, the posts they should have caught, and how many were found and missed.

    A search reaches back seven days. Overlapping reaches are joined first, so each post meets at most one.
    """
    pages = tables.search_pages(spark, base_dir)
    log = search_responses.fetch_log(pages).where("is_valid").withColumn("tag", normalize_tag_column("tag"))
    fetches = log.where(F.col("outcome").isin("ok", "empty"))
    tags = log.groupBy("tag").agg(F.count_if(F.col("outcome").isin("ok", "empty")).alias("fetches"))

    reach = F.make_interval(days=F.lit(SEARCH_REACH_DAYS))
    by_time = Window.partitionBy("tag").orderBy("fetched_at")
    starts_anew = F.coalesce(F.lag("fetched_at").over(by_time) < F.col("fetched_at") - reach, F.lit(True)).cast("int")
    spans = fetches.select("tag", "fetched_at", starts_anew.alias("anew")).withColumn("span", F.sum("anew").over(by_time)).groupBy(
        "tag", "span").agg((F.min("fetched_at") - reach).alias("after"), F.max("fetched_at").alias("until")).drop("span")

    posts = current_posts(spark, base_dir, "text", "created_at", "lang").where("lang = 'en'").select(
        "id", tm.parse_created_at("created_at").alias("created_ts"), F.explode(F.array_distinct(tx.hashtags("text"))).alias("tag"))
    due = posts.join(spans, "tag").where((F.col("created_ts") > F.col("after")) & (F.col("created_ts") <= F.col("until"))).select("tag", "id")
    caught = search_responses.response_posts(pages, keep=("query",)).where(search_responses.search_tag_validity("query")).select(
        normalize_tag_column(search_responses.requested_tag("query")).alias("tag"), "id", F.lit(1).alias("caught")).distinct()
    counts = due.join(caught, ["tag", "id"], "left").groupBy("tag").agg(F.count(F.lit(1)).alias("due"), F.count("caught").alias("found"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return tags.join(counts, "tag", "left").select(
        "tag", "fetches", count("due").alias("due"), count("found").alias("found"), (count("due") - count("found")).alias("missed"))
