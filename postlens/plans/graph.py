"""Mention-network jobs over every landed feed row (repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators import graph as gr
from postlens.operators.approx import distinct_estimate
from postlens.operators import sentiment as st
from postlens.plans.feed import current_posts
from postlens.sources import search_responses, tables


def mention_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One edge per mention occurrence: author id to @handle as written."""
    feed = tables.feed_posts(spark, base_dir).select("id", "ingested_at", "author_id", "text")
    return gr.mention_edges(feed)


def mention_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct edge endpoints, flagged when they occur as a source."""
    return gr.mention_vertices(mention_edges(spark, base_dir))


def mention_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (src, dst) pairs weighted by their number of edges."""
    return gr.mention_pairs(mention_edges(spark, base_dir))


def mention_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions received, distinct mentioners and mentions made per vertex."""
    return gr.mention_influence(gr.mention_pairs(mention_edges(spark, base_dir)))


def mention_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per handle: mentions, mentioners, mean valence score and Negative share of mentioning posts.

    Each edge carries the score of the row it comes from, so scoring happens
    before the explode and no join is needed.
    """
    feed = tables.feed_posts(spark, base_dir).select("id", "ingested_at", "author_id", "text")
    scored = st.score_posts(feed, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                            tables.valence_shifters(spark, base_dir))
    edges = gr.mention_edges(scored, keep=("sentiment_score", "sentiment_label"))
    return gr.mention_sentiment(edges)


def approx_mention_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct mentioners per handle."""
    return gr.approx_mention_reach(mention_edges(spark, base_dir))


def approx_hashtag_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct authors per hashtag (rows with a hashtag and an author)."""
    feed = tables.feed_posts(spark, base_dir).select("author_id", "text").where(F.col("author_id").isNotNull())
    tagged = feed.select("author_id", F.explode(tx.hashtags("text")).alias("hashtag"))
    return distinct_estimate(tagged, "hashtag", "author_id", "est_authors")


def _accounts(spark: SparkSession, base_dir: str, keep_unknown: bool) -> DataFrame:
    """Mentions of current posts between accounts, known through the user records that searches fetched."""
    users = search_responses.response_users(tables.search_pages(spark, base_dir))
    edges = gr.mention_edges(current_posts(spark, base_dir, "author_id", "text"), keep=())
    return gr.account_edges(edges, users, keep_unknown)


def account_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts by influence in the person-to-person mention network of current posts."""
    return gr.account_influence(_accounts(spark, base_dir, keep_unknown=False))


def mention_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of accounts that mainly mention each other in current posts."""
    return gr.mention_communities(_accounts(spark, base_dir, keep_unknown=True))
