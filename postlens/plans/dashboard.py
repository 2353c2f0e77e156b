"""The whole dashboard, rebuilt from every source in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import graph as gr
from postlens.operators import sentiment as st
from postlens.operators import tokens as tk
from postlens.operators import topics as tp
from postlens.operators import trends as tr
from postlens.plans.analysis import topic_weights
from postlens.plans.ingest import post_upsert_merge
from postlens.session import ensure_checkpoint_dir, output_dir
from postlens.sources import tables
from postlens.sources.output_sets import OutputSets


def dashboard_sets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> OutputSets:
    """The published dashboard of these tables: posts, trend_metrics, hourly_activity, topic_top_terms, mention_graph and panels."""
    return OutputSets(spark, out_dir or output_dir(spark, "dashboard", base_dir))


def dashboard_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge feed, searches and uploads into current posts, and rebuild and publish everything shown from them.

    Returns the items of the panels: posts per sentiment label, the most frequent words, and the hashtags
    rising fastest. All tables are published together, so no reader sees old and new ones mixed.
    """
    ensure_checkpoint_dir(spark)
    new = dashboard_sets(spark, base_dir, out_dir).start()
    merged = post_upsert_merge(spark, base_dir)
    posts = new.write("posts", st.score_posts(
        merged, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir), tables.valence_shifters(spark, base_dir)))

    trend = new.write("trend_metrics", tr.trend_metrics(posts))
    new.write("hourly_activity", tr.hourly_activity(trend))
    new.write("topic_top_terms", tp.topic_top_terms(topic_weights(posts, tables.stopword_lists(spark, base_dir))))
    new.write("mention_graph", gr.mention_pairs(gr.mention_edges(posts, keep=())))

    panel = lambda name, rows, item, value: rows.select(
        F.lit(name).alias("panel"), F.col(item).alias("name"), F.col(value).cast("long").alias("value"))
    panels = new.write("panels", panel("sentiment", st.label_distribution(posts), "sentiment_label", "posts").unionAll(
        panel("words", tk.top_words(tk.word_frequency(tk.tokenize(posts, ["id"]))), "word", "freq")).unionAll(
        panel("trends", tr.top_trending(tr.hashtag_summary(trend)), "hashtag", "peak_velocity")))
    new.publish()
    return panels
