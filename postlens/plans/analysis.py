"""Whole-table analysis: trends, topic terms and the mention network from one post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import graph as gr
from postlens.operators import tokens as tk
from postlens.operators import topics as tp
from postlens.operators import trends as tr
from postlens.plans import ingest
from postlens.session import ensure_checkpoint_dir, new_run_dir, output_dir
from postlens.sources import tables

OUTPUTS = ("trend_metrics", "topic_term_weights", "mention_edges", "mention_vertices")


def topic_weights(cleaned: DataFrame, stop_df: DataFrame, k: int = 5, seed: int = 1234) -> DataFrame:
    """Topic term weights of a cleaned post table; none if no post has a term."""
    spark = cleaned.sparkSession
    posts = tables.by_id(cleaned.select("id", "cleaned"))
    dtc = tk.doc_term_counts(tk.tokenize(posts, ["id"]), stop_df).checkpoint(eager=True)
    if dtc.isEmpty():
        return spark.createDataFrame([], "topic int, term string, beta double")
    vocab = tp.vocabulary(dtc)
    features = tp.matrix_features(tp.doc_term_matrix(dtc, vocab), new_run_dir(spark, "topic_features"))
    return tp.topic_term_weights(tp.fit_lda(features, k, seed), vocab)


def analyze_post_table(posts: DataFrame, emoji_df: DataFrame, stop_df: DataFrame, out_dir: str,
                       k: int = 5, seed: int = 1234) -> DataFrame:
    """Write the trend table, topic term weights, mention edges and vertices of a post table.

    Posts without a cleaned text are cleaned once. They are checkpointed to the shared folder, so every
    branch reads the same cleaned rows and a lost executor does not redo the
    cleaning. Returns one row per output with its row count.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    cleaned = (posts if "cleaned" in posts.columns else tk.clean_posts(posts, emoji_df)).checkpoint(eager=True)
    writes = {}

    trend = tr.trend_metrics(cleaned)
    writes["trend_metrics"] = trend

    writes["topic_term_weights"] = topic_weights(cleaned, stop_df, k, seed)

    edges = gr.mention_edges(cleaned, keep=tuple(c for c in ("id", "ingested_at") if c in cleaned.columns))
    writes["mention_edges"] = edges
    writes["mention_vertices"] = gr.mention_vertices(edges)

    counts = []
    for name in OUTPUTS:
        path = f"{out_dir.rstrip('/')}/{name}"
        writes[name].write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "output string, rows bigint")


def analyze_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analyze the posts of uploaded CSV files and report each written output's row count."""
    target = out_dir or output_dir(spark, "analyze_uploads", base_dir)
    return analyze_post_table(ingest.csv_upload_ingest(spark, base_dir), tables.emoji_names(spark, base_dir),
                              tables.stopword_lists(spark, base_dir), target)


def analyze_search_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analyze the posts of stored search pages and report each written output's row count."""
    target = out_dir or output_dir(spark, "analyze_search_posts", base_dir)
    return analyze_post_table(ingest.search_page_ingest(spark, base_dir), tables.emoji_names(spark, base_dir),
                              tables.stopword_lists(spark, base_dir), target)


def analyze_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analyze every landed feed row and report each written output's row count."""
    target = out_dir or output_dir(spark, "analyze_posts", base_dir)
    return analyze_post_table(tables.feed_posts(spark, base_dir), tables.emoji_names(spark, base_dir),
                              tables.stopword_lists(spark, base_dir), target)
