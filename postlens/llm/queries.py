"""The operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import html_text, mixing, near_duplicates, norm_buckets, packing, proximity_graph, secret_scan, toxicity, url_filter
from postlens.llm.language_model import score_texts
from postlens.llm.phrases import mine_phrases
from postlens.llm.storage import read
from postlens.llm.token_counts import count_tokens


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one, by inner product on a proximity graph."""
    return proximity_graph.nearest_rows(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 1024 tokens."""
    return packing.pack_pieces(packing.token_pieces(read(spark, tables_dir, "documents")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of sources at weights 3, 1, 2 takes from every document."""
    return mixing.mix_sources(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under a subword lattice and a word model; a seventh of them is held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", (
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7, F.lit(0)) == 2).alias("held_out"))
    return score_texts(docs)


def exact_quantized_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth quantized vector with all others."""
    return norm_buckets.quantized_neighbours(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether the document represents it."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and their spans."""
    return secret_scan.scan_secrets(read(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's path templates."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out quarter."""
    return toxicity.toxic_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(read(spark, tables_dir, "pages"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has, and whether that is more than 512."""
    return count_tokens(read(spark, tables_dir, "documents"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(read(spark, tables_dir, "documents"))
