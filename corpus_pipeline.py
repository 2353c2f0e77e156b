"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays, secrets
are masked, sources are mixed to their target weights, and what is left is packed.
Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import toxicity as toxic
from postlens.llm.id_filter import drop_listed
from postlens.llm.mixing import mixed_documents
from postlens.llm.near_duplicates import Similarity, near_duplicates
from postlens.llm.packing import pack_pieces, token_pieces
from postlens.llm.secret_scan import redact_secrets
from postlens.llm.storage import free_name, materialize, read

TOXIC_SCORE = 0.3
# Texts are near duplicates if they share four fifths of their runs of five words.
NEAR = Similarity(words=5, percent=80)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; null and empty texts stay.

    Where the labels mark nothing that tells toxic documents apart, all stay.
    """
    model = toxic.fit(docs, read(spark, tables_dir, "labels"))
    if not len(model[0]):
        return docs
    column = free_name(docs, "toxic_score")
    return toxic.score(docs, model, column).where(F.col(column) < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that of the least doc_id; documents without words stay.

    Rows are told apart by a key of their own, so rows without an id or with a shared one are judged by their texts.
    """
    row = free_name(docs, "near_row")
    stored = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "near_rows")
    groups = near_duplicates(stored.select(F.col(row).alias("doc_id"), "text"), NEAR).select(
        F.col("doc_id").alias(row), "component_id")
    groups = materialize(groups, "near_groups").join(stored.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    dropped = materialize(groups.select(row).join(kept, row, "left_anti"), "near_dropped")
    return drop_listed(stored, dropped, row).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars counted anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, from never to twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
