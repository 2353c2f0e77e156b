"""Token operators: cleaning a post table, tokens, stop words, word and term counts.

Tokens come from ``posexplode`` of the split cleaned text, a narrow operation.
Stop-word removal is an anti join; Spark broadcasts the stop words where their
size allows it. Word and term counts are hash aggregations with map-side partial
counts, so a very frequent word costs one partial row per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators.trends import require_columns


def clean_posts(posts: DataFrame, emoji_df: DataFrame, text_col: str = "text",
                out_col: str = "cleaned") -> DataFrame:
    """Add the cleaned text column (all eight steps in order); rows are unchanged."""
    require_columns(posts, text_col)
    return posts.withColumn(out_col, tx.clean_text(text_col, tx.emoji_replacements(emoji_df)))


def tokenize(df: DataFrame, keys: list[str], cleaned_col: str = "cleaned") -> DataFrame:
    """One row per word of cleaned text: keys, pos (0-based among kept words), word."""
    require_columns(df, cleaned_col, *keys)
    return df.select(*keys, F.posexplode(tx.tokens(cleaned_col)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int"))


def stopword_set(stop_df: DataFrame) -> DataFrame:
    """Distinct stop words over all lists."""
    return stop_df.select("word").where(F.col("word").isNotNull()).distinct()


def remove_stopwords(tokens: DataFrame, stop_df: DataFrame) -> DataFrame:
    """Tokens whose word is in no stop-word list; positions keep their gaps."""
    require_columns(tokens, "word")
    return tokens.join(stopword_set(stop_df), on="word", how="left_anti").select(*tokens.columns)


def word_frequency(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct word."""
    require_columns(tokens, "word")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def top_words(freq: DataFrame, n: int = 100, min_freq: int = 3) -> DataFrame:
    """The n most frequent words seen at least min_freq times (all words if none is).

    A top-k keeps n rows per task; the floor is applied to those n rows, which
    already hold every qualifying word of the answer since ranks are by freq.
    """
    require_columns(freq, "word", "freq")
    order = [F.col("freq").desc(), F.col("word").asc()]
    top = freq.orderBy(*order).limit(n)
    everything = Window.partitionBy()
    kept = top.withColumn("_max", F.max("freq").over(everything)).where(
        (F.col("freq") >= min_freq) | (F.col("_max") < min_freq))
    return kept.select("word", "freq", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def doc_term_counts(tokens: DataFrame, stop_df: DataFrame, id_col: str = "id") -> DataFrame:
    """Term counts per post id after stop-word removal; rows sharing an id add up."""
    kept = remove_stopwords(tokens, stop_df)
    return kept.groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("n"))
