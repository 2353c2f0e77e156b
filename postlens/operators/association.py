"""Words that occur together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators.trends import require_columns
from postlens.session import ensure_checkpoint_dir


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """The log-likelihood ratio of two marks being independent, given how many of ``total`` have both, the first, the second.

    It is negative where they meet less often than chance, and rounded to three places.
    """
    rows, columns = (first, total - first), (second, total - second)
    cells = ((both, first - both), (second - both, total - first - second + both))
    number = lambda c: c.cast("double")
    parts = [F.when(cells[i][j] > 0, number(cells[i][j]) * F.log(number(cells[i][j]) * number(total) / (number(rows[i]) * number(columns[j]))))
             .otherwise(0.0) for i in (0, 1) for j in (0, 1)]
    score = F.lit(2.0) * (parts[0] + parts[1] + parts[2] + parts[3])
    return F.round(F.when(number(both) * number(total) < number(first) * number(second), -score).otherwise(score), 3)


def word_collocations(posts: DataFrame, cleaned_col: str = "cleaned") -> DataFrame:
    """first_word, second_word, pairs and score of every two neighbouring words of a post.

    Pairs are counted before anything is joined, so frequent words weigh no more than their distinct neighbours.
    """
    require_columns(posts, cleaned_col)
    ensure_checkpoint_dir(posts.sparkSession)
    words = posts.select(tx.tokens(cleaned_col).alias("words")).where(F.size("words") > 1)
    following = F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("first_word"),
                             F.slice("words", F.lit(2), F.size("words") - 1).alias("second_word"))
    pairs = words.select(F.inline(following)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("pairs")).checkpoint()
    total = F.lit(pairs.agg(F.sum("pairs")).first()[0] or 0)
    sums = lambda word: pairs.groupBy(word).agg(F.sum("pairs").alias(f"{word}_pairs"))
    return pairs.join(sums("first_word"), "first_word").join(sums("second_word"), "second_word").select(
        "first_word", "second_word", "pairs",
        log_likelihood(F.col("pairs"), F.col("first_word_pairs"), F.col("second_word_pairs"), total).alias("score"))
