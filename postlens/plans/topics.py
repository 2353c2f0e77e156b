"""Topic jobs: document-term matrix, the fitted 5-topic model and its tables.

A model is fitted once per input and number of topics, saved under the shared
work folder, and loaded by later jobs (topic weights, top terms, post mixes,
topic sentiment) instead of refitting. Models of one input share its vocabulary
and document vectors.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from postlens.operators import topics as tp
from postlens.operators.topic_fit import TopicModel
from postlens.plans import sentiment as sentiment_plans
from postlens.plans import text as text_plans
from postlens.session import ensure_checkpoint_dir, output_dir, table_path

K, SEED, MAX_ITER = 5, 1234, 10
# Everything a fitted model depends on: the posts, and the tables that clean them.
INPUTS = ("feed_posts", "stopword_lists", "emoji_names")


@dataclass
class FittedTopics:
    """A fitted model with its vocabulary and the document vectors it was fitted on."""

    model: TopicModel
    vocab: DataFrame
    features: DataFrame
    features_path: str


def _input_key(spark: SparkSession, base_dir: str) -> str:
    """Names an input by its files' paths, sizes and times of change."""
    seen = []
    for table in INPUTS:
        files = spark.read.parquet(table_path(base_dir, table)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        seen.append(str(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))
    return hashlib.sha1("|".join([base_dir, *seen]).encode("utf-8")).hexdigest()[:16]


def _vectors(spark: SparkSession, base_dir: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Vocabulary and document vectors of the posts: built once per input, then read."""
    parts = lambda: (spark.read.parquet(f"{store}/vocabulary"), tp.read_features(spark, f"{store}/features"))
    try:
        return parts()
    except AnalysisException:
        pass  # Not built yet, or only in part: the vocabulary is written last.
    ensure_checkpoint_dir(spark)
    # Term counts are stored once; the vocabulary and the vectors start from them.
    dtc = text_plans.doc_term_counts(spark, base_dir).checkpoint(eager=True)
    vocab = tp.vocabulary(dtc)
    tp.matrix_features(tp.doc_term_matrix(dtc, vocab), f"{store}/features")
    vocab.write.mode("overwrite").parquet(f"{store}/vocabulary")
    return parts()


def fitted_topics(spark: SparkSession, base_dir: str, k: int = K) -> FittedTopics:
    """The model of ``k`` topics over all posts with a term: fitted once per input, then loaded."""
    store = output_dir(spark, "topic_model", _input_key(spark, base_dir))
    vocab, features = _vectors(spark, base_dir, store)
    path = f"{store}/topics_{k}_{SEED}_{MAX_ITER}"
    try:
        model = TopicModel.load(spark, path)
    except AnalysisException:  # Not fitted yet.
        model = tp.fit_lda(features, k, SEED, MAX_ITER)
        model.save(path)
    return FittedTopics(model, vocab, features, f"{store}/features")


def doc_term_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse raw-count term vectors per post id over the whole vocabulary.

    Term counts are checkpointed once; the vocabulary and the vectors both
    read them from the shared folder.
    """
    ensure_checkpoint_dir(spark)
    dtc = text_plans.doc_term_counts(spark, base_dir).checkpoint(eager=True)
    return tp.doc_term_matrix(dtc, tp.vocabulary(dtc))


def topic_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """topic (1..5), term, beta for every vocabulary word."""
    fitted = fitted_topics(spark, base_dir)
    return tp.topic_term_weights(fitted.model, fitted.vocab)


def topic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per topic: vocabulary size, weight sum and its ten strongest terms."""
    return tp.topic_summary(topic_term_weights(spark, base_dir), top=10)


def topic_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-weight terms of each topic, ties kept."""
    return tp.topic_top_terms(topic_term_weights(spark, base_dir), 5)


def post_topic_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic proportions and dominant topic per post id with at least one term."""
    fitted = fitted_topics(spark, base_dir)
    return tp.topic_mix(fitted.model, fitted.features)


def topic_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dominant topic: posts and the mean valence score of their current versions."""
    mix = post_topic_mix(spark, base_dir).select("id", "dominant")
    scored = sentiment_plans.scored_feed(spark, base_dir)
    latest = scored.groupBy("id").agg(F.max_by("sentiment_score", "ingested_at").alias("sentiment_score"))
    return (mix.join(latest, "id").groupBy(F.col("dominant").alias("topic"))
            .agg(F.count(F.lit(1)).cast("long").alias("posts"), F.avg("sentiment_score").alias("mean_score")))


def topic_count_comparison(spark: SparkSession, base_dir: str, counts: tuple[int, ...] = (3, 5, 8)) -> DataFrame:
    """The model fitted with several topic counts, and how well each topic's ten strongest terms hang together.

    The count with the highest mean coherence is marked as best, the smallest one on ties.
    """
    fitted = {k: fitted_topics(spark, base_dir, k) for k in sorted(set(counts))}
    tops = reduce(DataFrame.unionAll, [tp.strongest_terms(x.model).withColumn("k", F.lit(k)) for k, x in fitted.items()])
    any_fit = next(iter(fitted.values()))
    terms = any_fit.vocab.join(F.broadcast(tops), "index").groupBy("k", "topic").agg(
        F.array_sort(F.collect_list(F.struct("place", "word"))).alias("terms"))
    scored = terms.join(tp.topic_coherence(tops, tp.document_terms(spark, any_fit.features_path)), ["k", "topic"])
    # A few rows: one per topic and count.
    means = scored.withColumn("mean_coherence", F.avg("coherence").over(Window.partitionBy("k")))
    best = F.first("k").over(Window.partitionBy(F.lit(0)).orderBy(F.desc("mean_coherence"), F.asc("k")))
    return means.select("k", "topic", F.transform("terms", lambda x: x["word"]).alias("top_terms"), "coherence", "mean_coherence",
                        (F.col("k") == best).alias("best"))
