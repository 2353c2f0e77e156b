"""Vocabulary indexing, document-term vectors and the topic-model laws."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import tokens as tk
from postlens.operators import topics as tp
from postlens.sources import tables

WORDS = {1: "cart price checkout", 2: "video photo gallery", 3: "server timeout stacktrace",
         4: "button link menu", 5: "account profile password"}


@pytest.fixture(scope="module")
def dtc(spark):
    rows = []
    for d in range(200):
        vocab = WORDS[d % 5 + 1].split()
        for j, w in enumerate(vocab):
            rows.append((f"doc{d}", w, 1 + (d + j) % 3))
    return spark.createDataFrame(rows, "id string, word string, n long")


def test_vocabulary_order_and_matrix_round_trip(spark, dtc):
    vocab = tp.vocabulary(dtc)
    got = vocab.orderBy("index").collect()
    assert [r["index"] for r in got] == list(range(len(got)))
    keys = [(-r.total, r.word) for r in got]
    assert keys == sorted(keys)
    matrix = tp.doc_term_matrix(dtc, vocab)
    back = (matrix.select("id", F.explode(F.arrays_zip("indices", "counts")).alias("e"))
            .join(vocab, F.col("e.indices") == F.col("index"))
            .select("id", "word", F.col("e.counts").cast("long").alias("n")))
    assert back.exceptAll(dtc).count() == 0 and dtc.exceptAll(back).count() == 0
    assert matrix.where(F.col("size") != len(got)).count() == 0


def test_term_counts_are_not_dealt_out_by_word(spark, dtc, monkeypatch):
    # A frequent word would otherwise bring all its counts into one task.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        vocab = tp.vocabulary(dtc)
        shared = tp.doc_term_matrix(dtc, vocab)
        assert "hashpartitioning(word" not in shared._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(tp, "MAX_SHARED_WORDS", 0)
        joined = tp.doc_term_matrix(dtc, vocab)
        assert "hashpartitioning(word" in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(shared.collect()) == sorted(joined.collect())
    finally:
        spark.conf.set(threshold, before)


def test_vectors_are_built_without_a_function_call_per_term(dtc):
    matrix = tp.doc_term_matrix(dtc, tp.vocabulary(dtc))
    assert "lambda" not in matrix._jdf.queryExecution().optimizedPlan().toString()
    assert all(r.indices == sorted(r.indices) and len(r.indices) == len(r.counts) for r in matrix.collect())


def test_lda_laws_and_planted_topics(spark, dtc, scratch):
    vocab = tp.vocabulary(dtc)
    words = [r.word for r in vocab.select("word").collect()]
    features = tp.matrix_features(tp.doc_term_matrix(dtc, vocab), f"{scratch}/features")
    model = tp.fit_lda(features, k=5, seed=1234, max_iter=30)
    weights = tp.topic_term_weights(model, vocab).cache()
    assert weights.count() == 5 * len(words)
    sums = weights.groupBy("topic").agg(F.sum("beta").alias("s"), F.min("beta").alias("m")).collect()
    assert all(abs(r.s - 1) < 1e-6 and r.m > 0 for r in sums)
    summary = tp.topic_summary(weights).collect()
    assert sorted(r.topic for r in summary) == [1, 2, 3, 4, 5]
    assert all(len(set(r.top_terms)) == min(10, len(words)) for r in summary)
    mix = tp.topic_mix(model, features).collect()
    assert len(mix) == 200
    assert all(abs(sum(r.gamma) - 1) < 1e-6 and r.dominant == r.gamma.index(max(r.gamma)) + 1 for r in mix)


def test_every_pass_counts_every_document_once(spark, dtc, scratch):
    vocab = tp.vocabulary(dtc)
    features = tp.matrix_features(tp.doc_term_matrix(dtc, vocab), f"{scratch}/features")
    total = dtc.agg(F.sum("n")).first()[0]
    for passes in (1, 2):
        model = tp.fit_lda(features, k=4, max_iter=passes)
        # Each weight starts at 1 / k, and each use of a term adds 1 to the weights of its topics.
        assert model.matrix.sum() == pytest.approx(total + model.vocabSize(), rel=1e-4)
    model.save(f"{scratch}/model")
    assert (type(model).load(spark, f"{scratch}/model").matrix == model.matrix).all()


def test_documents_are_read_once_for_all_passes(spark, dtc, scratch):
    features = tp.matrix_features(tp.doc_term_matrix(dtc, tp.vocabulary(dtc)), f"{scratch}/features")
    reads = spark.sparkContext.accumulator(0)
    counted = features.where(F.udf(lambda _: reads.add(1) is None, "boolean")("id"))
    tp.fit_lda(counted, k=4, max_iter=10)
    # Two looks at the first rows, and one at all of them.
    assert 200 <= reads.value <= 3 * 200


def test_words_of_posts_brought_together_by_id_need_no_exchange(spark):
    posts = spark.createDataFrame([("1", "cart price cart"), ("2", "the menu"), ("1", "price")], "id string, cleaned string")
    counts = tk.doc_term_counts(tk.tokenize(tables.by_id(posts), ["id"]), spark.createDataFrame([("the",)], "word string"))
    assert counts._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(id") == 1
    assert sorted(map(tuple, counts.collect())) == [("1", "cart", 2), ("1", "price", 2), ("2", "menu", 1)]


def test_top_terms_keep_ties(spark):
    weights = spark.createDataFrame(
        [(1, w, b) for w, b in [("a", .3), ("b", .2), ("c", .2), ("d", .1), ("e", .1), ("f", .1), ("g", 0.0)]],
        "topic int, term string, beta double")
    top = tp.topic_top_terms(weights, 5).collect()
    assert sorted((r.term, r.rank) for r in top) == [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 4), ("f", 4)]


def test_fit_needs_terms(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("features", VectorUDT())])
    empty = spark.createDataFrame([], schema)
    with pytest.raises(ValueError):
        tp.fit_lda(empty)
