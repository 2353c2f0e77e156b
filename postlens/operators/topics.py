"""Topic modelling: vocabulary, document-term vectors, LDA and its topic tables.

The vocabulary is indexed by falling total count, then word, without a
single-partition window: the sorted vocabulary is range partitioned, each row
gets ``monotonically_increasing_id`` (partition index in the high bits), and
per-partition offsets (one row per partition, broadcast) turn that into a
dense index. The sorted vocabulary is checkpointed first so both passes see
the same rows.

The model is fitted by ``postlens.operators.topic_fit`` on sparse vectors that are
built from the document-term matrix. Its topics-by-vocabulary matrix lives on the
driver.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.topic_fit import TopicModel, fit_topics
from postlens.operators.trends import require_columns
from postlens.session import ensure_checkpoint_dir, new_run_dir

_ROW_BITS = 33
# Vocabularies of up to so many words are held by every executor, in some 100 MB.
MAX_SHARED_WORDS = 1_000_000


def vocabulary(dtc: DataFrame) -> DataFrame:
    """Every distinct word with its total count and dense index (total desc, word asc)."""
    require_columns(dtc, "word", "n")
    spark = dtc.sparkSession
    ensure_checkpoint_dir(spark)
    totals = dtc.groupBy("word").agg(F.sum("n").alias("total"))
    ordered = (totals.orderBy(F.col("total").desc(), F.col("word").asc())
               .withColumn("_m", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_m"), _ROW_BITS)
    sizes = ordered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_offset"))
    row_in_part = F.col("_m") - F.shiftleft(F.col("_p"), _ROW_BITS)
    return (ordered.withColumn("_p", part).join(F.broadcast(offsets), "_p")
            .select("word", F.col("total").cast("long").alias("total"),
                    (F.col("_offset") + row_in_part).cast("int").alias("index")))


def doc_term_matrix(dtc: DataFrame, vocab: DataFrame) -> DataFrame:
    """Sparse raw-count vector per id: size, ascending indices and matching counts.

    A vocabulary of usual size goes to the term counts; dealing these out by word would gather each frequent
    word in one task.
    """
    require_columns(dtc, "id", "word", "n")
    size = vocab.count()
    words = vocab.select("word", "index")
    joined = dtc.join(F.broadcast(words) if size <= MAX_SHARED_WORDS else words, "word")
    # No function is called per term here: these would take longer than the sort itself.
    per_doc = joined.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("index", "n"))).alias("_e"))
    return per_doc.select("id", F.lit(size).cast("int").alias("size"), F.col("_e")["index"].alias("indices"),
                          F.col("_e")["n"].cast("array<double>").alias("counts"))


def matrix_features(matrix: DataFrame, path: str) -> DataFrame:
    """(id, features) from a document-term matrix, written to ``path`` as Spark ML's sparse vectors.

    A vector is stored as its type, size, indices and values, so the rows need no conversion
    in Python and the vocabulary never leaves the executors.
    """
    sparse = F.struct(F.lit(0).cast("byte").alias("type"), "size", "indices", F.col("counts").alias("values"))
    matrix.select("id", sparse.alias("features")).write.mode("overwrite").parquet(path)
    return read_features(matrix.sparkSession, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """(id, features) as ``matrix_features`` wrote them."""
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(path)


def fit_lda(features: DataFrame, k: int = 5, seed: int = 1234, max_iter: int = 10) -> TopicModel:
    """Fit LDA (variational Bayes) with k topics and a fixed seed; every pass reads all documents."""
    if features.limit(1).count() == 0:
        raise ValueError("no document has a term; cannot fit a topic model")
    return fit_topics(features, k, seed, max_iter)


def topic_term_weights(model: TopicModel, vocab: DataFrame) -> DataFrame:
    """Long table of topic (from 1), term and beta; each topic's betas sum to 1.

    Only the model's matrix passes through the driver: it is stored, and tasks read its cells from there.
    """
    path = new_run_dir(vocab.sparkSession, "topic_matrix")
    model.weights().write.parquet(path)
    cells = vocab.sparkSession.read.parquet(path).select("index", F.posexplode("weights").alias("at", "beta"))
    return cells.join(vocab.select("index", F.col("word").alias("term")), "index").select(
        (F.col("at") + 1).cast("int").alias("topic"), "term", "beta")


def topic_top_terms(weights: DataFrame, n: int = 5) -> DataFrame:
    """Terms ranked 1..n per topic by beta; ties at the cut-off are kept."""
    require_columns(weights, "topic", "term", "beta")
    w = Window.partitionBy("topic").orderBy(F.col("beta").desc())
    return weights.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)


def topic_summary(weights: DataFrame, top: int = 10) -> DataFrame:
    """Per topic: vocabulary size, sum of weights and the top terms, highest first."""
    w = Window.partitionBy("topic").orderBy(F.col("beta").desc(), F.col("term").asc())
    ranked = weights.withColumn("_r", F.row_number().over(w))
    tops = ranked.where(F.col("_r") <= top).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t"))
    sums = weights.groupBy("topic").agg(F.count(F.lit(1)).cast("long").alias("terms"),
                                        F.sum("beta").alias("beta_sum"))
    return sums.join(tops, "topic").select("topic", "terms", "beta_sum",
                                           F.transform("_t", lambda x: x["term"]).alias("top_terms"))


def topic_mix(model: TopicModel, features: DataFrame) -> DataFrame:
    """Per document: topic proportions (topics 1..k) and the dominant topic (lowest on ties)."""
    return model.mix(features).select("id", "gamma", F.array_position("gamma", F.array_max("gamma")).cast("int").alias("dominant"))


def strongest_terms(model: TopicModel, n: int = 10) -> DataFrame:
    """topic (from 1), place (from 0) and vocabulary index of each topic's ``n`` strongest terms, and how many it has."""
    return model.describeTopics(maxTermsPerTopic=min(n, model.vocabSize())).select(
        (F.col("topic") + 1).cast("int").alias("topic"), F.size("termIndices").alias("n_terms"),
        F.posexplode("termIndices").alias("place", "index"))


def document_terms(spark: SparkSession, path: str) -> DataFrame:
    """(id, index) for each distinct term of each document, from what ``matrix_features`` wrote."""
    stored = spark.read.schema("id string, features struct<indices: array<int>>").parquet(path)
    return stored.select("id", F.explode("features.indices").alias("index"))


def topic_coherence(tops: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """How well each topic's strongest terms hang together in documents: k, topic and coherence.

    ``tops`` has k and the columns of ``strongest_terms``. Coherence sums ln((both + 1) / first) over all pairs of a topic's
    terms, first being the stronger one: ``first`` counts the documents with it, ``both`` those with both.
    """
    # A few terms per topic, whatever the size of the vocabulary.
    found = doc_terms.join(F.broadcast(tops), "index").groupBy("k", "topic", "n_terms", "id").agg(F.collect_list("place").alias("places"))
    pairs = found.select("k", "topic", "n_terms", "places", F.explode("places").alias("a")).select(
        "k", "topic", "n_terms", "a", F.explode(F.filter("places", lambda b: b >= F.col("a"))).alias("b"))
    counts = pairs.groupBy("k", "topic", "n_terms", "a", "b").agg(F.count(F.lit(1)).alias("docs"))
    # Pairs that never meet add ln(1) = 0; a term paired with itself counts its documents, once for every weaker term.
    part = F.when(F.col("a") < F.col("b"), F.log(F.col("docs") + 1.0)).otherwise(
        -(F.col("n_terms") - 1 - F.col("a")) * F.log(F.col("docs").cast("double")))
    return counts.groupBy("k", "topic").agg(F.sum(part).alias("coherence"))
