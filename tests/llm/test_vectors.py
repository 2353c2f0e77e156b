"""Vector searches against brute force, with ties, copies and unusable vectors."""

import numpy as np
import pytest

from postlens.llm.norm_buckets import beside_bucket, bucket_candidates, exact_top_k, quantized_neighbours
from postlens.llm.proximity_graph import approximate_neighbours, nearest_rows

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 12)) * rng.uniform(0.2, 3, (600, 1))
    vectors[100:300] = vectors[100]
    return [(i, [float(np.float32(x)) for x in v], "other") for i, v in enumerate(vectors)]


ODD = [(1000, None, None), (1020, [1.0, None], None), (1040, [float("nan")], None), (1060, [float("inf")], None), (1080, [], None)]


def brute(rows, every, k, scale=None):
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    matrix = np.floor(matrix * scale) if scale else matrix
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = matrix @ matrix[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def by_query(found):
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_exact_top_k_equals_brute_force(spark, rows):
    found = by_query(quantized_neighbours(spark.createDataFrame(rows + ODD, SCHEMA), "vec_id", "embedding").collect())
    assert found == brute(rows, 50, 5, 256)


def test_first_bucket_is_searched_where_the_queries_lie(spark, rows, monkeypatch):
    met = []

    def spy(bucket, queries):
        met.append(beside_bucket(bucket, queries))
        return met[-1]

    monkeypatch.setattr("postlens.llm.norm_buckets.beside_bucket", spy)
    vectors = spark.createDataFrame([(i, v) for i, v, _ in rows], "vec_id long, vector array<double>")
    # 600 vectors in blocks of 2 queries: 6 partitions of queries.
    found = by_query(exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, bucket_rows=100, query_rows=2).collect())
    assert found.keys() == brute(rows, 50, 5).keys() and met[0].rdd.getNumPartitions() == 6


def test_coordinate_pruning_keeps_all_that_qualify():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 5))
    lengths = np.linalg.norm(matrix, axis=1)
    for query in rng.normal(size=(50, 5)):
        scores = matrix @ query
        for floor in np.sort(scores)[[-1, -5, -50, -500]]:
            assert set(np.flatnonzero(scores >= floor)) <= set(bucket_candidates(query, floor, matrix, lengths))


def test_graph_finds_nearly_all_neighbours(spark, rows):
    found = by_query(nearest_rows(spark.createDataFrame(rows + ODD, SCHEMA), "vec_id", "embedding").collect())
    wanted = brute(rows, 20, 20)
    assert found.keys() == wanted.keys()
    hits = [len({v for v, _ in found[q]} & {v for v, _ in wanted[q]}) / 20 for q in wanted]
    assert np.mean(hits) >= 0.95


def test_searches_over_many_shards_and_query_groups(spark, monkeypatch):
    monkeypatch.setattr("postlens.llm.vector_blocks.QUERIES_BESIDE", 30)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(1800, 8)) * rng.uniform(0.2, 3, (1800, 1)))]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    queries = vectors.where("vec_id % 20 = 0")
    wanted = brute(rows, 20, 10)
    exact = by_query(exact_top_k(vectors, queries, 10, bucket_rows=250, query_rows=16).collect())
    assert {q: [v for v, _ in found] for q, found in exact.items()} == {q: [v for v, _ in found] for q, found in wanted.items()}
    near = by_query(approximate_neighbours(vectors, queries, 10, shard_rows=300, query_rows=16).collect())
    assert np.mean([len({v for v, _ in near[q]} & {v for v, _ in wanted[q]}) / 10 for q in wanted]) >= 0.95


@pytest.mark.parametrize("search", [quantized_neighbours, nearest_rows])
def test_few_and_no_vectors(spark, search):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [2.0, 0.0], ""), (2, [2.0], "")], SCHEMA)
    assert [r.vec_id for r in sorted(search(few, "vec_id", "embedding").collect(), key=lambda r: r.rank)] == [1, 2]
    assert search(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").collect() == []
