import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from wickline.llm.corpus import read_table
from wickline.llm.prefix_forest import Forest, build_index, search
from wickline.llm.queries import nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_stride, k):
    vectors = np.array(vectors, np.float32).astype(float)
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def compute_recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert len(actual) == len(scores)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )
    return len(hits) / len(scores)


def search_forest(forest, query, query_id, floor=-math.inf):
    [candidates], num_scored = forest.contenders(
        query[None], np.array([query_id]), np.array([floor]), 10, 0.95
    )
    return forest.best_among(candidates, query, 10)[0], num_scored


def test_recall_on_large_sample(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    vectors = [
        row.embedding
        for row in read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    ]
    assert (
        compute_recall(
            nearest_neighbours(spark, data_dir).collect(),
            brute_force_knn(vectors, 20, 20),
        )
        >= 0.95
    )


def test_sharded_block_search_handles_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.lognormal(size=(1500, 1))
    vectors[::3] = 4 * rng.normal(size=16)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_rows=400)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = list(brute_force_knn(vectors, 20, 10))
    assert (
        compute_recall(search(index, queries_df, 10, block_rows=30).collect(), expected)
        >= 0.9
    )
    exact_results = search(index, queries_df, 10, recall=1, block_rows=30).collect()
    assert sorted(row[:3] for row in exact_results) == [row[:3] for row in expected]


def test_finds_close_neighbours_with_few_candidates():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 32)).repeat(40, axis=0) + 0.2 * rng.normal(
        size=(8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, num_scored = search_forest(
        Forest.build(np.arange(8000), vectors, 64, 0), vectors[0], 0
    )
    assert list(ids) == [row[2] for row in brute_force_knn(vectors, 8000, 10)]
    assert num_scored < 100


def test_cross_shard_score_floor_prunes_shard_without_close_neighbours():
    vectors = np.random.default_rng(3).normal(size=(8001, 32))
    query, *shard_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.build(np.arange(8000), np.array(shard_vectors), 64, 0)
    _, num_scored_without_floor = search_forest(forest, query, -1)
    ids, num_scored = search_forest(forest, query, -1, floor=0.9)
    assert not len(ids)
    assert num_scored < 100 and num_scored_without_floor > 2000


def test_batch_search_matches_single_query_search():
    vectors = np.random.default_rng(5).normal(size=(4000, 32))
    forest = Forest.build(np.arange(4000), vectors, 64, 0)
    query_ids = np.arange(32)
    batch_candidates, _ = forest.contenders(
        vectors[query_ids], query_ids, np.full(32, -math.inf), 10, 0.95
    )
    for query_id, candidates in zip(query_ids, batch_candidates):
        expected_ids, _ = search_forest(forest, vectors[query_id], query_id)
        assert list(forest.best_among(candidates, vectors[query_id], 10)[0]) == list(
            expected_ids
        )


def test_ranking_is_exact_for_score_differences_below_float32_precision():
    vectors = 1 + 1e-10 * np.random.default_rng(6).normal(size=(500, 8))
    ids, _ = search_forest(Forest.build(np.arange(500), vectors, 64, 0), np.ones(8), -1)
    assert list(ids) == list(np.argsort(-vectors.sum(axis=1))[:10])


def test_recall_when_clusters_span_more_than_k_shards(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(50, 32)).repeat(40, axis=0) + 0.2 * rng.normal(
        size=(2000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = search(
        build_index(vectors_df, shard_rows=100),
        vectors_df.filter("vec_id % 20 = 0"),
        10,
    ).collect()
    assert compute_recall(actual, brute_force_knn(vectors, 20, 10)) >= 0.95


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 5.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [3.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 4)], VECTOR_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("own") for name in ("shard", "score", "rank")}
    )
    actual = (
        search(
            build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2, 3)"), 20
        )
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -2.0)]
    assert search(build_index(vectors_df.limit(0)), vectors_df, 20).count() == 0
