"""Tests for nearest-neighbour search against brute-force inner products."""

import numpy as np
import pytest

from holdfast.llm.kd_tree import ProjectedTree, chi_square_quantile
from holdfast.llm.neighbours import Search, measure_recall, find_nearest_neighbours
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(pairs, vectors: np.ndarray, query_ids: np.ndarray, k: int) -> float:
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in zip(query_ids, top_k)
        for vec_id in neighbours
    }
    return len(expected & set(pairs)) / len(expected)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.99, 2) == pytest.approx(9.210, abs=1e-3)


def test_search_stops_early_with_high_recall_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(80, 48)).repeat(100, axis=0) + rng.normal(
        0, 0.15, (8000, 48)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = np.arange(0, 8000, 40)
    tree = ProjectedTree(np.arange(8000), vectors, projections=8, leaf_size=32, seed=0)
    top_k, verified_counts = tree.search(
        query_ids, vectors[query_ids], k=10, confidence=0.95
    )
    assert (
        recall(zip(query_ids[top_k.queries], top_k.ids), vectors, query_ids, 10) >= 0.95
    )
    assert verified_counts.mean() < 0.15 * len(vectors)


def test_duplicate_vectors_return_smallest_ids_across_leaves():
    ids = np.random.default_rng(4).permutation(500) - 250
    vectors = np.ones((500, 6))
    tree = ProjectedTree(ids, vectors, projections=4, leaf_size=8, seed=0)
    top_k, _ = tree.search(np.array([-249]), vectors[:1], k=4, confidence=0.95)
    assert top_k.ids.tolist() == [-250, -248, -247, -246]


def test_search_finds_largest_inner_products_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    config = Search(leaf_size=8, shard_rows=400, block_rows=30)
    actual = sorted(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, config
        ).collect()
    )

    vectors, query_ids = vectors.astype(float), np.arange(0, 1500, 20)
    assert [row[:2] for row in actual] == [
        (q, rank) for q in query_ids for rank in range(1, 21)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert (
        recall([(row.query_id, row.vec_id) for row in actual], vectors, query_ids, 20)
        >= 0.95
    )
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, np.nan],
        [1, -np.inf],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, 1]),
        (2, [2, 1]),
        (4, [-1, 0]),
        (None, [9, 9]),
    ]
    vectors_df = table(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    vectors_df = corpus.with_conflicting_columns(vectors_df)
    actual = find_nearest_neighbours(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"), vectors_df, 20
    )
    assert_same_rows(actual, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_measured_recall_matches_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 12)).astype(np.float32)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    low_recall_config = Search(0.05, projections=2, leaf_size=4)
    pairs = (
        find_nearest_neighbours(queries_df, vectors_df, 5, low_recall_config)
        .select("query_id", "vec_id")
        .collect()
    )
    expected = recall(pairs, vectors.astype(float), np.arange(0, 600, 20), 5)
    assert (
        measure_recall(queries_df, vectors_df, 5, low_recall_config)
        == pytest.approx(expected)
        and expected < 0.9
    )
    assert measure_recall(queries_df, vectors_df.limit(0), 5) is None
