"""Test the LSH forest against exhaustive inner product search."""

import numpy as np
import pyarrow as pa

from assaymill.llm.hash_forest import LSHForest, find_nearest_neighbours
from tests.llm.samples import collect_sorted_rows, table, with_conflicting_columns


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def test_recall_holds_across_shards_and_blocks_for_unnormalised_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.4, size=(3000, 1))
    vectors_df = embeddings(spark, list(enumerate(vectors)))
    queries_df = vectors_df.filter("vec_id % 30 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, 10, shard_bytes=2 << 20, block_queries=40
    )
    rows = collect_sorted_rows(neighbours_df)
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    expected = {
        (q, v) for q in range(0, 3000, 30) for v in np.argsort(-products[q])[:10]
    }
    assert [rank for _, rank, _, _ in rows] == list(range(1, 11)) * 100
    assert len(expected & {(q, v) for q, _, v, _ in rows}) >= 0.95 * len(expected)
    assert np.allclose([row[3] for row in rows], [products[r[0], r[2]] for r in rows])


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(200, 32))
    vectors = np.repeat(centres, 25, axis=0) + 0.2 * rng.normal(size=(5000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = LSHForest(vectors, 32, 0)
    (descent,) = forest.descend(vectors[:1])
    rows, n_scored = forest.ascend(descent, 10, 0.95, np.arange(5000) == 0)
    assert set(rows) < set(range(1, 25)) and n_scored < 100


def test_score_floor_prunes_search_in_shard_without_close_neighbours():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5001, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = LSHForest(vectors[1:], 128, 0)
    exclude_mask = np.zeros(5000, bool)
    (descent,) = forest.descend(vectors[:1])
    assert forest.ascend(descent, 10, 0.95, exclude_mask)[1] > 1500
    assert forest.ascend(descent, 10, 0.95, exclude_mask, floor=0.9)[1] < 50


def test_full_recall_search_scores_every_row_once():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8))
    queries = rng.normal(size=(20, 8))
    forest = LSHForest(vectors, 3, 0)
    exclude_mask = np.zeros(300, bool)
    for query, descent in zip(queries, forest.descend(queries), strict=True):
        rows, n_scored = forest.ascend(descent, 5, 1.0, exclude_mask)
        assert n_scored == 300
        assert list(rows) == list(np.argsort(-vectors @ query)[:5])


def test_recall_holds_for_clusters_spanning_many_shards(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(100, 32))
    vectors = np.repeat(centres, 12, axis=0) + 0.2 * rng.normal(size=(1200, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype("f4")
    types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    vectors_df = table(spark, list(enumerate(vectors)), **types)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    rows = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, queries_df, 10, shard_bytes=150_000)
    )
    products = vectors.astype("f8") @ vectors.astype("f8").T
    np.fill_diagonal(products, -np.inf)
    expected = {
        (q, v) for q in range(0, 1200, 20) for v in np.argsort(-products[q])[:10]
    }
    actual = {(q, v) for q, _, v, _ in rows}
    assert len(rows) == len(actual) == len(expected)
    assert len(expected & actual) >= 0.95 * len(expected)
    assert all(abs(score - products[q, v]) < 1e-12 for q, _, v, score in rows)


def test_duplicate_id_uses_first_vector_in_sort_order(spark):
    vectors_df = embeddings(spark, [(1, [2, 0]), (1, [1, 0]), (2, [5, 1]), (2, [3, 1])])
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df, 1)
    assert collect_sorted_rows(neighbours_df) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]


def test_handles_ties_invalid_vectors_and_too_few_candidates(spark):
    valid_rows = [(1, [1, 0]), (4, [2, 1]), (2, [2, 5]), (2, [2, 5]), (3, [-1, 0])]
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, nan],
        [-inf, 1],
        [1, inf],
        [1, 2, 3],
    ]
    vectors_df = with_conflicting_columns(
        embeddings(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
        )
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 3, -1.0),
    ]


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    vectors_df = embeddings(spark, [(n, [0.3, 0.1, 0.7]) for n in range(500)])
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, shard_bytes=200_000
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert find_nearest_neighbours(empty_df, single_row_df, 5).isEmpty()
    assert find_nearest_neighbours(single_row_df, empty_df, 5).isEmpty()
