"""Tests for exact and approximate vector search, checked against brute-force inner products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, run_sql, collect_tuples
from tilltape.llm import vectors
from tilltape.llm.norm_buckets import quantize, scan_buckets, top_k_inner_products
from tilltape.llm.queries import (
    RELAXATION,
    approximate_neighbours,
    exact_neighbours,
    read_corpus_table,
)
from tilltape.llm.vantage_trees import build_forest, recall, search_forest, search_tree
from tilltape.statements import load_statement

INTEGERS = "vec_id long, embedding array<long>"
REALS = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (904, [1e300]),
    (None, [1.0]),
]


class CountingTopKTracker(vectors.TopKTracker):
    products = 0

    def offer(self, queries, items, scores):
        self.products += np.isfinite(scores).sum()
        super().offer(queries, items, scores)


def brute_force_top_k(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        inner_products = {
            item_id: np.cumsum([0, *(a * b for a, b in zip(query, item))])[-1].item()
            for item_id, item in items
        }
        ranked = sorted(
            (-score, item_id)
            for item_id, score in inner_products.items()
            if item_id != query_id
        )
        results += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_vector_table(matrix: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "id": np.arange(len(matrix)),
            "vector": matrix.tolist(),
            "length": np.linalg.norm(matrix, axis=1),
        }
    )


def assert_exact_top_k(
    tracker: vectors.TopKTracker, matrix: np.ndarray, num_queries: int, k: int
) -> None:
    scores = (matrix[:num_queries] @ matrix.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    assert (
        tracker.to_table()["vec_id"].to_pylist()
        == np.argsort(-scores, kind="stable")[:, :k].ravel().tolist()
    )


@pytest.mark.parametrize(
    ("width", "spread"), [(24, 1.0), (2, 0.0)], ids=["by_length", "by_coordinate"]
)
def test_bucket_pruning_preserves_exact_top_k(width, spread):
    rng = np.random.default_rng(width)
    directions = rng.normal(size=(8000, width))
    norms = 5000 * rng.lognormal(0, spread, (8000, 1))
    matrix = (
        directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms
    ).astype(np.int64)
    tracker = CountingTopKTracker(
        make_vector_table(matrix[:50]),
        make_vector_table(matrix).sort_by([("length", "descending")]),
        5,
    )
    scan_buckets(tracker)
    assert_exact_top_k(tracker, matrix, 50, 5)
    assert tracker.products < 0.2 * 50 * len(matrix)


def test_ties_are_broken_by_id_when_pending_buffer_overflows(monkeypatch):
    monkeypatch.setattr(vectors, "_PENDING_PAIRS", 100)
    matrix = np.random.default_rng(0).integers(-1, 2, (3000, 2))
    smallest_ids_last = make_vector_table(matrix).sort_by(
        [("length", "descending"), ("id", "descending")]
    )
    tracker = vectors.TopKTracker(make_vector_table(matrix[:40]), smallest_ids_last, 7)
    scan_buckets(tracker)
    assert_exact_top_k(tracker, matrix, 40, 7)


def test_top_k_inner_products_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = (
        (rng.normal(1, 1, (1500, 3)) * rng.lognormal(2, 1.5, (1500, 1)))
        .astype(int)
        .tolist()
    )
    # Zero, empty, opposite-direction and higher-dimensional vectors, plus some whose scores tie in double precision.
    edge_cases = [
        [0, 0, 0],
        [],
        [-5, -5, -5],
        [1, 2, 3, 4],
        [0, 0, 0, 2**30, 1],
        [0, 0, 0, 2**30, 2],
        [0, 0, 0, 2**30, 3],
    ]
    items = list(enumerate([*edge_cases, *matrix, *matrix[:50]]))
    items_df = with_conflicting_columns(
        table(spark, INTEGERS, items + items[:20]),
        "id",
        "vector",
        "length",
        "shard",
        "score",
    )
    result_df = top_k_inner_products(
        items_df.where("vec_id < 30"), items_df, 4, shard_rows=100, block_rows=12
    )
    assert collect_tuples(result_df) == brute_force_top_k(items[:30], items, 4)


def test_quantize_rounds_down_and_invalid_vectors_are_excluded(spark):
    raw_df = table(
        spark, REALS, [(1, [0.999, -0.001]), (2, [-1.0, 0.5]), *INVALID_VECTORS]
    )
    items_df = raw_df.select("vec_id", quantize("embedding").alias("embedding"))
    assert collect_tuples(top_k_inner_products(items_df, items_df, 5)) == [
        (1, 1, 2, -255 * 256 - 128),
        (2, 1, 1, -255 * 256 - 128),
    ]
    assert (
        top_k_inner_products(items_df.limit(0), items_df, 5).isEmpty()
        and top_k_inner_products(items_df, items_df.limit(0), 5).isEmpty()
    )


def test_forest_search_is_exact_without_relaxation(spark):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(900, 3)) * rng.lognormal(0, 0.3, (900, 1))).tolist()
    items = list(enumerate([[2.0], [1.0, 1.0, 1.0, 1.0], *matrix, *[matrix[0]] * 450]))
    rows = [
        *items,
        *items[:9],
        (-1, [0.0, 0.0]),
        (-2, []),
        *((vec_id and -vec_id, vector) for vec_id, vector in INVALID_VECTORS),
    ]
    items_df = with_conflicting_columns(
        table(spark, REALS, rows), "id", "shard", "position", "radius", "block"
    )
    forest_df = build_forest(items_df, shard_rows=400, leaf_rows=4)
    queries_df = items_df.where("vec_id < 25")
    exact_df = search_forest(forest_df, queries_df, 6, block_rows=10)
    assert forest_df.count() == len(items)
    assert collect_tuples(exact_df) == brute_force_top_k(items[:25], items, 6)
    approximate_df = search_forest(forest_df, queries_df, 6, relaxation=1000)
    assert (
        approximate_df.count() == 25 * 6 and 0.2 < recall(approximate_df, exact_df) < 1
    )


def test_relaxation_reduces_inner_product_count(spark):
    matrix = np.random.default_rng(3).normal(size=(4000, 5))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    tree = (
        build_forest(table(spark, REALS, enumerate(matrix.tolist())), leaf_rows=16)
        .toArrow()
        .sort_by("position")
    )
    exact, relaxed = (
        CountingTopKTracker(make_vector_table(matrix[:40]), tree, 3) for _ in range(2)
    )
    for tracker, relaxation in ((exact, 1), (relaxed, 3)):
        search_tree(tracker, np.asarray(tree["radius"].fill_null(np.nan)), relaxation)
    assert_exact_top_k(exact, matrix, 40, 3)
    assert 1.5 * relaxed.products < exact.products < 0.25 * 40 * len(matrix)


def random_unit_vectors(num_vectors: int, dim: int) -> np.ndarray:
    matrix = np.random.default_rng(dim).normal(size=(num_vectors, dim))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def recall_at_20(retrieved_pairs: list[tuple], matrix: np.ndarray) -> float:
    """Compute recall@20 for (query, item) pairs, using every 20th row as a query."""
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, item)
        for query in range(0, len(matrix), 20)
        for item in np.argsort(-scores[query])[:20].tolist()
    }
    return len(ground_truth.intersection(retrieved_pairs)) / len(ground_truth)


@pytest.mark.parametrize(
    "lengths",
    [np.r_[np.ones(1999), 1.5], np.random.default_rng(4).lognormal(0, 0.3, 2000)],
    ids=["one_long", "lognormal"],
)
def test_relaxed_search_maintains_recall_with_varying_norms(spark, lengths):
    matrix = random_unit_vectors(2000, 64) * lengths[:, None]
    items_df = table(spark, REALS, enumerate(matrix.tolist()))
    result_df = search_forest(
        build_forest(items_df), items_df.where("vec_id % 20 = 0"), 20, RELAXATION
    )
    assert recall_at_20(collect_tuples(result_df, "query_id", "vec_id"), matrix) >= 0.99


def test_approximate_neighbours_reduces_relaxation_to_maintain_recall(spark, tmp_path):
    matrix = random_unit_vectors(3000, 8)
    pq.write_table(
        make_vector_table(matrix).rename_columns(["vec_id", "embedding", "length"]),
        tmp_path / "embeddings.parquet",
    )
    result_df = approximate_neighbours(spark, str(tmp_path))
    assert recall_at_20(collect_tuples(result_df, "query_id", "vec_id"), matrix) >= 0.9


def test_forest_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    items_df = table(spark, REALS, [(1, [1.0]), (2, [-2.0])])
    forest_df = build_forest(items_df)
    assert collect_tuples(search_forest(forest_df, items_df, 20, relaxation=9)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert search_forest(forest_df, items_df.limit(0), 3).isEmpty()
    assert search_forest(build_forest(items_df.limit(0)), items_df, 3).isEmpty()


def test_exact_neighbours_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        exact_neighbours(spark, medium_data),
        run_sql(load_statement("exact_neighbours"), medium_data),
    )


def test_approximate_neighbours_reaches_90_percent_recall_with_exact_scores(
    spark, medium_data
):
    items = collect_tuples(
        read_corpus_table(spark, medium_data, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_top_k(
        [item for item in items if item[0] % 20 == 0], items, 20
    )
    actual = collect_tuples(
        approximate_neighbours(spark, medium_data), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected)
    assert len(
        set(actual) & {(query, item, score) for query, _, item, score in expected}
    ) >= 0.9 * len(expected)
