"""Approximate maximum inner product search, with a vantage-point tree per shard (after Yianilos, SODA 1993).

An extra coordinate lifts a shard's vectors onto the unit sphere, where a larger inner product with the query means a
smaller distance, so branches can be pruned by the triangle inequality. Each tree is stored implicitly in row order: a
node is a contiguous range with its vantage point first, then the nearer half of the rest, then the farther half.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, try_divide, xxhash64

from tilltape.llm.frames import stored
from tilltape.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    TopKTracker,
    explode_range,
    count_chunks,
    search_tiles,
    to_matrices,
    select_valid_vectors,
)

LEAF_ROWS = 64

# Inner products cannot overflow for vectors with norms below this limit.
MAX_NORM = 1e150

# Allows for rounding error in distances, which is large for distances near 0.
_DISTANCE_TOLERANCE = 1e-6

# Number of queries per tile that are also searched exactly, to measure the recall lost to relaxation.
_PROBE_ROWS = 64


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = select_valid_vectors(
        df, id_column, col(vector_column).cast("array<double>"), MAX_NORM
    )
    return stored(vectors.where(col("length") > 0))


def build_forest(
    items: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Build the index: each item with its ``shard``, its tree ``position`` and, for a vantage point, a ``radius``.

    The index is an ordinary table that can be written and searched later. Items are hash-partitioned by id, so
    duplicate vectors spread across all shards. A row is dropped if its id is null, or its vector is null, zero, or has
    a null or non-finite component. Rows are deduplicated by id, and other columns are ignored.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        order, radii = _build_tree(
            _lift_to_unit_sphere(*to_matrices(shard), np.asarray(shard["length"])),
            leaf_rows,
        )
        tree = shard.take(order).append_column(
            "position", pa.array(np.arange(len(order)))
        )
        return tree.append_column("radius", pa.array(radii, mask=np.isnan(radii)))

    vectors = _prepare_vectors(items, id_column, vector_column)
    sharded = vectors.withColumn(
        "shard", pmod(xxhash64("id"), lit(count_chunks(vectors.count(), shard_rows)))
    )
    schema = "id long, vector array<double>, length double, shard long, position long, radius double"
    return stored(sharded.groupBy("shard").applyInArrow(index_shard, schema))


def search_forest(
    forest: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    min_recall: float = 0.0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products found per query.

    A branch is pruned if ``relaxation`` times its distance lower bound exceeds the k-th best distance so far. At 1 the
    search is exact; higher values trade ``recall`` for speed. Scores are always double-precision inner products of the
    original vectors. The item with the query's own id is excluded, ties go to the smaller id, and a query with fewer
    than ``k`` candidates returns them all. Queries are filtered the same way as items, and vectors with fewer
    dimensions are zero-padded. The result is empty if either input is empty.

    The part of a distance caused by differing norms is never relaxed. Recall loss still depends on the data, so
    ``min_recall`` lowers the relaxation for each shard and block, down to 1 if necessary, until a sample of the
    block's queries reaches that recall against its exact neighbours in the shard.
    """
    if relaxation < 1:
        raise ValueError("the relaxation must be 1 or more")

    def search_shard(tile_queries: pa.Table, shard: pa.Table) -> pa.Table:
        tree = shard.sort_by("position")
        tracker = TopKTracker(tile_queries, tree, k)
        if len(tree) and len(tile_queries):
            radii = np.asarray(tree["radius"].fill_null(np.nan))
            search_tree(
                tracker,
                radii,
                _calibrate_relaxation(
                    tile_queries, tree, radii, k, relaxation, min_recall
                ),
            )
        return tracker.to_table()

    vectors = _prepare_vectors(queries, id_column, vector_column)
    num_blocks = count_chunks(vectors.count(), block_rows)
    max_shard = forest.agg(F.max("shard")).first()[0] or 0
    tiled = vectors.withColumns(
        {
            "block": pmod(xxhash64("id"), lit(num_blocks)),
            "shard": explode_range(max_shard + 1),
        }
    )
    return search_tiles(
        tiled,
        forest.withColumn("block", explode_range(num_blocks)),
        search_shard,
        k,
        "double",
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    ratio = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(try_divide(count("hit"), count("*")))
        .first()[0]
    )
    return 1.0 if ratio is None else ratio


def _calibrate_relaxation(
    queries: pa.Table,
    tree: pa.Table,
    radii: np.ndarray,
    k: int,
    relaxation: float,
    min_recall: float,
) -> float:
    """Return the first of ``relaxation``, its square root, its fourth root and 1 to meet ``min_recall`` on a sample."""
    if relaxation == 1 or min_recall <= 0:
        return relaxation
    if len(queries) <= _PROBE_ROWS:
        return 1.0
    sample = queries.sort_by("id").take(
        np.random.default_rng(0).choice(len(queries), _PROBE_ROWS, replace=False)
    )

    def search_sample(factor: float) -> list[tuple[int, int]]:
        tracker = TopKTracker(sample, tree, k)
        search_tree(tracker, radii, factor)
        top_k = tracker.to_table()
        return list(zip(top_k["query_id"].to_pylist(), top_k["vec_id"].to_pylist()))

    exact = search_sample(1.0)
    ranks = [
        rank
        for _, group in groupby(query_id for query_id, _ in exact)
        for rank, _ in enumerate(group)
    ]
    for factor in (relaxation, relaxation**0.5, relaxation**0.25):
        retrieved = set(search_sample(factor))
        hits = np.bincount(ranks, [pair in retrieved for pair in exact])
        # The merge across shards may keep only a shard's top few results, so the recall target must hold at every rank.
        if np.all(hits.cumsum() >= min_recall * np.bincount(ranks).cumsum()):
            return factor
    return 1.0


def _lift_to_unit_sphere(items: np.ndarray, norms: np.ndarray) -> np.ndarray:
    max_norm = norms.max()
    return np.column_stack([items / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)])


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def _build_tree(points: np.ndarray, leaf_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in tree order, and each vantage point's radius (median distance) by position."""
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > max(leaf_rows, 1):
            # Pick the point farthest from the parent's vantage point: distances vary most from a boundary point.
            vantage = order[end - 1]
            others = order[start : end - 1].copy()
            distances = _cosine_to_euclidean(points[others] @ points[vantage])
            nearest_first = np.argsort(distances, kind="stable")
            order[start], order[start + 1 : end] = vantage, others[nearest_first]
            inner, outer = _child_ranges(start, end)
            radii[start] = distances[nearest_first[outer[0] - inner[0]]]
            stack += [inner, outer]
    return order, radii


def _relax_lower_bounds(
    lower_bounds: np.ndarray, relaxation: float, norm_ratio: float
) -> np.ndarray:
    """Scale up a branch's distance lower bounds. ``norm_ratio`` is its largest norm divided by the shard's largest.

    Lifting puts a low-norm vector far from even a query in the same direction. That offset does not indicate a poor
    match, so only the distance in excess of it is scaled.
    """
    return lower_bounds + (relaxation - 1) * np.maximum(
        lower_bounds - _cosine_to_euclidean(norm_ratio), 0
    )


def search_tree(tracker: TopKTracker, radii: np.ndarray, relaxation: float) -> None:
    """Search the tree for all queries in one batch: descend to each query's leaf, then visit the unpruned branches."""
    queries, items = tracker.queries, tracker.items
    max_norm = tracker.item_lengths.max()
    scale = tracker.query_lengths * max_norm
    norm_ratios = tracker.item_lengths / max_norm
    # Per-query state at a node: row index, whether the node is on the path to its leaf, and a distance lower bound.
    root_state = (
        np.arange(len(queries)),
        np.ones(len(queries), bool),
        np.zeros(len(queries)),
    )
    for first_pass in (True, False):
        stack = [((0, len(items)), *root_state)]
        while stack:
            (start, end), rows, on_path, bounds = stack.pop()
            relaxed = _relax_lower_bounds(
                bounds, relaxation, norm_ratios[start:end].max(initial=0)
            )
            is_active = (
                on_path
                if first_pass
                else relaxed <= _cosine_to_euclidean(tracker.floor[rows] / scale[rows])
            )
            rows = rows[is_active]
            on_path = on_path[is_active]
            bounds = bounds[is_active]
            if start == end or not len(rows):
                continue
            is_new = on_path == first_pass
            if np.isnan(radii[start]):
                tracker.offer(
                    rows[is_new],
                    np.arange(start, end),
                    queries[rows[is_new]] @ items[start:end].T,
                )
                continue
            scores = queries[rows] @ items[start]
            tracker.offer(rows[is_new], np.array([start]), scores[is_new, None])
            margin = _cosine_to_euclidean(scores / scale[rows]) - radii[start]
            inner, outer = _child_ranges(start, end)
            stack.append(
                (
                    outer,
                    rows,
                    on_path & (margin >= 0),
                    np.maximum(bounds, -margin - _DISTANCE_TOLERANCE),
                )
            )
            stack.append(
                (
                    inner,
                    rows,
                    on_path & (margin < 0),
                    np.maximum(bounds, margin - _DISTANCE_TOLERANCE),
                )
            )
