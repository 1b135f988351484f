"""Shared vector search utilities: vector validation, cogrouping shards with query blocks, and top-k tracking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, explode, lit, sequence, sqrt

from tilltape.llm.ragged import Ragged
from tilltape.operators.ranking import top_n
from tilltape.settings import shuffle_partitions

# Approximate number of item vectors (one shard) and queries (one block) that a task holds.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096

# Tolerance for matrix products, relative to the product of the norms. It is far above their actual rounding error.
ROUNDING_TOLERANCE = 1e-9

_PENDING_PAIRS = 1 << 19


def select_valid_vectors(
    df: DataFrame, id_column: str, vector: Column, max_norm: float
) -> DataFrame:
    """Return ``id``, ``vector`` and ``length`` (the L2 norm), deduplicated by id, keeping the vector that sorts first.

    A row is dropped if its id, vector or any component is null, or its norm is NaN or at least ``max_norm``.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    vectors = df.select(col(id_column).cast("long").alias("id"), vector.alias("vector"))
    valid = vectors.where(col("id").isNotNull() & (squared_norm < max_norm**2))
    return (
        valid.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", sqrt(squared_norm))
    )


def count_chunks(num_rows: int, chunk_size: int) -> int:
    return max(1, -(-num_rows // chunk_size))


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``count`` - 1."""
    return explode(sequence(lit(0).cast("long"), lit(count) - 1))


def search_tiles(
    queries: DataFrame,
    items: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run ``search_fn`` on each (``shard``, ``block``) tile, and merge the results into the top ``k`` per query."""
    # Tiles are small but expensive to process. An explicit partition count stops Spark coalescing them into few tasks.
    num_partitions = shuffle_partitions(items.sparkSession)
    query_tiles, item_tiles = (
        df.repartition(num_partitions, "shard", "block") for df in (queries, items)
    )
    tiles = query_tiles.groupBy("shard", "block").cogroup(
        item_tiles.groupBy("shard", "block")
    )
    candidates = tiles.applyInArrow(
        search_fn, f"query_id long, vec_id long, score {score_type}"
    )
    top_k = top_n(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert the ``vector`` column of each table to a matrix, zero-padded to a common width."""
    columns = [Ragged.of_lists(table["vector"]) for table in tables]
    width = max(column.lengths.max(initial=1) for column in columns)
    matrices = [
        np.zeros((len(column), width), column.values.dtype) for column in columns
    ]
    for matrix, column in zip(matrices, columns):
        matrix[np.arange(width) < column.lengths[:, None]] = column.values
    return matrices


class TopKTracker:
    """Tracks the top ``k`` items for each query in a tile.

    Candidate scores come from fast matrix products, whose rounding depends on batching, so they only set each query's
    pruning threshold, ``floor``. Pairs that stay above it are rescored component by component in the vectors' own
    dtype, so identical vectors tie exactly and the tie goes to the smaller id.
    """

    def __init__(self, queries: pa.Table, items: pa.Table, k: int):
        self.queries, self.items = to_matrices(queries, items)
        self.query_lengths = np.asarray(queries["length"])
        self.item_lengths = np.asarray(items["length"])
        self.floor = np.full(len(queries), -np.inf)
        self._query_ids = np.asarray(queries["id"])
        self._item_ids = np.asarray(items["id"])
        self._slack = (
            ROUNDING_TOLERANCE * self.query_lengths * self.item_lengths.max(initial=0)
        )
        self._best = np.full((len(queries), k), -np.inf)
        self._pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._pending = 0

    def offer(
        self, query_idx: np.ndarray, item_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add one row of scores per query, ignoring ``-inf``. ``item_idx`` gives the item per column or per cell."""
        scores[self._query_ids[query_idx, None] == self._item_ids[item_idx]] = -np.inf
        improved = np.flatnonzero(
            scores.max(axis=1, initial=-np.inf) >= self.floor[query_idx]
        )
        item_idx = np.broadcast_to(item_idx, scores.shape)
        query_idx = query_idx[improved]
        scores = scores[improved]
        k = self._best.shape[1]
        self._best[query_idx] = np.partition(
            np.hstack([self._best[query_idx], scores]), -k
        )[:, -k:]
        self.floor[query_idx] = np.maximum(
            self.floor[query_idx], self._best[query_idx, 0] - self._slack[query_idx]
        )

        rows, columns = np.nonzero(
            (scores >= self.floor[query_idx, None]) & (scores > -np.inf)
        )
        self._pairs.append(
            (query_idx[rows], item_idx[improved[rows], columns], scores[rows, columns])
        )
        self._pending += len(rows)
        if self._pending > _PENDING_PAIRS:
            self._pairs, self._pending = [self._verified()], 0

    def to_table(self) -> pa.Table:
        query_idx, item_idx, scores = self._verified()
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": self._item_ids[item_idx],
                "score": scores,
            }
        )

    def _verified(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore the candidates and return query index, item index and exact score for each query's top ``k``."""
        query_idx, item_idx, approx_scores = map(np.concatenate, zip(*self._pairs))
        is_candidate = approx_scores >= self.floor[query_idx]
        query_idx = query_idx[is_candidate]
        item_idx = item_idx[is_candidate]
        scores = np.zeros(len(query_idx), self.items.dtype)
        for query_components, item_components in zip(
            self.queries.T.copy(), self.items.T.copy()
        ):
            scores += query_components[query_idx] * item_components[item_idx]
        order = np.lexsort((self._item_ids[item_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self._best.shape[1]]
        return query_idx[top_k], item_idx[top_k], scores[top_k]
