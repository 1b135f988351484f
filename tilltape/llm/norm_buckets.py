"""Exact top-k inner product search using norm buckets (based on Teflioudi et al., SIGMOD 2015).

An inner product is the product of two norms and a cosine. Dividing a query's current k-th best score by its norm and a
bucket's maximum norm gives the minimum cosine for a candidate in that bucket. If it exceeds 1, the bucket is skipped.
Otherwise the bucket is pruned by norm or by coordinate, whichever is cheaper, and the remaining candidates are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    floor,
    inline,
    lit,
    log,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tilltape.llm.frames import stored
from tilltape.llm.tasks import broadcast_model, iter_slices
from tilltape.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    TopKTracker,
    explode_range,
    count_chunks,
    search_tiles,
    select_valid_vectors,
)

# Inner products of vectors with norms below this limit fit in a long.
MAX_NORM = 3e9

# Norms within a shard differ by less than this factor. Each task splits its shard into cache-sized buckets.
_SHARD_SPREAD = 2.0
_BUCKET_ROWS = 512

# The highest-norm vectors are searched first to give each query a score lower bound. This caps the broadcast size.
_SEED_ROWS = 1024

# Approximate cost of multiplying non-contiguous vectors relative to contiguous ones.
_SCATTER_COST = 16

# Tolerance for rounding error in an angle, which is large when its cosine is near 1.
_ANGLE_TOLERANCE = 1e-6


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is not finite or the result would overflow a long."""
    return transform(
        vector,
        lambda x: when(
            F.abs(x.cast("double")) < 2.0**62 / scale, floor(x.cast("double") * scale)
        ),
    )


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` integer inner products.

    The item with the query's own id is excluded, ties go to the smaller id, and a query with fewer than ``k`` candidates
    returns them all. Rows are dropped if the id, vector or any component is null, or the norm is at least ``MAX_NORM``.
    Duplicate ids count once. Zero or empty vectors score 0, and shorter vectors are zero-padded. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    queries, items = (
        stored(
            select_valid_vectors(
                df, id_column, col(vector_column).cast("array<long>"), MAX_NORM
            )
        )
        for df in (queries, items)
    )
    n_blocks = count_chunks(queries.count(), block_rows)
    query_blocks = stored(
        _with_score_lower_bounds(queries, items, k).withColumn(
            "block", pmod(xxhash64("id"), lit(n_blocks))
        )
    )
    sharded_items, bands = _shard_by_norm(items, shard_rows)

    # Route each query only to bands that can reach its score lower bound. Bands with no queries are not read.
    query_bands = query_blocks.select("*", inline(bands)).where(
        col("length") * col("longest") >= col("floor")
    )
    query_shards = query_bands.withColumn("part", explode_range(col("parts")))
    candidates = sharded_items.where(
        col("shard.band").isin(query_bands.agg(collect_set("band")).first()[0])
    )

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        tracker = TopKTracker(
            tile_queries, tile_items.sort_by([("length", "descending")]), k
        )
        tracker.floor[:] = tile_queries["floor"]
        scan_buckets(tracker)
        return tracker.to_table()

    query_blocks = query_shards.select(
        struct("band", "part").alias("shard"), *query_blocks.columns
    )
    return search_tiles(
        query_blocks,
        candidates.withColumn("block", explode_range(n_blocks)),
        search_tile,
        k,
        "long",
    )


def _shard_by_norm(items: DataFrame, shard_rows: int) -> tuple[DataFrame, Column]:
    """Assign each item a ``shard``: its norm ``band`` and a hash partition, ``part``. Also return the array of bands.

    Integer vector norms are either 0 or between 1 and ``MAX_NORM``, so there are at most 33 bands.
    """
    banded = items.withColumn(
        "band", coalesce(floor(log(_SHARD_SPREAD, "length")), lit(-1))
    )
    band_stats = (
        banded.groupBy("band")
        .agg(ceil(count("*") / shard_rows), F.max("length"))
        .collect()
    )
    band_literals = array(*(struct(*map(lit, band)) for band in band_stats))
    bands = band_literals.cast(
        "array<struct<band: long, parts: long, longest: double>>"
    )
    n_parts = F.filter(bands, lambda band: band["band"] == col("band"))[0]["parts"]
    shard = struct("band", pmod(xxhash64("id"), n_parts).alias("part"))
    return banded.select(*items.columns, shard.alias("shard")), bands


def _with_score_lower_bounds(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, a lower bound on each query's top ``k`` scores, computed from only the highest-norm items."""
    seed_items = broadcast_model(
        items.sparkSession,
        items.orderBy(desc("length"), "id").limit(_SEED_ROWS).toArrow(),
    )

    def add_lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["vector"])
        ):
            tracker = TopKTracker(pa.table(chunk), seed_items.value, k)
            scan_buckets(tracker)
            yield chunk.append_column("floor", pa.array(tracker.floor))

    return queries.mapInArrow(
        add_lower_bounds, "id long, vector array<long>, length double, floor double"
    )


def scan_buckets(tracker: TopKTracker) -> None:
    """Update the tracker with every inner product that may be in the top k. Items must be sorted by descending norm."""
    queries = tracker.queries.astype(float)
    items = tracker.items.astype(float)
    focus_axes = np.abs(queries).argmax(axis=1)
    focus_angles = _compute_angles(
        queries[np.arange(len(queries)), focus_axes], tracker.query_lengths
    )
    for start in range(0, len(items), _BUCKET_ROWS):
        bucket = items[start : start + _BUCKET_ROWS]
        norms = tracker.item_lengths[start : start + _BUCKET_ROWS]
        active = np.flatnonzero(tracker.query_lengths * norms[0] >= tracker.floor)
        if not len(active):
            break
        min_score = tracker.floor[active]
        query_norms = tracker.query_lengths[active]
        min_norm = np.divide(
            min_score, query_norms, out=np.zeros(len(active)), where=min_score > 0
        )
        n_norm_candidates = np.searchsorted(-norms, -min_norm, "right")
        max_angle = (
            np.where(min_score > 0, _compute_angles(min_norm, norms[0]), np.pi)
            + _ANGLE_TOLERANCE
        )
        angle_bounds = (
            focus_angles[active] - max_angle,
            focus_angles[active] + max_angle,
        )
        angle_order, offsets, n_angle_candidates = _coordinate_ranges(
            bucket, norms, focus_axes[active], *angle_bounds
        )

        prune_by_norm = n_angle_candidates * _SCATTER_COST >= n_norm_candidates
        rows = active[prune_by_norm]
        prefix_size = n_norm_candidates[prune_by_norm].max(initial=0)
        tracker.offer(
            rows, start + np.arange(prefix_size), queries[rows] @ bucket[:prefix_size].T
        )

        rows = active[~prune_by_norm]
        steps = np.arange(n_angle_candidates[~prune_by_norm].max(initial=0))
        item_idx = angle_order[
            focus_axes[rows, None],
            np.minimum(offsets[~prune_by_norm, None] + steps, len(bucket) - 1),
        ]
        scores = np.full(item_idx.shape, -np.inf)
        for step in steps:
            is_candidate = step < n_angle_candidates[~prune_by_norm]
            scores[is_candidate, step] = np.vecdot(
                queries[rows[is_candidate]], bucket[item_idx[is_candidate, step]]
            )
        tracker.offer(rows, start + item_idx, scores)


def _coordinate_ranges(
    bucket: np.ndarray,
    norms: np.ndarray,
    focus_axes: np.ndarray,
    min_angles: np.ndarray,
    max_angles: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket's sort order by angle to each focus axis, and each query's candidate offset and count in it.

    If a vector is within a given angle of the query, their angles to any axis differ by at most that amount.
    """
    angle_order = np.zeros(bucket.shape[::-1], np.int64)
    starts = np.zeros(len(focus_axes), np.int64)
    ends = np.zeros(len(focus_axes), np.int64)
    for axis in np.unique(focus_axes):
        angles = _compute_angles(bucket[:, axis], norms)
        query_mask = focus_axes == axis
        angle_order[axis] = np.argsort(angles)
        starts[query_mask] = np.searchsorted(
            angles, min_angles[query_mask], "left", angle_order[axis]
        )
        ends[query_mask] = np.searchsorted(
            angles, max_angles[query_mask], "right", angle_order[axis]
        )
    return angle_order, starts, ends - starts


def _compute_angles(projections: np.ndarray, norms: np.ndarray | float) -> np.ndarray:
    """Return arccos(projections / norms). Norms are clamped to at least 1, as no integer vector's is between 0 and 1."""
    return np.arccos(np.clip(projections / np.maximum(norms, 1), -1, 1))
