"""Detect hot keys and split them across tasks to mitigate data skew.

Sampling only determines how keys are split. Every row is processed regardless of the sample, and
non-skewed keys are not split. The number of splits is capped at roughly ``MAX_SPLITS``, so the data
collected and broadcast here is bounded regardless of input size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tilltape.operators.search import with_upper_bound_index
from tilltape.settings import JOIN_KEY_ROWS, KEY_ROWS, shuffle_partitions

MAX_SPLITS = 16_384

# A key is hot when its row count exceeds this fraction of an average partition.
_HOT_KEY_FRACTION = 1 / 4

# Splits are hash-partitioned, which only balances the load if each partition receives many of them.
_SPLIT_FRACTION = 1 / 16

_SAMPLES_PER_SPLIT = 32
_SEED = 7


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Colliding keys are split the same way but are never merged."""
    return xxhash64(*keys)


def _samples_per_split(rows_per_split: int) -> int:
    return min(_SAMPLES_PER_SPLIT, rows_per_split)


def _estimate_sizes(
    dfs: Sequence[DataFrame], keys: Sequence[str], least: int
) -> list[dict[int | None, float]]:
    """Estimate row counts by key hash for each DataFrame's largest keys with more than ``least`` rows.

    The ``None`` entry holds the total row count. All inputs are sampled in one pass over the key columns.
    """
    fraction = _samples_per_split(least) / least
    hashed_dfs = (
        df.select(lit(side), _key_hash(keys)).toDF("side", "_hash")
        for side, df in enumerate(dfs)
    )
    sample_df = reduce(DataFrame.union, hashed_dfs).sample(fraction, _SEED)
    grouped = sample_df.groupingSets([["side", "_hash"], ["side"]], "side", "_hash")
    estimates_df = grouped.agg((F.count("*") / fraction).alias("rows")).where(
        col("rows") > least
    )
    top_keys = estimates_df.orderBy(desc("rows")).take(MAX_SPLITS)
    return [
        {key: count for key_side, key, count in top_keys if key_side == side}
        for side in range(len(dfs))
    ]


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys to split. ``pieces`` maps each key hash to its number of splits of about ``piece_rows`` rows."""

    keys: Sequence[str]
    piece_rows: int
    pieces: dict[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], least: int | None = None
    ) -> HotKeys:
        """Detect keys that would skew a shuffle: more than ``least`` rows and large relative to a partition."""
        spark = df.sparkSession
        least = least or KEY_ROWS.of(spark)
        (key_sizes,) = _estimate_sizes([df], keys, least)
        rows_per_partition = key_sizes.pop(None, 0) / shuffle_partitions(spark)
        hot_key_sizes = {
            key: size
            for key, size in key_sizes.items()
            if size > _HOT_KEY_FRACTION * rows_per_partition
        }
        return cls._cut(
            keys,
            hot_key_sizes,
            max(least, math.ceil(_SPLIT_FRACTION * rows_per_partition)),
        )

    @classmethod
    def of_join(
        cls,
        left_df: DataFrame,
        right_df: DataFrame,
        keys: Sequence[str],
        least: int = 0,
    ) -> list[HotKeys]:
        """Detect oversized keys on each side of a many-to-many join, regardless of their share of the input."""
        rows_per_split = max(least, JOIN_KEY_ROWS.of(left_df.sparkSession))
        return [
            cls._cut(
                keys,
                {key: size for key, size in key_sizes.items() if key is not None},
                rows_per_split,
            )
            for key_sizes in _estimate_sizes([left_df, right_df], keys, rows_per_split)
        ]

    @classmethod
    def _cut(
        cls, keys: Sequence[str], key_sizes: dict[int, float], rows_per_split: int
    ) -> HotKeys:
        rows_per_split = max(
            rows_per_split, math.ceil(sum(key_sizes.values()) / MAX_SPLITS)
        )
        num_splits = {
            key: math.ceil(size / rows_per_split)
            for key, size in key_sizes.items()
            if size > rows_per_split
        }
        return cls(keys, rows_per_split, num_splits)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def __or__(self, other: HotKeys) -> HotKeys:
        """Merge the hot keys of two tables by summing their split counts."""
        return HotKeys(
            self.keys, self.piece_rows, Counter(self.pieces) + Counter(other.pieces)
        )

    def deal(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Salt each row by hashing its ``seq``, or its content if that is absent, so retries are deterministic."""
        # Exclude doubles: a floating-point sum can differ in its last digits when recomputed.
        hash_cols = (
            ["seq"]
            if "seq" in df.columns
            else [name for name, dtype in df.dtypes if dtype != "double"]
        )
        salt = when(
            col("_pieces") > 1, pmod(xxhash64(*hash_cols), col("_pieces"))
        ).otherwise(0)
        return self._with_pieces(df).select(*df.columns, salt.alias(salt_col))

    def repeat(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = explode(sequence(lit(0), col("_pieces") - 1))
        return self._with_pieces(df).select(*df.columns, salts.alias(salt_col))

    def slice(
        self, df: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Assign each hot key's rows to numbered, contiguous ranges of ``order_by``; other keys get null."""
        sort_key = struct(*order_by)
        samples_per_split = _samples_per_split(self.piece_rows)
        hashed_df = df.select(
            _key_hash(self.keys).alias("_hash"), sort_key.alias("_cut")
        )
        bounds_df = (
            hashed_df.where(col("_hash").isin(list(self.pieces)))
            .sample(samples_per_split / self.piece_rows, _SEED)
            .withColumn(
                "_nth", row_number().over(Window.partitionBy("_hash").orderBy("_cut"))
            )
            .where(col("_nth") % samples_per_split == 0)
            .groupBy("_hash")
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )
        # Collect the boundaries to the driver so later passes and retries all use the same ranges.
        bounds_table = bounds_df.toArrow()
        max_length = pc.max(pc.list_value_length(bounds_table["_cuts"])).as_py() or 0
        joined_df = self._attach(
            df, df.sparkSession.createDataFrame(bounds_table, bounds_df.schema)
        )
        return with_upper_bound_index(
            joined_df, "_cuts", sort_key, max_length, output_col
        ).select(*df.columns, output_col)

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        split_counts = pa.table(
            {"_hash": list(self.pieces), "_pieces": list(self.pieces.values())}
        )
        return self._attach(df, df.sparkSession.createDataFrame(split_counts)).fillna(
            {"_pieces": 1}
        )

    def _attach(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(lookup_df), _key_hash(self.keys) == col("_hash"), "left"
        )
