"""Equi-joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, octet_length

from tilltape.functions.numbers import zero_if_null
from tilltape.operators.skew import HotKeys
from tilltape.settings import BROADCAST_BYTES, shuffle_partitions
from tilltape.workspace import materialize


def many_to_few_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join where ``right`` has few rows per key. ``how`` must be ``inner`` or a left join type."""
    return salted_join(left, right, HotKeys.find(left, keys), how)


def salted_join(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join by salting the hot keys of ``left`` and replicating their few ``right`` matches to every salt."""
    if not hot_keys:
        return left.join(right, list(hot_keys.keys), how)
    return (
        hot_keys.deal(left, "_salt")
        .join(hot_keys.repeat(right, "_salt"), [*hot_keys.keys, "_salt"], how)
        .drop("_salt")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join that salts both sides, splitting the matches of a hot key into tiles."""
    return tiled_join(left, right, *HotKeys.of_join(left, right, keys))


def tiled_join(
    left: DataFrame, right: DataFrame, hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Like ``many_to_many_join``, but with precomputed hot keys for each side."""
    spark = left.sparkSession
    keys = hot_left.keys
    salt_cols = []
    if hot_left:
        left = hot_left.deal(left, "_row")
        right = hot_left.repeat(right, "_row")
        salt_cols.append("_row")
    if hot_right:
        left = hot_right.repeat(left, "_column")
        right = hot_right.deal(right, "_column")
        salt_cols.append("_column")
    if salt_cols:
        # Tiles have small inputs but large outputs. An explicit partition count stops AQE from coalescing them.
        left = left.repartition(shuffle_partitions(spark), *keys, *salt_cols).hint(
            "merge"
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed row size in bytes, assuming a flat schema."""
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    return sum(
        (
            zero_if_null(octet_length(name))
            for name, dtype in df.dtypes
            if dtype in ("string", "binary")
        ),
        fixed_bytes,
    )


class LookupTable:
    """A lookup table with one row per key, materialized and measured once.

    Uses a broadcast join if its size is within the broadcast threshold, and a salted shuffle join otherwise.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        self.size, size_in_bytes = self.table.agg(
            count("*"), zero_if_null(F.sum(_row_bytes(table)))
        ).first()
        self.is_small = size_in_bytes <= BROADCAST_BYTES.of(table.sparkSession)

    def keyed_by(self, keys: Sequence[str]) -> LookupTable:
        """Return a copy that joins on a different unique key."""
        rekeyed = copy(self)
        rekeyed.keys = list(keys)
        return rekeyed

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to ``df``. Null keys never match."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return many_to_few_join(df, self.table.hint("merge"), self.keys, how)
