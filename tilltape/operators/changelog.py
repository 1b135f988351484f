"""Operators for reading a keyed changelog as a table. Map-side aggregation keeps hot keys cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by


def latest_per_key(
    changelog: DataFrame, keys: Sequence[str], order_col: str = "seq"
) -> DataFrame:
    """Return the full row with the highest ``order_col`` per key, preserving nulls, for batch or streaming input.

    Rows with the same key and ``order_col`` value must be identical.
    """
    latest_values = [
        max_by(column, order_col).alias(column)
        for column in changelog.columns
        if column not in keys
    ]
    return changelog.groupBy(*keys).agg(*latest_values).select(changelog.columns)


def mark_latest(changelog: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Flag the row with the highest ``seq`` per key. The join key is ``seq``, which has no skew."""
    latest = (
        changelog.groupBy(*keys)
        .agg(F.max("seq").alias("seq"))
        .select("seq", lit(True).alias(flag_col))
    )
    return changelog.join(latest, "seq", "left").fillna({flag_col: False})


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``, using null-safe equality."""
    right_keys = right.select(
        *(col(key).alias(f"_wanted_{key}") for key in keys)
    ).distinct()
    return left.join(
        right_keys,
        [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys],
        "left_semi",
    )
