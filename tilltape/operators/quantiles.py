"""Exact quantiles per group, without collecting a group's values in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tilltape.operators.history import KeyedWindow, key_total, running_sum
from tilltape.workspace import materialize


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts per group and distinct value, to be aggregated with ``percentile``.

    ``occurrences`` is the value's row count, ``at_or_below`` is the group's cumulative count of
    non-null values, and ``known`` is the group's total count of non-null values.
    """
    counts = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("occurrences"))
    )
    non_null_count = when(col(value_col).isNotNull(), col("occurrences"))
    return (
        KeyedWindow.of(counts, keys, [value_col])
        .add(at_or_below=running_sum(non_null_count), known=key_total(non_null_count))
        .rows
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate the output of ``compute_cumulative_counts`` into a nearest-rank percentile.

    This is the smallest value with at least ``percent`` percent of the non-null values at or below it.
    """
    return F.min(
        when(col("at_or_below") * 100 >= col("known") * percent, col(value_col))
    )
