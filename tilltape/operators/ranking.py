"""Top-N per group and global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
)

from tilltape.operators.history import KeyedWindow, running_sum

LEADERBOARD_SIZE = 5


def top_n(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Filtering directly on the window lets Spark keep only ``n`` rows per group in each map
    task, so even a very large group shuffles little data.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def concat_by_rank(entry: Column, separator: str) -> Column:
    """Aggregate the output of ``top_n`` by concatenating each group's entries in rank order."""
    entries = sort_array(collect_list(struct("place", entry.alias("entry"))))
    return array_join(entries["entry"], separator)


def with_global_rank(
    df: DataFrame, order_by: Sequence[str], output_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number, ascending by ``order_by``, without moving all rows to a single partition."""
    return (
        KeyedWindow.of_all(df, order_by).add(**{output_col: running_sum(lit(1))}).rows
    )
