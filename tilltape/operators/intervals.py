"""Interval joins: match rows with the same key whose timestamps are at most a window apart (inclusive).

Time is bucketed into cells two windows long. A row's match interval then spans the end of one cell and
the start of the next, so each operation becomes an equi-join on key and cell, and a hot key is spread
over its cells. Cells that are still skewed are salted. Only ``interval_join`` generates pairs, because
they are its output; the other operators use aggregates. Null keys and timestamps never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tilltape.functions.numbers import floor_div
from tilltape.functions.times import to_interval_string, to_micros, add_duration, within
from tilltape.operators.joins import many_to_few_join, salted_join, tiled_join
from tilltape.operators.search import with_upper_bound_index
from tilltape.operators.skew import HotKeys
from tilltape.workspace import materialize

JOIN_TYPES = ("inner", "left", "right", "full")

# Maximum number of distinct timestamps in one summary row of ``count_interval_matches``.
_RUN_LENGTH = 1023

# Spark's watermark starts in 1970 and drops older rows, so event times are shifted forward by this offset.
_EPOCH_OFFSET = timedelta(days=1_000_000)


@dataclass(frozen=True)
class IntervalCondition:
    """Join condition: two rows match if their ``keys`` are equal and their ``time`` is within ``window``."""

    keys: Sequence[str]
    time: str
    window: timedelta

    def __post_init__(self) -> None:
        if self.window < timedelta(0):
            raise ValueError(f"the window must not be negative, but is {self.window}")

    @property
    def cell_keys(self) -> list[str]:
        return [*self.keys, "_cell"]

    @property
    def reach(self) -> tuple[Column, Column]:
        """The inclusive bounds of a row's match interval, in epoch microseconds."""
        time_micros = unix_micros(self.time)
        return time_micros - to_micros(self.window), time_micros + to_micros(
            self.window
        )

    def cell_of(self, time_micros: Column) -> Column:
        return floor_div(time_micros, max(2 * to_micros(self.window), 1))

    def in_own_cell(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_cell", self.cell_of(unix_micros(self.time)))

    def in_reached_cells(self, df: DataFrame) -> DataFrame:
        cells = explode(sequence(*map(self.cell_of, self.reach)))
        return df.dropna(subset=[*self.keys, self.time]).withColumn("_cell", cells)

    def cover(self, predicate: Column) -> Column:
        """Aggregate the match intervals of rows satisfying ``predicate`` into the cell's covered prefix and suffix."""
        start, end = (
            when(predicate & (self.cell_of(bound) == col("_cell")), bound)
            for bound in self.reach
        )
        return struct(F.max(end).alias("until"), F.min(start).alias("since"))

    def is_covered_by(self, coverage: Column) -> Column:
        time_micros = unix_micros(self.time)
        return coalesce(
            (time_micros <= coverage["until"]) | (time_micros >= coverage["since"]),
            lit(False),
        )

    def prefixed(self, df: DataFrame, prefix: str) -> DataFrame:
        names = [
            name if name in self.cell_keys else prefix + name for name in df.columns
        ]
        return df.toDF(*names)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    condition: IntervalCondition,
    how: str = "inner",
    prefixes: tuple[str, str] = ("left_", "right_"),
) -> DataFrame:
    """Return all matching pairs. Key columns appear once; other columns get their side's prefix.

    Set ``how`` to ``left``, ``right`` or ``full`` for an outer join that also keeps the
    unmatched rows.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    if how != "inner":
        left = materialize(left)
        right = materialize(right)
    left_prefix, right_prefix = prefixes
    bucketed = condition.prefixed(condition.in_own_cell(left), left_prefix)
    replicated = condition.prefixed(condition.in_reached_cells(right), right_prefix)
    hot_left, hot_right = HotKeys.of_join(bucketed, replicated, condition.cell_keys)
    in_window = within(
        left_prefix + condition.time, right_prefix + condition.time, condition.window
    )
    pairs = (
        tiled_join(bucketed, replicated, hot_left, hot_right)
        .where(in_window)
        .drop("_cell")
    )
    if how == "inner":
        return pairs

    def tag_side(df: DataFrame, side: str, prefix: str) -> DataFrame:
        return condition.prefixed(df, prefix).withColumns(
            {"_side": lit(side), "_time": col(prefix + condition.time)}
        )

    combined = tag_side(left, "left", left_prefix).unionByName(
        tag_side(right, "right", right_prefix), allowMissingColumns=True
    )
    unmatched = _find_unmatched_rows(
        combined, replace(condition, time="_time"), hot_left | hot_right
    )
    return pairs.union(
        (unmatched if how == "full" else unmatched.where(col("_side") == how)).select(
            pairs.columns
        )
    )


def _find_unmatched_rows(
    combined: DataFrame, condition: IntervalCondition, hot: HotKeys
) -> DataFrame:
    """Find the rows of either ``_side`` that have no match on the other, in a single pass."""
    coverage_aggs = (
        condition.cover(col("_side") == side).alias(f"_{side}")
        for side in ("left", "right")
    )
    coverage = (
        condition.in_reached_cells(combined)
        .groupBy(condition.cell_keys)
        .agg(*coverage_aggs)
    )
    other_side = when(col("_side") == "left", col("_right")).otherwise(col("_left"))
    return salted_join(condition.in_own_cell(combined), coverage, hot, "left").where(
        ~condition.is_covered_by(other_side)
    )


def stream_interval_join(
    left: DataFrame,
    right: DataFrame,
    condition: IntervalCondition,
    watermark_delay: timedelta,
    prefixes: tuple[str, str] = ("left_", "right_"),
    num_salts: int = 4,
) -> DataFrame:
    """Run an inner ``interval_join`` as a native watermarked stream-stream join.

    A row that is ``watermark_delay`` or more behind the latest event time may miss its matches.
    Join state cannot be repartitioned while a query runs, so every cell is spread over a fixed ``num_salts`` salts.
    """
    left_time, right_time = (f"{prefix}_clock" for prefix in prefixes)

    def with_watermark(df: DataFrame, prefix: str) -> DataFrame:
        shifted = condition.prefixed(
            df.withColumn("_clock", add_duration(condition.time, _EPOCH_OFFSET)), prefix
        )
        return shifted.withWatermark(
            f"{prefix}_clock", to_interval_string(watermark_delay)
        )

    bucketed, replicated = map(
        with_watermark,
        (condition.in_own_cell(left), condition.in_reached_cells(right)),
        prefixes,
    )
    candidates = bucketed.withColumn(
        "_salt", pmod(F.hash(*bucketed.columns), lit(num_salts))
    ).join(
        replicated.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1)))),
        [*condition.cell_keys, "_salt"],
    )
    # Spark uses a time range condition of this form to decide when to evict a row from join state.
    in_window = col(right_time).between(
        col(left_time) - condition.window, col(left_time) + condition.window
    )
    return candidates.where(in_window).drop("_cell", "_salt", left_time, right_time)


def mark_interval_matches(
    left: DataFrame,
    right: DataFrame,
    condition: IntervalCondition,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``partnered`` flag indicating whether each ``left`` row has a match in ``right``.

    If ``by`` names columns of ``right``, each row is repeated and flagged once per value found in its cell.
    """
    coverage = (
        condition.in_reached_cells(right)
        .groupBy(*condition.cell_keys, *by)
        .agg(condition.cover(lit(True)).alias("_cover"))
    )
    joined = many_to_few_join(
        condition.in_own_cell(left), coverage, condition.cell_keys, "left"
    )
    return joined.select(
        *left.columns, *by, condition.is_covered_by(col("_cover")).alias("partnered")
    )


def count_interval_matches(
    left: DataFrame, right: DataFrame, condition: IntervalCondition, by: Sequence[str]
) -> DataFrame:
    """Repeat each ``left`` row per ``by`` value among its matches, with the match count in ``partners``.

    A row and value may produce several partial counts, which must be summed. Matches are counted by
    binary search, so the cost per row grows with the number of nearby values, not the number of matches.
    """
    start, end = condition.reach
    joined = many_to_few_join(
        condition.in_own_cell(left),
        _build_sorted_runs(right, condition, by),
        condition.cell_keys,
    )
    joined = with_upper_bound_index(
        joined, "_moments", start - 1, _RUN_LENGTH, "_too_early"
    )
    joined = with_upper_bound_index(
        joined, "_moments", end, _RUN_LENGTH, "_not_too_late"
    )
    match_count = get("_totals", col("_not_too_late")) - get(
        "_totals", col("_too_early")
    )
    return joined.select(*left.columns, *by, match_count.alias("partners")).where(
        col("partners") > 0
    )


def _build_sorted_runs(
    df: DataFrame, condition: IntervalCondition, by: Sequence[str]
) -> DataFrame:
    """Build sorted runs of timestamps (``_moments``) per cell and ``by`` value.

    ``_totals`` holds prefix sums: ``_totals[i]`` counts the rows before the i-th timestamp.
    """
    group_keys = [*condition.cell_keys, *by]
    time_counts = (
        condition.in_reached_cells(df)
        .groupBy(*group_keys, unix_micros(condition.time).alias("moment"))
        .count()
    )
    window = Window.partitionBy(*group_keys).orderBy("moment")
    numbered = time_counts.withColumns(
        {
            "run": floor_div(row_number().over(window) - 1, _RUN_LENGTH),
            "total": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    run_offset = F.min(col("total") - col("count"))
    runs = numbered.groupBy(*group_keys, "run").agg(
        sort_array(collect_list("moment")).alias("_moments"),
        array_prepend(sort_array(collect_list("total")), run_offset).alias("_totals"),
    )
    return runs.drop("run")
