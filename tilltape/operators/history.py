"""Skew-tolerant ordered window functions per key.

A plain window sorts all rows of a key in one task. ``KeyedWindow`` splits each hot key into consecutive
slices, evaluates the window on each slice independently, and adjusts the result with the contribution
of the other slices. The adjustment is one pre-aggregated row per slice, and the number of slices is
bounded, so it is broadcast. The rows are shuffled once, and without a hot key this is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    lag,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from tilltape.functions import as_column
from tilltape.functions.numbers import zero_if_null
from tilltape.operators.routing import hash_bucket
from tilltape.operators.skew import HotKeys
from tilltape.settings import KEY_ROWS

_SLICE_COLUMN = "_slice"
_CONSTANT_KEY_COLUMN = "_only_key"

# A global window is a single hot key by definition, so it is sliced even for small inputs.
_MIN_GLOBAL_SLICE_ROWS = 256


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice."""

    # Evaluates the function over the rows of one slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into a single summary value, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Computes a slice's adjustment from the slice summaries of the same key.
    across: Callable[[Column, WindowSpec], Column]
    # Merges ``within`` and ``across`` into the final value. ``across`` is null for an unsliced key.
    combine: Callable[[Column, Column], Column]


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Compute the sum up to and including the current row, treating null as 0."""
    total = F.sum(zero_if_null(value))
    return SlicedWindowFunction(
        within=lambda window: total.over(_running_frame(window)),
        summary=lambda sort_key: total,
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda slice_sum, preceding_sum: slice_sum
        + zero_if_null(preceding_sum),
    )


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Compute the maximum up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_running_frame(window)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def key_total(value: Column | str) -> SlicedWindowFunction:
    """Compute the sum over all rows of the key."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda slice_sum, key_sum: coalesce(key_sum, slice_sum),
    )


def last_non_null(value: Column | str) -> SlicedWindowFunction:
    """Forward-fill: return the last non-null value up to and including the current row."""
    value = as_column(value)
    return SlicedWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return ``columns`` of the previous row as a struct, or null for a key's first row."""
    return SlicedWindowFunction(
        within=lambda window: lag(struct(*columns)).over(window),
        summary=lambda sort_key: max_by(struct(*columns), sort_key),
        across=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return ``columns`` of the next row as a struct, or null for a key's last row."""
    return SlicedWindowFunction(
        within=lambda window: lead(struct(*columns)).over(window),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        across=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def first_row(*columns: str) -> SlicedWindowFunction:
    """Return ``columns`` of the key's first row as a struct."""
    return SlicedWindowFunction(
        within=lambda window: first(struct(*columns)).over(_running_frame(window)),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        across=lambda summary, window: first(summary).over(_running_frame(window)),
        combine=lambda slice_first, key_first: coalesce(key_first, slice_first),
    )


@dataclass(frozen=True)
class KeyedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``. Null is treated as a regular key.

    >>> KeyedWindow.of(trades, ["symbol"]).add(volume=running_sum("shares")).rows
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
    ) -> KeyedWindow:
        """Detect and slice hot keys. ``df`` is scanned more than once, so it should be cheap to compute."""
        hot_keys = HotKeys.find(df, keys)
        return cls(
            hot_keys.slice(df, order_by, _SLICE_COLUMN) if hot_keys else df,
            keys,
            order_by,
        )

    @classmethod
    def of_all(cls, df: DataFrame, order_by: Sequence[str] = ("seq",)) -> KeyedWindow:
        """Create a global window over all rows."""
        # The optimizer would constant-fold a literal key and drop the join conditions that use it.
        keyed_df = df.withColumn(_CONSTANT_KEY_COLUMN, hash_bucket(order_by[0], 1))
        keys = [_CONSTANT_KEY_COLUMN]
        hot_keys = HotKeys.find(
            keyed_df, keys, min(KEY_ROWS.of(df.sparkSession), _MIN_GLOBAL_SLICE_ROWS)
        )
        return cls(
            hot_keys.slice(keyed_df, order_by, _SLICE_COLUMN) if hot_keys else keyed_df,
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN, _CONSTANT_KEY_COLUMN)

    def where(self, condition: Column) -> KeyedWindow:
        """Filter the result and the input to later window functions, without another shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def add(self, **funcs: SlicedWindowFunction) -> KeyedWindow:
        """Add one column per window function. Later calls may reference columns added by earlier ones."""
        if _SLICE_COLUMN not in self.sliced.columns:
            return replace(self, sliced=self._within(self.keys, funcs))
        same_slice = [col(key).eqNullSafe(col(f"_across_{key}")) for key in self.keys]
        same_slice.append(col(_SLICE_COLUMN) == col(f"_across_{_SLICE_COLUMN}"))
        adjustments = self._across(funcs)
        joined = self._within([*self.keys, _SLICE_COLUMN], funcs).join(
            broadcast(adjustments), same_slice, "left"
        )
        values = {
            name: func.combine(col(name), col(f"_across_{name}"))
            for name, func in funcs.items()
        }
        return replace(
            self, sliced=joined.withColumns(values).drop(*adjustments.columns)
        )

    def _within(
        self, partition_by: Sequence[str], funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        return self.sliced.withColumns(
            {name: func.within(window) for name, func in funcs.items()}
        )

    def _across(self, funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the cross-slice adjustments, one row per slice of a hot key."""
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.where(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(func.summary(sort_key).alias(name) for name, func in funcs.items()))
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        return summaries.select(
            *(
                col(column).alias(f"_across_{column}")
                for column in (*self.keys, _SLICE_COLUMN)
            ),
            *(
                func.across(col(name), window).alias(f"_across_{name}")
                for name, func in funcs.items()
            ),
        )
