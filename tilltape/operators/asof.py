"""Point-in-time lookups. Both sides are unioned into one timeline, which avoids a range join's row explosion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, unix_micros, xxhash64

from tilltape.operators.history import KeyedWindow, last_non_null, running_sum

_TIMELINE_SORT_COLUMNS = ("_moment", "_turn", "_tiebreak")


def _with_timeline_order(
    df: DataFrame, timestamp: Column, priority: Column | int, tiebreaker: Column
) -> DataFrame:
    """Add the timeline sort columns. For equal timestamps, the lower ``priority`` value sorts first."""
    return df.withColumns(
        {"_moment": timestamp, "_turn": lit(priority), "_tiebreak": tiebreaker}
    )


def with_nearest_event(
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_col: str,
    forward: bool = False,
) -> DataFrame:
    """Return the rows with a null ``event_col``, filled from their key's latest event at or before their time.

    With ``forward``, use the earliest event at or after their time. Ties are broken by highest ``seq``.
    ``event_col`` stays null if no event matches. Events must have non-null keys and timestamps.
    """
    sort_time = -unix_micros(time_col) if forward else unix_micros(time_col)
    with_sort_keys = _with_timeline_order(
        timeline, sort_time, col(event_col).isNull().cast("int"), col("seq")
    )
    filled = (
        KeyedWindow.of(with_sort_keys, keys, _TIMELINE_SORT_COLUMNS)
        .add(**{event_col: last_non_null(event_col)})
        .rows
    )
    return filled.where(col("_turn") == 1).select(timeline.columns)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each row to its key's latest event at or before its time, added as the struct ``output_col``.

    Ties are broken by highest ``seq``. ``output_col`` is null if no event matches, or if the row's key or
    timestamp is null.
    """
    event_struct = struct(*events.drop(*keys, event_time_col).columns).alias(output_col)
    valid_events = events.dropna(subset=[*keys, event_time_col]).select(
        "seq", *keys, col(event_time_col).alias(row_time_col), event_struct
    )
    return with_nearest_event(
        df.unionByName(valid_events, allowMissingColumns=True),
        keys,
        row_time_col,
        output_col,
    )


def with_prefix_sums(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add to each probe row the sums of ``measures`` over its key's events strictly before its timestamp.

    The total over any time range is the difference of two prefix sums, regardless of the number of events.
    """
    # Break ties by row hash so that any number of rows sharing a timestamp can still be split across partitions.
    valid_events = _with_timeline_order(
        events.dropna(subset=[*keys, time_col]),
        unix_micros(time_col),
        1,
        xxhash64(*events.columns),
    )
    timeline = _with_timeline_order(
        probes, unix_micros(time_col), 0, xxhash64(*probes.columns)
    ).unionByName(
        valid_events.select(*keys, *_TIMELINE_SORT_COLUMNS, *measures),
        allowMissingColumns=True,
    )
    running_sums = {measure: running_sum(measure) for measure in measures}
    with_sums = (
        KeyedWindow.of(timeline, keys, _TIMELINE_SORT_COLUMNS).add(**running_sums).rows
    )
    return with_sums.where(col("_turn") == 0).select(*probes.columns, *measures)
