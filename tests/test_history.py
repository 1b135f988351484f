"""Test ordered windows and the operators built on them against plain Python reference implementations."""

from __future__ import annotations

import bisect
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.support import assert_same_rows, physical_plan, collect_tuples
from tilltape.operators import history
from tilltape.operators.history import KeyedWindow
from tilltape.operators.quantiles import compute_cumulative_counts, percentile
from tilltape.operators.ranking import with_global_rank
from tilltape.operators.search import with_upper_bound_index
from tilltape.operators.skew import MAX_SPLITS, HotKeys
from tilltape.operators.smoothing import decayed_sum

SCHEMA = "key string, seq bigint, value bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows with two hot keys (one of them null) and a long run of null values."""
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", None, None, "a", "b", "c", ""]
    return [
        (
            rng.choice(keys),
            seq,
            None if 100 < seq < 250 or rng.random() < 0.2 else rng.randrange(-50, 50),
        )
        for seq in range(500)
    ] + [("lone", 500, 1)]


def group_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for key, seq, value in rows:
        groups[key].append((seq, value))
    return groups


def test_window_functions_match_python_reference(spark, rows, either_limits):
    expected = []
    for key, group in group_by_key(rows).items():
        for index, (seq, value) in enumerate(group):
            non_null_values = [x for _, x in group[: index + 1] if x is not None]
            expected.append(
                {
                    "seq": seq,
                    "sum": sum(non_null_values),
                    "peak": max(non_null_values, default=None),
                    "total": sum(value or 0 for _, value in group),
                    "known": non_null_values[-1] if non_null_values else None,
                    "before": group[index - 1][0] if index else None,
                    "after": group[index + 1][0] if index + 1 < len(group) else None,
                    "first": group[0][0],
                }
            )

    windowed = KeyedWindow.of(spark.createDataFrame(rows[::-1], SCHEMA), ["key"]).add(
        sum=history.running_sum("value"),
        peak=history.running_max("value"),
        total=history.key_total("value"),
        known=history.last_non_null("value"),
        before=history.previous_row("seq"),
        after=history.next_row("seq"),
        first=history.first_row("seq"),
    )

    flattened_df = windowed.rows.withColumns(
        {name: col(name)["seq"] for name in ("before", "after", "first")}
    )
    assert_same_rows(flattened_df.drop("key", "value"), expected)


def test_previous_row_skips_slices_emptied_by_filter(spark, rows, tiny_limits):
    filtered_window = KeyedWindow.of(
        spark.createDataFrame(rows, SCHEMA), ["key"]
    ).where(col("value").isNotNull())
    lagged_df = filtered_window.add(before=history.previous_row("seq")).rows

    groups = [
        [seq for seq, value in group if value is not None]
        for group in group_by_key(rows).values()
    ]
    assert collect_tuples(lagged_df, "seq", "before.seq") == sorted(
        pair for seqs in groups for pair in zip(seqs, [None, *seqs])
    )


def test_hot_key_splits_evenly_with_identical_timestamps(spark):
    is_hot = col("id") % 3 == 0
    df = spark.range(900_000).select(
        when(is_hot, -1).otherwise(col("id") % 1000).alias("key"),
        lit(0).alias("moment"),
        "id",
    )

    sliced_df = HotKeys.find(df, ["key"]).slice(df, ["moment", "id"], "slice")

    slice_stats = collect_tuples(
        sliced_df.groupBy("slice").agg(
            F.max("key"), F.min("id"), F.max("id"), count("*")
        )
    )
    assert slice_stats[0][::4] == (None, 600_000), "ordinary keys stay whole"
    assert max(size for *_, size in slice_stats[1:]) < 50_000
    assert all(
        previous[3] < current[2]
        for previous, current in zip(slice_stats[1:], slice_stats[2:])
    )


def test_window_without_hot_keys_uses_one_shuffle_and_no_join(spark, rows):
    totals = KeyedWindow.of(spark.createDataFrame(rows, SCHEMA), ["key"]).add(
        sum=history.running_sum("value")
    )
    plan = physical_plan(totals.rows)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_binary_search_at_max_splits_matches_bisect_with_small_plan(spark):
    boundaries = list(range(0, 3 * MAX_SPLITS, 3))
    values = [-1, 0, 1, 3, 777, boundaries[-1], 10**6]
    df = spark.createDataFrame(
        [(value, boundaries) for value in values], "value int, sorted array<int>"
    )

    indexed_df = with_upper_bound_index(
        df, "sorted", col("value"), len(boundaries), "count"
    ).where(col("count") >= 0)

    assert collect_tuples(indexed_df, "value", "count") == [
        (value, bisect.bisect_right(boundaries, value)) for value in values
    ]
    assert len(physical_plan(indexed_df)) < 20_000


def test_global_rank_avoids_single_partition(spark, rows, tiny_limits):
    ranked_df = with_global_rank(
        spark.createDataFrame(rows, SCHEMA).fillna(0), ["value", "seq"]
    )

    sorted_rows = sorted((value or 0, seq) for _, seq, value in rows)
    assert collect_tuples(ranked_df, "place", "value", "seq") == [
        (rank, *row) for rank, row in enumerate(sorted_rows, 1)
    ]
    assert re.search(r"hashpartitioning\(\S+ _slice", physical_plan(ranked_df))
    assert "NestedLoop" not in physical_plan(ranked_df)


def test_percentiles_are_exact(spark, rows, either_limits):
    expected = []
    for key, group in group_by_key(rows).items():
        values = sorted(value for _, value in group if value is not None)
        expected.append(
            {
                "key": key,
                **{
                    f"p{p}": values[math.ceil(len(values) * p / 100) - 1]
                    for p in (50, 99)
                },
            }
        )

    counts_df = compute_cumulative_counts(
        spark.createDataFrame(rows, SCHEMA), ["key"], "value"
    )

    assert_same_rows(
        counts_df.groupBy("key").agg(
            *(percentile("value", p).alias(f"p{p}") for p in (50, 99))
        ),
        expected,
    )


@pytest.mark.parametrize("decay", [0.01, 0.8, 0.9999])
def test_decayed_sum_accumulates_across_blocks(spark, decay):
    rng = random.Random(5)
    terms = [rng.choice([0.0, 1e-3, 50.0, 1e6]) for _ in range(2000)]
    expected, value = [], 0.0
    for position, term in enumerate(terms, 700):
        value = term + decay * value
        expected.append(
            {"key": "k", "position": position, "term": term, "value": value}
        )
    df = spark.createDataFrame(expected).drop("value")

    assert_same_rows(
        decayed_sum(df, ["key"], "position", col("term"), decay, "value"), expected
    )
