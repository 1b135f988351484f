"""Test equi-joins, interval joins and as-of joins against reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_same_rows,
    at,
    physical_plan,
    collect_dicts,
    collect_tuples,
)
from tilltape.operators.asof import as_of_join, with_prefix_sums
from tilltape.operators.intervals import (
    JOIN_TYPES,
    IntervalCondition,
    count_interval_matches,
    interval_join,
    mark_interval_matches,
)
from tilltape.operators.joins import LookupTable, many_to_few_join, many_to_many_join

SCHEMA = "seq bigint, key string, time timestamp, kind string"
JOIN_SPEC = IntervalCondition(["key"], "time", timedelta(minutes=20))


def generate_events(seed: int) -> list[tuple]:
    """Generate events on and near the window boundaries; a third share the same key and timestamp."""
    rng = random.Random(seed)
    timestamps = [
        at(minutes, microseconds=offset)
        for minutes in range(-100, 100, 10)
        for offset in (0, 0, 1)
    ]
    key_times = [
        (rng.choice(["hot", "hot", *"abcdefg", None]), rng.choice([*timestamps, None]))
        for _ in range(80)
    ]
    return [
        (seq, *key_time, rng.choice("xyz"))
        for seq, key_time in enumerate([("hot", at(0))] * 40 + key_times)
    ]


LEFT = generate_events(1)
RIGHT = generate_events(2)


def join_keys_match(left_row: tuple, right_row: tuple) -> bool:
    return None not in (*left_row, *right_row) and left_row[1] == right_row[1]


def find_window_matches(
    row: tuple, candidates: list[tuple], condition: IntervalCondition = JOIN_SPEC
) -> list[tuple]:
    return [
        other
        for other in candidates
        if join_keys_match(row, other) and abs(row[2] - other[2]) <= condition.window
    ]


@pytest.fixture
def sides(spark):
    return spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_interval_join_returns_each_pair_once(sides, tiny_limits, how):
    expected = [
        (row[0], match[0]) for row in LEFT for match in find_window_matches(row, RIGHT)
    ]
    if how in ("left", "full"):
        expected += [
            (row[0], None) for row in LEFT if not find_window_matches(row, RIGHT)
        ]
    if how in ("right", "full"):
        expected += [
            (None, row[0]) for row in RIGHT if not find_window_matches(row, LEFT)
        ]

    assert Counter(
        collect_tuples(interval_join(*sides, JOIN_SPEC, how), "left_seq", "right_seq")
    ) == Counter(expected)


def test_zero_width_window_matches_equal_timestamps(sides):
    condition = IntervalCondition(["key"], "time", timedelta(0))
    expected = sorted(
        (row[0], match[0])
        for row in LEFT
        for match in find_window_matches(row, RIGHT, condition)
    )
    assert (
        collect_tuples(interval_join(*sides, condition), "left_seq", "right_seq")
        == expected
    )


def test_interval_join_rejects_invalid_arguments(sides):
    with pytest.raises(ValueError, match="negative"):
        IntervalCondition(["key"], "time", timedelta(minutes=-1))
    with pytest.raises(ValueError, match="how"):
        interval_join(*sides, JOIN_SPEC, "cross")


def test_flags_rows_with_interval_matches(sides, either_limits):
    flagged_df = mark_interval_matches(*sides, JOIN_SPEC)
    assert collect_tuples(flagged_df, "seq", "partnered") == [
        (row[0], bool(find_window_matches(row, RIGHT))) for row in LEFT
    ]


def test_counts_interval_matches_by_group(sides, either_limits):
    left_df, right_df = sides
    counts_df = (
        count_interval_matches(left_df.drop("kind"), right_df, JOIN_SPEC, by=["kind"])
        .groupBy("seq", "kind")
        .sum("partners")
    )

    expected = Counter(
        (row[0], match[3]) for row in LEFT for match in find_window_matches(row, RIGHT)
    )
    assert {
        (seq, kind): count for seq, kind, count in collect_tuples(counts_df)
    } == expected


def test_counts_interval_matches_in_bucket_with_many_timestamps(spark):
    right_rows = [(seq, "k", at(seconds=seq), "x") for seq in range(5000)]
    left_rows = [(seq, "k", at(seq * 7 - 30), "x") for seq in range(20)]

    counts_df = count_interval_matches(
        spark.createDataFrame(left_rows, SCHEMA).drop("kind"),
        spark.createDataFrame(right_rows, SCHEMA),
        JOIN_SPEC,
        by=["kind"],
    )

    expected = [
        (row[0], len(find_window_matches(row, right_rows)))
        for row in left_rows
        if find_window_matches(row, right_rows)
    ]
    assert collect_tuples(counts_df.groupBy("seq").sum("partners")) == expected


def test_as_of_join_selects_latest_event_and_breaks_ties_by_seq(sides, either_limits):
    def find_latest_seq(row: tuple) -> int | None:
        candidates = [
            (event[2], event[0])
            for event in RIGHT
            if join_keys_match(row, event) and event[2] <= row[2]
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(*sides, ["key"], "time", "time", "event")

    assert collect_tuples(joined_df, "seq", "event.seq") == [
        (row[0], find_latest_seq(row)) for row in LEFT
    ]


def test_prefix_sums_include_only_events_before_probe_time(sides, either_limits):
    probes_df, events_df = sides
    totals_df = with_prefix_sums(
        probes_df, events_df.withColumn("size", col("seq")), ["key"], "time", ["size"]
    )

    assert collect_tuples(totals_df, "seq", "size") == [
        (
            row[0],
            sum(
                event[0]
                for event in RIGHT
                if join_keys_match(row, event) and event[2] < row[2]
            ),
        )
        for row in LEFT
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, sides, tiny_limits, how):
    skewed_df, _ = sides
    small_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, n int",
    )
    assert_same_rows(
        many_to_few_join(skewed_df, small_df, ["key"], how),
        collect_dicts(skewed_df.join(small_df, "key", how)),
    )


def test_hot_key_matches_are_distributed_across_partitions(spark, tiny_limits):
    df = spark.createDataFrame([("hot", i) for i in range(150)], "key string, id int")

    joined_df = many_to_many_join(df, df.withColumnRenamed("id", "other"), ["key"])

    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 150**2 and max(partition_sizes) < 150**2 / 2


def test_small_lookup_is_broadcast(spark, sides):
    lookup = LookupTable(
        spark.createDataFrame([("hot", 1)], "key string, n int"), ["key"]
    )
    assert "Exchange hashpartitioning" not in physical_plan(lookup.attach(sides[0]))


def test_lookup_above_broadcast_threshold_uses_sort_merge_join(
    spark, sides, tiny_limits
):
    lookup = LookupTable(
        spark.createDataFrame([("hot", 1)], "key string, n int"), ["key"]
    )
    joined_df = lookup.attach(sides[0])

    assert "SortMergeJoin" in physical_plan(joined_df)
    assert collect_tuples(joined_df, "seq", "n") == [
        (row[0], 1 if row[1] == "hot" else None) for row in LEFT
    ]
