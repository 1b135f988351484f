"""Test that set similarity search is exact and that materialized and replicated rows grow at most linearly."""

from __future__ import annotations

import itertools
import random
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_tuples
from tilltape.operators import similarity
from tilltape.operators.similarity import find_similar_sets
from tilltape.operators.skew import HotKeys
from tilltape.settings import JOIN_KEY_ROWS, overriding


def make_sets_df(spark: SparkSession, sets: list[set[int]]) -> DataFrame:
    rows = [(owner, sorted(members)) for owner, members in enumerate(sets)]
    return spark.createDataFrame(rows, "owner int, members array<int>")


def brute_force_similar_pairs(sets: list[set[int]], threshold: float) -> list[tuple]:
    pairs = itertools.combinations(enumerate(sets), 2)
    scored_pairs = (
        (a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in pairs
    )
    return [pair for pair in scored_pairs if pair[3] >= threshold]


def generate_overlapping_sets(count: int) -> list[set[int]]:
    """Generate random sets that nearly all overlap, plus a near-duplicate of every tenth set."""
    rng = random.Random(count)
    samples = [rng.sample(range(60), 12) for _ in range(count)]
    return [set(members) for members in samples] + [
        set(members[1:]) for members in samples[::10]
    ]


def test_unverified_candidate_pairs_are_not_materialized(spark):
    sets = generate_overlapping_sets(800)

    with mock.patch.object(
        similarity, "materialize", wraps=similarity.materialize
    ) as mock_materialize:
        actual_pairs = collect_tuples(find_similar_sets(make_sets_df(spark, sets), 0.6))

    assert actual_pairs == brute_force_similar_pairs(sets, 0.6)
    assert max(
        call.args[0].count() for call in mock_materialize.call_args_list
    ) < 2 * len(sets)


def test_hot_key_replication_grows_at_most_linearly(spark):
    def measure_replication_factor(sets: list[set[int]]) -> float:
        with mock.patch.object(
            HotKeys, "repeat", autospec=True, side_effect=HotKeys.repeat
        ) as mock_repeat:
            assert collect_tuples(
                find_similar_sets(make_sets_df(spark, sets), 0.6)
            ) == brute_force_similar_pairs(sets, 0.6)
        return sum(
            HotKeys.repeat(*call.args).count() for call in mock_repeat.call_args_list
        ) / len(sets)

    with overriding(
        spark, {JOIN_KEY_ROWS.setting: 10, "spark.sql.shuffle.partitions": 24}
    ):
        baseline, scaled = (
            measure_replication_factor(generate_overlapping_sets(count))
            for count in (200, 800)
        )

    assert 0 < scaled < 1.25 * baseline


@pytest.mark.parametrize("threshold", [0.25, 0.6, 0.9, 1.0])
def test_finds_pairs_at_threshold_across_set_sizes(spark, threshold):
    rng = random.Random(3)
    sets = []
    for size in (1, 2, 5, 10, 20, 60, 100, 120, 140, 180, 200, 220, 240, 260, 1500):
        members = rng.sample(range(2000), size)
        min_overlap = round(size * threshold)
        sets += [
            set(members[:n])
            for n in (size, size - 1, min_overlap + 1, min_overlap, min_overlap - 1)
            if n > 0
        ]
        sets += [set(members[size // 5 :]), set(members[: size - size // 5])]

    actual_pairs = collect_tuples(
        find_similar_sets(make_sets_df(spark, sets), threshold)
    )

    assert actual_pairs == brute_force_similar_pairs(sets, threshold)
    assert min(pair[3] for pair in actual_pairs) == threshold
