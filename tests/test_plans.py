"""Tests for physical plan properties that determine query cost at scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from tests.support import name_of, physical_plan
from tilltape.operators import intervals
from tilltape.plans import (
    audits,
    cross_selling,
    leaderboards,
    news,
    quotes,
    rewards,
    trading,
    views,
)
from tilltape.sources import wire
from tilltape.sources.tables import read_table
from tilltape.streaming.ingest import decode_purchases


@pytest.mark.parametrize(
    "query",
    [
        views.mask_credit_card,
        views.purchase_rewards,
        views.named_branches,
        audits.card_leak_scan,
    ],
    ids=name_of,
)
def test_narrow_transformations_avoid_shuffles_and_python_udfs(spark, odd_data, query):
    assert not re.search(
        "Exchange|Python|Pandas", physical_plan(query(spark, odd_data))
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (views.filter_by_price, "GreaterThan(price,5.0)"),
        (views.filter_by_employee, "EqualTo(employee_id,48971)"),
    ],
    ids=["price", "employee"],
)
def test_filters_are_pushed_down(spark, odd_data, query, pushed):
    assert pushed in physical_plan(query(spark, odd_data))


def test_json_payload_is_parsed_once(spark, odd_data):
    purchases_df = wire.get_accepted_records(
        decode_purchases(read_table(spark, odd_data, "purchase_log"))
    ).where("price > 5")
    assert physical_plan(purchases_df).count("from_json") == 1


def test_leaderboard_prunes_columns_and_reduces_rows_before_each_shuffle(
    spark, odd_data
):
    plan = physical_plan(leaderboards.top_symbols_by_industry(spark, odd_data))
    assert "struct<seq:bigint,symbol:string,industry:string,shares:int>" in plan
    assert "partial_sum" in plan and re.search(r"WindowGroupLimit .* Partial", plan)


def test_outer_join_scans_purchases_once_per_side(spark, odd_data):
    with mock.patch.object(
        intervals, "materialize", wraps=intervals.materialize
    ) as mock_materialize:
        plan = physical_plan(cross_selling.purchase_pairs_outer(spark, odd_data))
    assert "FileScan" not in plan
    assert [
        physical_plan(call.args[0]).count("FileScan")
        for call in mock_materialize.call_args_list
    ] == [1, 1]


@pytest.mark.parametrize(
    "query",
    [
        rewards.running_reward_points,
        quotes.tick_changelog,
        trading.trades_at_latest_quote,
        news.news_volume_reaction,
    ],
    ids=name_of,
)
def test_windows_split_hot_keys(spark, odd_data, tiny_limits, query):
    assert re.search(
        r"hashpartitioning\(\w+#\d+, _slice", physical_plan(query(spark, odd_data))
    )


@pytest.mark.parametrize(
    "query",
    [
        cross_selling.purchase_pairs_outer,
        cross_selling.department_pair_matrix,
        trading.round_trip_trades,
    ],
    ids=name_of,
)
def test_interval_joins_avoid_nested_loops_and_cartesian_products(
    spark, odd_data, either_limits, query
):
    assert not re.search("NestedLoop|Cartesian", physical_plan(query(spark, odd_data)))
