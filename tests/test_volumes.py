"""Test the trade volume backfills against hand-calculated results."""

from __future__ import annotations

from tests.support import at, make_dataframe, collect_tuples
from tilltape.plans.leaderboards import replay_board_changes
from tilltape.plans.volumes import fold_trades


def test_replay_skips_days_without_rank_changes_but_detects_intraday_reversals(spark):
    volume_deltas = [
        *(
            (0, 0, symbol, shares)
            for symbol, shares in {
                "A": 1000,
                "B": 500,
                "C": 100,
                "D": 90,
                "E": 1,
            }.items()
        ),
        (1, 0, "A", 10),
        (1, 0, "B", 10),
        (2, 0, "A", 5),
        (2, 1, "B", 5),
        (2, 2, "D", 20),
        (2, 3, "A", 5),
        (2, 4, "D", -20),
    ]
    trades = [
        {
            "arrived_at": at(minute, days=day),
            "symbol": symbol,
            "shares": shares,
            "industry": "Rail",
        }
        for day, minute, symbol, shares in volume_deltas
    ]

    changes_df = replay_board_changes(make_dataframe(spark, "trades", trades), size=3)

    assert collect_tuples(changes_df.drop("industry")) == [
        (at(seconds=10), "A,B,C", None, 1000),
        (at(2, days=2, seconds=10), "A,B,D", "A,B,C", 1015),
        (at(4, days=2, seconds=10), "A,B,C", "A,B,D", 1020),
    ]


def test_aggregation_supports_custom_key_and_preserves_nulls_from_first_trade(spark):
    trades = [
        {"customer_id": "C1", "symbol": None, "shares": 2**31 - 1},
        {"customer_id": "C1", "symbol": "A", "shares": 1},
        {"customer_id": None, "symbol": "A", "shares": 7},
    ]

    aggregated_df = fold_trades(
        make_dataframe(spark, "trades", trades), key="customer_id"
    )

    assert collect_tuples(
        aggregated_df, "customer_id", "symbol", "shares", "trade_count"
    ) == [("C1", None, 2**31, 2)]
