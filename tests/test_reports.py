"""Test each report against hand-calculated results on a small dataset. Names and card numbers are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tests.support import at, name_of, run_queries_concurrently, write_table
from tilltape.plans import (
    audits,
    cross_selling,
    households,
    layouts,
    leaderboards,
    news,
    quotes,
    rewards,
    sales,
    timeliness,
    trading,
    volumes,
)

# The first purchase is at noon on a Monday. The last falls on the Monday of the default cutoff.
MONDAY = date(2024, 3, 4)
LAST_MONDAY = date(2024, 4, 15)
LATER = at(days=42)
DOE, ROE = "Doe,Ada", "Roe,Ada"


def make_purchase(time, department, item, quantity, price, **overrides) -> dict:
    buyer = {
        "last_name": "Doe",
        "first_name": "Ada",
        "customer_id": "C1",
        "credit_card_number": "0000-1111-2222-3333",
    }
    checkout = {
        "store_id": "S1",
        "zip_code": "11111",
        "employee_id": "e1",
        "purchase_date": time,
        "arrived_at": time,
    }
    sale = {
        "department": department,
        "item_purchased": item,
        "quantity": quantity,
        "price": price,
    }
    return buyer | checkout | sale | overrides


def make_trade(time, symbol, is_buy, shares, price, **overrides) -> dict:
    defaults = {
        "customer_id": "C1",
        "sector": "Goods",
        "industry": "Rail",
        "traded_at": time,
        "arrived_at": time,
    }
    return (
        defaults
        | {
            "symbol": symbol,
            "is_purchase": is_buy,
            "shares": shares,
            "share_price": price,
        }
        | overrides
    )


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


OTHER_CUSTOMER = {
    "customer_id": "C3",
    "last_name": "Roe",
    "credit_card_number": "1-2-3-456789",
}
TABLES = {
    "purchases": [
        make_purchase(at(), "Coffee", "Mocha", 1, 4.0),
        make_purchase(at(20), "Electronics", "Radio", 2, 100.0, employee_id="48971"),
        make_purchase(at(), "Coffee", "Mocha", 1, 4.0, arrived_at=at(50)),
        make_purchase(
            at(60),
            "coffee",
            "Mocha",
            3,
            1.5,
            arrived_at=at(59),
            customer_id="C2",
            store_id="S2",
            employee_id="E1",
        ),
        make_purchase(
            LATER,
            "Toys",
            "Kite",
            1,
            10.0,
            store_id="S2",
            employee_id="e2",
            **OTHER_CUSTOMER,
        ),
        make_purchase(at(days=2), "Electronics", "Radio", -2, 100.0),
        make_purchase(at(days=3), "Electronics", "Radio", -1, 100.0),
    ],
    "trades": [
        make_trade(at(), "A", True, 100, 10.0),
        make_trade(at(5), "A", True, 50, 12.0, industry="Air"),
        make_trade(at(25), "A", False, 120, 15.0),
        make_trade(at(days=1), "B", None, 300, 2.0, customer_id="C2"),
    ],
    "ticks": rows(
        "symbol price arrived_at",
        *[
            ("A", 10.0, at()),
            ("A", 8.0, at(seconds=10)),
            ("B", 2.0, at()),
            ("B", None, at(60)),
            ("A", 16.0, LATER),
        ],
    ),
    "tick_log": rows(
        "feed msg_key payload",
        ("table", "A", "x"),
        ("stream", "A", "x"),
        ("table", "A", "y"),
    ),
    "companies": rows(
        "symbol company_name industry volatility",
        ("a", "Acme", "Rail", 0.02),
        ("B", "Bolt", "Air"),
    ),
    "industry_news": rows(
        "industry headline arrived_at", ("Rail", "Up", at(20)), ("Rail", None, at())
    ),
}

EXPECTED = {
    audits.card_leak_scan: [(5, "long_tail", "S2", "e2")],
    audits.employee_discount_audit: [
        ("48971", 1, 0, 0, 0),
        ("e1", 3, 1, 1 / 3, 7.5),
        ("e2", 1, 0, 0, 0),
    ],
    audits.return_audit: [(6, 2, "C1", "e1", None), (7, 2, "C1", "e1", "more_units")],
    cross_selling.purchase_pairs_backfill: [
        (coffee_seq, 2, "C1", "Mocha|Radio", 104, at(), at(20)) for coffee_seq in (1, 3)
    ],
    cross_selling.purchase_pairs_outer: [
        *(
            (coffee_seq, 2, "pair", "C1", "Mocha|Radio", 104, at(), at(20))
            for coffee_seq in (1, 3)
        ),
        (4, None, "coffee_only", "C2", "Mocha", 1.5, at(60), None),
        (None, 6, "electronics_only", "C1", "Radio", 100, None, at(days=2)),
        (None, 7, "electronics_only", "C1", "Radio", 100, None, at(days=3)),
    ],
    cross_selling.cross_sell_conversion: [
        ("S1", MONDAY, 2, 2, 1, 1200),
        ("S2", MONDAY, 1, 0, 0, None),
    ],
    cross_selling.cross_sell_item_affinity: [("Mocha", "Radio", 2, 1, 1, 1)],
    cross_selling.department_pair_matrix: [
        ("coffee", "electronics", 2, 3, 2 / 3),
        ("electronics", "coffee", 1, 3, 1 / 3),
    ],
    households.linked_accounts: [("C1", "C1", 2), ("C2", "C1", 2), ("C3", "C3", 1)],
    households.audit_exposure_hops: [("C1", 0, "C1"), ("C2", 1, "C1")],
    layouts.resent_purchase_removal: [
        *[
            (1, 3, 2, "C1", at(), 4),
            (2, 2, 1, "C1", at(20), 0),
            (4, 4, 1, "C2", at(60), 0),
        ],
        *[
            (5, 5, 1, "C3", LATER, 0),
            (6, 6, 1, "C1", at(days=2), 0),
            (7, 7, 1, "C1", at(days=3), 0),
        ],
    ],
    leaderboards.top_symbols_by_industry: [
        ("Rail", 1, "B", 300),
        ("Rail", 2, "A", 270),
    ],
    leaderboards.leaderboard_text: [("Rail", 2, "\n1)B:300\n\n2)A:270\n")],
    leaderboards.daily_leaderboard_moves: [
        (MONDAY, "Rail", 1, "A", 270, None),
        (date(2024, 3, 5), "Rail", 1, "B", 300, None),
        (date(2024, 3, 5), "Rail", 2, "A", 270, 1),
    ],
    leaderboards.leaderboard_changes: [
        ("Rail", at(seconds=10), "A", None, 100),
        ("Rail", at(days=1, seconds=10), "B,A", "A", 300),
    ],
    news.distinct_industries: [("Air",), ("Rail",)],
    news.industry_news_feed: [("Air", None, None), ("Rail", 1, "Up")],
    news.news_volume_reaction: [(1, "Rail", 1, 1, 100, 120), (2, "Rail", 0, 1, 0, 100)],
    quotes.tick_changelog: [
        *[
            (1, "A", "insert", None, 10),
            (2, "A", "update", 10, 8),
            (5, "A", "update", 8, 16),
        ],
        *[(3, "B", "insert", None, 2), (4, "B", "delete", 2, None)],
    ],
    quotes.tick_coalesced_updates: [
        *[
            ("A", at(seconds=15), 2, 8, False, 2),
            ("A", at(days=42, seconds=15), 5, 16, False, 1),
        ],
        *[
            ("B", at(seconds=15), 3, 2, False, 1),
            ("B", at(60, seconds=15), 4, None, True, 1),
        ],
    ],
    quotes.latest_price_merge: [("A", "updated", 8, 16, 5)],
    quotes.tick_feed_reconciliation: [("A", 2, 1, 1, 0, False)],
    quotes.symbol_volatility: [("A", 2, None, 0.8, 0.02), ("B", 1, None, 1, None)],
    rewards.running_reward_points: [
        *[
            (1, DOE, 4, 4, 4),
            (2, DOE, 200, 200, 204),
            (3, DOE, 4, 4, 208),
            (4, DOE, 4.5, 4, 212),
        ],
        *[(5, ROE, 10, 10, 10), (6, DOE, -200, -200, 12), (7, DOE, -100, -100, -88)],
    ],
    rewards.reward_balance_merge: [
        (DOE, -88, -88, 6, 7, "kept"),
        (ROE, None, 10, 1, 5, "inserted"),
    ],
    rewards.reward_name_collisions: [(DOE, "C1", 2, -92, -88), (DOE, "C2", 2, 4, -88)],
    rewards.top_members_by_store: [
        ("S1", 1, DOE, -92, -88),
        ("S2", 1, ROE, 10, 10),
        ("S2", 2, DOE, 4, -88),
    ],
    rewards.days_between_purchases: [
        *[
            (1, DOE, None, 0),
            (3, DOE, 1, 0),
            (2, DOE, 3, 0),
            (4, DOE, 2, 0),
            (6, DOE, 4, 1),
            (7, DOE, 6, 1),
        ],
        (5, ROE, None, 0),
    ],
    rewards.loyalty_cohorts: [(MONDAY, 0, 2, 2, 1, -88), (LAST_MONDAY, 0, 1, 1, 1, 10)],
    sales.top_items_by_zip: [
        ("11111", MONDAY, 1, "Mocha", 5, 12.5),
        ("11111", MONDAY, 2, "Radio", -1, -100),
        ("11111", LAST_MONDAY, 1, "Kite", 1, 10),
    ],
    sales.department_sales_rollup: [
        ("day", "S1", "coffee", MONDAY, 2, 1, 2, 8),
        ("day", "S1", "electronics", MONDAY, 1, 1, 2, 200),
        ("day", "S1", "electronics", date(2024, 3, 6), 1, 1, -2, -200),
        ("day", "S1", "electronics", date(2024, 3, 7), 1, 1, -1, -100),
        ("day", "S2", "coffee", MONDAY, 1, 1, 3, 4.5),
        ("day", "S2", "toys", LAST_MONDAY, 1, 1, 1, 10),
        ("department", "S1", "coffee", None, 2, 1, 2, 8),
        ("department", "S1", "electronics", None, 3, 1, -1, -100),
        ("department", "S2", "coffee", None, 1, 1, 3, 4.5),
        ("department", "S2", "toys", None, 1, 1, 1, 10),
        ("store", "S1", None, None, 5, 1, 1, -92),
        ("store", "S2", None, None, 2, 2, 4, 14.5),
        ("total", None, None, None, 7, 3, 5, -77.5),
    ],
    timeliness.lateness_profile: [
        ("S1", 5, 0, 0, 1, 0, 3_000_000, 3_000_000),
        ("S2", 2, 0, 1, 0, -60_000, 0, 0),
    ],
    timeliness.grace_period_loss: [
        (0, 3, 2, 1),
        (5, 3, 2, 1),
        *((grace, 2, 2, 0) for grace in (20, 40, 120, 1440)),
    ],
    trading.trades_at_latest_quote: [
        *[(1, "A", 10, 1, 10, 1), (2, "A", 12, 2, 8, 1.5), (3, "A", 15, 2, 8, 1.875)],
        (4, "B", 2, 4, None, None),
    ],
    trading.customer_positions: [
        ("C1", "A", 150, 120, 30, 16, 480),
        ("C2", "B", 0, 300, -300, None, None),
    ],
    trading.hourly_price_bars: [
        ("A", at(), 10, 15, 10, 15, 270, 3400 / 270, 3),
        ("B", at(days=1), 2, 2, 2, 2, 300, 2, 1),
    ],
    trading.round_trip_trades: [(3, 2, "C1", "A", 1200, 50, 12, 15)],
    trading.realised_gains: [
        *[(1, 3, "closed", "C1", "A", 100, 500), (2, 3, "closed", "C1", "A", 20, 60)],
        *[
            (2, None, "long", "C1", "A", 30, None),
            (None, 4, "short", "C2", "B", 300, None),
        ],
    ],
    volumes.reduce_trades_by_symbol: [
        ("A", 270, 3, 1, "Goods", "Rail", 10, "C1", at(), True),
        ("B", 300, 1, 4, "Goods", "Rail", 2, "C2", at(days=1), None),
    ],
    volumes.share_volume_changelog: [
        *[
            (1, "A", "Rail", None, 100),
            (2, "A", "Rail", 100, 150),
            (3, "A", "Rail", 150, 270),
        ],
        (4, "B", "Rail", None, 300),
    ],
    volumes.symbol_conflicts: [("A", "Air", "Rail", 1, 50, 1)],
    volumes.sector_volume_rollup: [
        ("industry", "Goods", "Rail", 2, 570, 570),
        ("sector", "Goods", None, 2, 570, 570),
        ("total", None, None, 2, 570, 570),
    ],
}


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for table, records in TABLES.items():
        write_table(data_dir, table, records)
    return run_queries_concurrently(request, lambda query: query(spark, str(data_dir)))


@pytest.mark.parametrize("query", EXPECTED, ids=name_of)
def test_report_returns_expected_rows(reports, query):
    assert Counter(tuple(row.values()) for row in reports[query].result()) == Counter(
        EXPECTED[query]
    )
