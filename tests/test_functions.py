"""Tests for column expressions, checked against hand-computed values and exact arithmetic."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import evaluate
from tilltape.functions import retail
from tilltape.functions.numbers import floor_div, round_to_cent
from tilltape.functions.text import format_labelled_line, lower, upper
from tilltape.functions.times import (
    period_end,
    utc_day,
    utc_hour,
    utc_week_start,
    within,
)
from tilltape.operators.routing import first_match


def test_masked_card_keeps_only_fourth_segment(spark):
    # These card numbers are synthetic test data.
    cases = {
        "0000-1111-2222-3333": "xxxx-xxxx-xxxx-3333",
        "xxxx-xxxx-xxxx-3333": "xxxx-xxxx-xxxx-3333",
        "0000111122223333": "xxxx",
        "0000 1111 2222 3333": "xxxx",
        "": "xxxx",
        "----": "xxxx",
        "1-2-3-": "xxxx",
        "1-2-3--": "xxxx",
        "---4": "xxxx-xxxx-xxxx-4",
        "1-2-3-4-5": "xxxx-xxxx-xxxx-4",
        "1-2-3-4-": "xxxx-xxxx-xxxx-4",
        "1-2-3--5": "xxxx-xxxx-xxxx-",
        "1-2-3-456789": "xxxx-xxxx-xxxx-456789",
        None: None,
    }
    assert evaluate(
        spark, retail.masked_card(), "credit_card_number string", cases
    ) == list(cases.values())


def test_wellformed_card_allows_only_ascii_digits_and_dashes(spark):
    # These card numbers are synthetic test data.
    cards = [
        "0000-1111-2222-3333",
        "0000-1111-2222-3333\n",
        "0000-1111-2222-333٣",
        "0000-1111-2222-33333",
    ]
    results = evaluate(
        spark, retail.has_wellformed_card(), "credit_card_number string", cards
    )
    assert results == [True, False, False, False]


def test_reward_points_truncate_floating_point_total_toward_zero(spark):
    cases = {
        (4.35, 100): 434,
        (100.25, 2): 200,
        (4.99, -1): -4,
        (1e6, 2**31 - 1): 2147483647000000,
        (None, 3): 0,
        (2.0, None): 0,
        (math.nan, 1): 0,
        (math.inf, 1): 0,
        (1e300, 1): None,
    }
    assert evaluate(
        spark, retail.reward_points(), "price double, quantity int", cases
    ) == list(cases.values())


def test_missing_name_parts_are_formatted_as_null_string(spark):
    names = [("Ada", "Doe"), (None, " Doe"), (None, None)]
    schema = "first_name string, last_name string"
    assert evaluate(spark, retail.member_name(), schema, names) == [
        "Doe,Ada",
        " Doe,null",
        "null,null",
    ]
    assert evaluate(spark, retail.display_name(), schema, names) == [
        "Doe, Ada",
        " Doe, null",
        "null, null",
    ]


def test_route_requires_full_case_insensitive_department_match(spark):
    departments = ["Coffee", "ELECTRONICS", "coffee ", "Books & Electronics", None]
    routes = evaluate(spark, retail.route(), "department string", departments)
    assert routes == ["coffee", "electronics", "other", "other", "other"]


def test_price_threshold_is_exclusive_and_requires_finite_price(spark):
    prices = [5.0, 5.01, math.nan, math.inf, None]
    assert evaluate(spark, retail.is_priced_above(), "price double", prices) == [
        False,
        True,
        False,
        False,
        None,
    ]


def test_employee_id_match_ignores_case_but_not_leading_zeros(spark):
    ids = ["48971", "048971", "TI7", "ti7"]
    assert evaluate(spark, retail.is_sold_by(), "employee_id string", ids) == [
        True,
        False,
        False,
        False,
    ]
    assert evaluate(spark, retail.is_sold_by("Ti7"), "employee_id string", ids) == [
        False,
        False,
        True,
        True,
    ]


def test_first_match_returns_first_matching_branch(spark):
    branch = first_match({"small": col("n") < 5, "even": col("n") % 2 == 0})
    assert evaluate(spark, branch, "n int", [2, 6, 7, None]) == [
        "small",
        "even",
        None,
        None,
    ]


def test_case_conversion_uses_locale_independent_full_unicode_mapping(spark):
    texts = ["straße", "ﬁne\tprint\n", "title İ ı I", "ΟΔΟΣ ǆ ŉ", "é 😀", ""]
    assert evaluate(spark, upper("text"), "text string", texts) == [
        text.upper() for text in texts
    ]
    assert evaluate(spark, lower("text"), "text string", texts) == [
        text.lower() for text in texts
    ]


def test_format_labelled_line_escapes_line_breaks(spark):
    pairs = [("k", "v"), (None, None), ("a\nb", "c\r")]
    lines = evaluate(
        spark,
        format_labelled_line("seen", "key", "value"),
        "key string, value string",
        pairs,
    )
    assert lines == ["[seen]: k, v", "[seen]: null, null", "[seen]: a\\nb, c\\r"]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-(10**9), 10**9).map(lambda n: n / 200),
        min_size=200,
    )
)
@example([2.675, 0.125, 0.375, -0.125, 1.005, 1e20])
def test_round_to_cent_uses_exact_binary_value(spark, prices):
    expected = [
        float(Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for price in prices
    ]
    assert evaluate(spark, round_to_cent("price"), "price double", prices) == expected


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    numbers = [0, 6, 7, -1, -7, -8, 2**62 + 1]
    assert evaluate(spark, floor_div("n", 7), "n bigint", numbers) == [
        n // 7 for n in numbers
    ]


def test_date_functions_use_utc(spark):
    timestamps = [
        datetime(2024, 3, 10, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 11, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    week_starts = [date(2024, 3, 4), date(2024, 3, 11), date(1969, 12, 29)]
    assert evaluate(spark, utc_day("t"), "t timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, utc_hour("t"), "t timestamp", timestamps) == [23, 0, 1]
    assert (
        evaluate(spark, utc_week_start("t"), "t timestamp", timestamps) == week_starts
    )


def test_period_includes_start_and_excludes_end(spark):
    start = datetime(2024, 3, 4, tzinfo=UTC)
    duration = timedelta(seconds=15)
    epsilon = timedelta(microseconds=1)
    ends = evaluate(
        spark,
        period_end("t", duration),
        "t timestamp",
        [start - epsilon, start, start + duration - epsilon],
    )
    assert ends == [start, start + duration, start + duration]


def test_within_is_inclusive_and_symmetric(spark):
    ts = datetime(2024, 3, 4, tzinfo=UTC)
    window = timedelta(minutes=20)
    epsilon = timedelta(microseconds=1)
    pairs = [
        (ts, ts + window),
        (ts + window, ts),
        (ts, ts + window + epsilon),
        (ts, None),
    ]
    assert evaluate(
        spark, within("a", "b", window), "a timestamp, b timestamp", pairs
    ) == [True, True, False, None]
