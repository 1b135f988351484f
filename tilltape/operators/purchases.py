"""Purchase transformations shared by the retail jobs. Row-wise operators support batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, unix_millis, when

from tilltape.functions import retail
from tilltape.functions.numbers import finite_or_zero, zero_if_null
from tilltape.functions.text import lower
from tilltape.functions.times import SECOND, to_micros, micros_between
from tilltape.operators.asof import with_nearest_event
from tilltape.operators.intervals import IntervalCondition, interval_join
from tilltape.operators.quantiles import compute_cumulative_counts, percentile
from tilltape.operators.routing import split_by_conditions

PAIR_PREFIXES = ("coffee_", "electronics_")


def mask_cards(purchases: DataFrame) -> DataFrame:
    """Mask credit card numbers, leaving other columns unchanged."""
    return purchases.withColumn("credit_card_number", retail.masked_card())


def to_patterns(purchases: DataFrame) -> DataFrame:
    """Select each purchase's ZIP code, item, date and amount, omitting customer details."""
    item = col("item_purchased").alias("item")
    amount = retail.purchase_total().alias("amount")
    return purchases.select("seq", "zip_code", item, "purchase_date", amount)


def to_earned_points(purchases: DataFrame, by_customer_id: bool = False) -> DataFrame:
    """Return each purchase's member, total and points. Members are identified by name unless ``by_customer_id``."""
    return purchases.select(
        "seq",
        (col("customer_id") if by_customer_id else retail.member_name()).alias(
            "member"
        ),
        retail.purchase_total().alias("purchase_total"),
        retail.reward_points().alias("current_points"),
    )


def to_rewards(purchases: DataFrame) -> DataFrame:
    """Build a stateless reward record per purchase: total points equal current points, and the day count is 0."""
    defaults = {
        "total_points": col("current_points"),
        "days_from_last_purchase": lit(0),
    }
    return to_earned_points(purchases).withColumns(defaults)


def to_audit_records(
    purchases: DataFrame, employee_id: str = retail.AUDITED_EMPLOYEE
) -> DataFrame:
    """Return the date, employee and item of each purchase processed by the audited employee."""
    audited = purchases.where(retail.is_sold_by(employee_id))
    return audited.select("seq", "purchase_date", "employee_id", "item_purchased")


def keyed_by_time(purchases: DataFrame) -> DataFrame:
    """Key each purchase by its date in epoch milliseconds."""
    return purchases.withColumn("msg_key", unix_millis("purchase_date"))


def with_customer_key(purchases: DataFrame) -> DataFrame:
    """Key each purchase by customer ID."""
    return purchases.withColumn("msg_key", col("customer_id"))


def split_by_department(
    purchases: DataFrame,
    departments: Sequence[str] = retail.ROUTED_DEPARTMENTS,
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Return one DataFrame per listed department, matched case-insensitively. Other purchases are dropped."""
    return split_by_conditions(
        purchases, {name: retail.in_department(name) for name in departments}, prefix
    )


def points_earned() -> Column:
    """Sum the reward points of a group of purchases."""
    return F.sum(zero_if_null(retail.reward_points()))


def sales_totals() -> list[Column]:
    """Build the sales aggregates ``purchase_count``, ``units`` and ``amount``. Sums are net of returns."""
    return [
        count("*").alias("purchase_count"),
        F.sum(zero_if_null("quantity")).alias("units"),
        F.sum(retail.purchase_total()).alias("amount"),
    ]


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute each item's lower median unit price as ``usual_price``."""
    price_counts = compute_cumulative_counts(sales, ["item_purchased"], "price")
    return price_counts.groupBy("item_purchased").agg(
        percentile("price", 50).alias("usual_price")
    )


def build_staff_roster(store_staff: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``store_id`` and lowercased ``employee`` ID."""
    return (
        store_staff.select("store_id", lower("employee_id").alias("employee"))
        .dropna()
        .distinct()
    )


def filter_attributable(purchases: DataFrame) -> DataFrame:
    """Keep purchases that have both a customer ID and a purchase date."""
    return purchases.where(
        col("customer_id").isNotNull() & col("purchase_date").isNotNull()
    )


def same_customer_within(window: timedelta) -> IntervalCondition:
    """Build a join condition matching purchases made by the same customer within ``window``."""
    return IntervalCondition(["customer_id"], "purchase_date", window)


def split_pair_sides(
    purchases: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return attributable coffee and electronics purchases, each with ``seq``, customer, date and ``columns``."""
    selected_cols = ["seq", "customer_id", "purchase_date", *columns]
    coffee, electronics = (
        filter_attributable(purchases)
        .where(retail.in_department(name))
        .select(selected_cols)
        for name in (retail.COFFEE, retail.ELECTRONICS)
    )
    return coffee, electronics


def to_pair_records(joined: DataFrame) -> DataFrame:
    """Merge the two sides of a join into one record. A missing side contributes no item and a price of 0.

    The amount is the sum of unit prices. Coffee is always the "first" purchase, even when it occurred later.
    """
    return joined.select(
        "coffee_seq",
        "electronics_seq",
        "customer_id",
        concat_ws("|", "coffee_item_purchased", "electronics_item_purchased").alias(
            "items"
        ),
        (finite_or_zero("coffee_price") + finite_or_zero("electronics_price")).alias(
            "total_amount"
        ),
        col("coffee_purchase_date").alias("first_purchase_time"),
        col("electronics_purchase_date").alias("second_purchase_time"),
    )


def correlate_purchases(
    purchases: DataFrame, window: timedelta = retail.PAIR_WINDOW, how: str = "inner"
) -> DataFrame:
    """Join each customer's coffee and electronics purchases made within ``window`` of each other."""
    coffee, electronics = split_pair_sides(purchases, "item_purchased", "price")
    return to_pair_records(
        interval_join(
            coffee, electronics, same_customer_within(window), how, PAIR_PREFIXES
        )
    )


def compute_time_to_electronics(
    purchases: DataFrame, window: timedelta, *columns: str
) -> DataFrame:
    """Return coffee purchases with ``wait_seconds`` until the customer's next electronics purchase.

    ``wait_seconds`` is null if there is no such purchase within ``window``.
    """
    routed = filter_attributable(purchases).where(retail.route() != retail.OTHER_ROUTE)
    electronics_at = when(
        retail.in_department(retail.ELECTRONICS), col("purchase_date")
    ).alias("electronics_at")
    events = routed.select(
        "seq", "customer_id", "purchase_date", *columns, electronics_at
    )
    coffee = with_nearest_event(
        events, ["customer_id"], "purchase_date", "electronics_at", forward=True
    )
    wait_micros = micros_between("purchase_date", "electronics_at")
    result = coffee.withColumn(
        "wait_seconds",
        when(wait_micros <= to_micros(window), wait_micros / to_micros(SECOND)),
    )
    return result.drop("electronics_at")
