"""Audit reports over the purchase history. No report exposes card digits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    length,
    struct,
    translate,
    when,
)

from tilltape.functions import retail
from tilltape.functions.numbers import finite_or_null, is_finite, zero_if_null
from tilltape.functions.text import lower
from tilltape.operators.asof import with_nearest_event
from tilltape.operators.history import KeyedWindow, running_sum
from tilltape.operators.joins import LookupTable
from tilltape.operators.purchases import compute_median_prices
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize

_CARD_NUMBER_PATTERN = r"\A[0-9]{13,}\z"


def find_card_leaks(purchases: DataFrame) -> DataFrame:
    """Return purchases that would still expose card digits after masking, one row per finding.

    ``long_tail`` means the fourth card segment, which is left unmasked, is longer than four characters.
    ``card_in_item`` means the card number appears in the item text, which is not masked.
    """
    digits, item = (
        translate(column, "- ", "")
        for column in ("credit_card_number", "item_purchased")
    )
    findings = array(
        when(length(retail.card_suffix()) > 4, "long_tail"),
        when(
            item.contains(digits) & digits.rlike(_CARD_NUMBER_PATTERN), "card_in_item"
        ),
    )
    findings_df = purchases.select(
        "seq", explode(findings).alias("finding"), "store_id", "employee_id"
    )
    return findings_df.where(col("finding").isNotNull())


def card_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases that are unsafe to share even after masking."""
    return find_card_leaks(read_table(spark, data_dir, "purchases"))


def find_discounters(
    purchases: DataFrame, fraction: float = retail.UNDERPRICED_RATIO
) -> DataFrame:
    """Count each employee's sales below ``fraction`` of the item's median price and sum the lost revenue."""
    is_sale = (col("price") >= 0) & is_finite("price") & (col("quantity") > 0)
    sales_df = purchases.dropna(subset=["employee_id", "item_purchased"]).where(is_sale)
    is_underpriced = col("price") < col("usual_price") * fraction
    lost_revenue = col("quantity") * (col("usual_price") - col("price"))
    return (
        LookupTable(compute_median_prices(sales_df), ["item_purchased"])
        .attach(sales_df)
        .groupBy(lower("employee_id").alias("employee_id"))
        .agg(
            count("*").alias("sale_count"),
            count_if(is_underpriced).alias("underpriced"),
            (count_if(is_underpriced) / count("*")).alias("rate"),
            zero_if_null(F.sum(when(is_underpriced, lost_revenue))).alias("shortfall"),
        )
    )


def employee_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each employee sells below half the median price, to prioritize monitoring."""
    return find_discounters(read_table(spark, data_dir, "purchases"))


def trace_returns(purchases: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that item and flag discrepancies.

    ``finding`` is the first that applies, or null: ``untraceable`` (missing customer, item or date),
    ``never_bought``, ``more_units`` (cumulative returns exceed the purchased quantity) or ``higher_price``.
    """
    keys = ["customer_id", "item_purchased"]
    is_traceable = col("customer_id").isNotNull() & col("item_purchased").isNotNull()
    is_traceable &= col("purchase_date").isNotNull()
    is_sale = is_traceable & (col("quantity") > 0)
    is_return = col("quantity") < 0
    sale_cols = ["seq", "quantity", finite_or_null("price").alias("price")]
    events_df = purchases.where(is_sale | is_return).select(
        *keys,
        *sale_cols,
        "purchase_date",
        "employee_id",
        when(is_sale, struct(*sale_cols)).alias("sale"),
    )
    finding = (
        when(~is_traceable, "untraceable")
        .when(col("sale").isNull(), "never_bought")
        .when(col("returned") + col("sale.quantity") < 0, "more_units")
        .when(col("price") > col("sale.price"), "higher_price")
    )
    returns_df = with_nearest_event(
        events_df, keys, "purchase_date", "sale"
    ).withColumn("sale_seq", col("sale.seq"))
    sale_window = KeyedWindow.of(
        materialize(returns_df), ["sale_seq"], ["purchase_date", "seq"]
    )
    cumulative_df = sale_window.add(returned=running_sum("quantity")).rows
    return cumulative_df.select(
        "seq", "sale_seq", "customer_id", "employee_id", finding.alias("finding")
    )


def return_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every return with its original sale, to identify unsupported refunds."""
    return trace_returns(read_table(spark, data_dir, "purchases"))
