"""Sales reports. Null and non-finite values count as 0, and returns are subtracted from totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    when,
)

from tilltape.functions.retail import PAIR_WINDOW
from tilltape.functions.text import lower
from tilltape.functions.times import utc_day, utc_week_start, within
from tilltape.operators.graph.pagerank import pagerank
from tilltape.operators.history import KeyedWindow, previous_row
from tilltape.operators.purchases import filter_attributable, sales_totals
from tilltape.operators.ranking import LEADERBOARD_SIZE, top_n
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize


def rank_items(purchases: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` items by units sold for each zip code and week."""
    keys = ["zip_code", "week_start"]
    item_sales = (
        purchases.dropna(subset=["zip_code", "item_purchased", "purchase_date"])
        .withColumns(
            {
                "week_start": utc_week_start("purchase_date"),
                "item": col("item_purchased"),
            }
        )
        .groupBy(*keys, "item")
        .agg(*sales_totals())
    )
    return top_n(item_sales, keys, [desc("units"), "item"], size).select(
        *keys, "place", "item", "units", "amount"
    )


def top_items_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items for each zip code and week."""
    return rank_items(read_table(spark, data_dir, "purchases"))


def roll_up_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate sales and distinct customers by store, department and day, with subtotals and a grand total.

    ``level`` distinguishes nulls introduced by the rollup from nulls in the source data.
    """
    group_cols = ["store_id", "department", "purchase_day"]
    level = lit(["day", "department", "store", "total"])[bit_count(grouping_id())]
    return (
        purchases.withColumns(
            {
                "department": lower("department"),
                "purchase_day": utc_day("purchase_date"),
            }
        )
        .rollup(group_cols)
        .agg(
            level.alias("level"),
            count_distinct("customer_id").alias("customers"),
            *sales_totals(),
        )
        .select("level", *group_cols, "purchase_count", "customers", "units", "amount")
    )


def department_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rollup for all purchases, from daily totals up to the grand total."""
    return roll_up_sales(read_table(spark, data_dir, "purchases"))


def rank_item_flow(purchases: DataFrame, window: timedelta = PAIR_WINDOW) -> DataFrame:
    """Score items by PageRank over the item-to-item purchase transition graph.

    When a customer buys two different items consecutively within ``window``, the weight of the edge
    from the first item to the second increases by 1.
    """
    order = ["purchase_date", "seq"]
    events = (
        filter_attributable(purchases)
        .select("customer_id", *order, col("item_purchased").alias("dst"))
        .dropna()
    )
    lagged = (
        KeyedWindow.of(events, ["customer_id"], order)
        .add(before=previous_row("dst", "purchase_date"))
        .rows
    )
    is_transition = (col("before.dst") != col("dst")) & within(
        "before.purchase_date", "purchase_date", window
    )
    # Purchases with no incoming transition get a null source, so their items remain nodes in the graph.
    transitions = lagged.groupBy(
        when(is_transition, col("before.dst")).alias("src"), "dst"
    )
    transitions = materialize(transitions.agg(count_if(is_transition).alias("weight")))
    edges = transitions.where(col("src").isNotNull())
    in_weights = transitions.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    out_weights = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    scores = pagerank(in_weights.select("node"), edges)
    weights = in_weights.join(out_weights, "node", "left").fillna({"out_weight": 0})
    return weights.join(scores, "node").withColumnRenamed("node", "item")


def item_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's PageRank score, for choosing cross-sell targets."""
    return rank_item_flow(read_table(spark, data_dir, "purchases"))
