"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tilltape.functions.times import utc_day
from tilltape.operators.market import with_symbol
from tilltape.sources.stores import ReplaceableTable, publish_table
from tilltape.sources.tables import read_table
from tilltape.workspace import generate_unique_path

# 2**13 registers give a standard error of about 1.1% in at most 8 KB.
_HLL_PRECISION = 13

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000

# With this many counters, the error in a key's estimated count is at most 0.04% of the total.
_MAX_TRACKED_KEYS = 10_000


def summarise_store_days(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count and a HyperLogLog sketch of ``customers`` for each store and day."""
    # Hash the ids first because the sketch would otherwise skip empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_PRECISION).alias(
        "customers"
    )
    return (
        purchases.dropna(subset=["store_id", "customer_id", "purchase_date"])
        .groupBy("store_id", utc_day("purchase_date").alias("purchase_day"))
        .agg(count("*").alias("purchase_count"), customer_sketch)
    )


def estimate_reach(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Estimate each store's distinct customers per day and over the trailing ``days``, using only the sketches."""
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("store_id", date_add("purchase_day", "age").alias("purchase_day"))
        .agg(
            F.max(when(is_current_day, col("purchase_count"))).alias("purchase_count"),
            F.max(when(is_current_day, hll_sketch_estimate("customers"))).alias(
                "day_customers"
            ),
            hll_sketch_estimate(hll_union_agg("customers")).alias("period_customers"),
        )
        .where(col("purchase_count").isNotNull())
    )


def estimate_period_reach(spark: SparkSession, table: str, days: int = 28) -> DataFrame:
    """Estimate each store's distinct customers over the trailing ``days`` from the sketches stored at ``table``."""
    schema = (
        "store_id string, purchase_day date, purchase_count bigint, customers binary"
    )
    return estimate_reach(ReplaceableTable(spark, table, schema).read(), days)


def estimate_store_reach(purchases: DataFrame, table: str) -> DataFrame:
    """Write a sketch per store and day to ``table``, then estimate daily and trailing 7-day distinct customers."""
    publish_table(summarise_store_days(purchases), table)
    weekly_reach = estimate_period_reach(purchases.sparkSession, table, days=7)
    return weekly_reach.withColumnRenamed("period_customers", "week_customers")


def approx_store_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's daily and weekly distinct customers, storing the sketches in the shared directory."""
    return estimate_store_reach(
        read_table(spark, data_dir, "purchases"),
        generate_unique_path(spark, "store-days"),
    )


def estimate_trade_sizes(trades: DataFrame) -> DataFrame:
    """Estimate trade size percentiles per symbol, for use as block trade detection thresholds."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "shares", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_symbol(trades)
        .where(col("shares") > 0)
        .groupBy("symbol")
        .agg(
            count("*").alias("trade_count"),
            F.min("shares").alias("min_shares"),
            F.max("shares").alias("max_shares"),
            *(
                quantiles[index].alias(f"p{percent}_shares")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each symbol's trade sizes."""
    return estimate_trade_sizes(read_table(spark, data_dir, "trades"))


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find heavy hitters: every value in at least ``share`` of the non-null rows, and none below 80% of that."""
    threshold = 0.9 * share
    k = math.ceil(1 / threshold)
    top_k = call_function(
        "approx_top_k", col(column), lit(k), lit(max(_MAX_TRACKED_KEYS, 100 * k))
    )
    summary = df.where(col(column).isNotNull()).agg(
        top_k.alias("top"), count("*").alias("total")
    )
    candidates = summary.select(inline("top").alias("hot_key", "estimate"), "total")
    return candidates.where(col("estimate") >= threshold * col("total"))


def find_hot_keys(
    purchases: DataFrame, trades: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find the most frequent customers, items and symbols in the feeds, with their estimated row counts."""
    hot_keys_by_kind = {
        "customer": find_frequent_values(purchases, "customer_id", share),
        "item": find_frequent_values(purchases, "item_purchased", share),
        "symbol": find_frequent_values(trades, "symbol", share),
    }
    return reduce(
        DataFrame.union,
        [
            df.select(lit(kind).alias("kind"), "*")
            for kind, df in hot_keys_by_kind.items()
        ],
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys account for 1% or more of a feed's rows."""
    return find_hot_keys(
        read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "trades")
    )
