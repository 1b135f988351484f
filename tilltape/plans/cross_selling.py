"""Correlate purchases by event time over the full history, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from tilltape.functions.retail import PAIR_WINDOW
from tilltape.functions.text import lower
from tilltape.functions.times import utc_week_start
from tilltape.operators.intervals import count_interval_matches, mark_interval_matches
from tilltape.operators.joins import LookupTable
from tilltape.operators.purchases import (
    filter_attributable,
    correlate_purchases,
    split_pair_sides,
    same_customer_within,
    compute_time_to_electronics,
)
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize


def purchase_pairs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all coffee and electronics pairs, including those a streaming job drops as late data."""
    return correlate_purchases(read_table(spark, data_dir, "purchases"))


def correlate_with_leftovers(
    purchases: DataFrame, window: timedelta = PAIR_WINDOW
) -> DataFrame:
    """Full outer join coffee and electronics purchases; ``kind`` labels each row as a pair or an unmatched side."""
    match_type = (
        when(col("electronics_seq").isNull(), "coffee_only")
        .when(col("coffee_seq").isNull(), "electronics_only")
        .otherwise("pair")
    )
    pairs_df = correlate_purchases(purchases, window, how="full")
    seq_cols = ["coffee_seq", "electronics_seq"]
    return pairs_df.select(
        *seq_cols, match_type.alias("kind"), *pairs_df.drop(*seq_cols).columns
    )


def purchase_pairs_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all coffee and electronics pairs, plus the unmatched purchases from either side."""
    return correlate_with_leftovers(read_table(spark, data_dir, "purchases"))


def measure_conversion(
    purchases: DataFrame, window: timedelta = PAIR_WINDOW
) -> DataFrame:
    """Compute coffee-to-electronics conversion within ``window`` and mean time to convert, per store and week."""
    coffee_count = count("*")
    converted_count = count("wait_seconds")
    return (
        compute_time_to_electronics(purchases, window, "store_id")
        .groupBy("store_id", utc_week_start("purchase_date").alias("week_start"))
        .agg(
            coffee_count.alias("coffees"),
            converted_count.alias("converted"),
            (converted_count / coffee_count).alias("conversion"),
            avg("wait_seconds").alias("mean_wait_seconds"),
        )
    )


def cross_sell_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly conversion from coffee to electronics at each store."""
    return measure_conversion(read_table(spark, data_dir, "purchases"))


def measure_item_affinity(
    purchases: DataFrame, window: timedelta = PAIR_WINDOW
) -> DataFrame:
    """Compute pair counts, confidence and lift for each drink and electronics item bought together.

    Pairs are counted without being materialized, since their number grows quadratically with account activity.
    """
    coffee_df, electronics_df = split_pair_sides(
        purchases.where(col("item_purchased").isNotNull()), "item_purchased"
    )
    match_counts_df = count_interval_matches(
        coffee_df.withColumnRenamed("item_purchased", "coffee_item"),
        electronics_df.withColumnRenamed("item_purchased", "electronics_item"),
        same_customer_within(window),
        by=["electronics_item"],
    )
    item_keys = ["coffee_item", "electronics_item"]
    counts_df = materialize(
        match_counts_df.groupBy(*item_keys, "customer_id")
        .agg(F.sum("partners").alias("pairs"))
        .groupBy(item_keys)
        .agg(F.sum("pairs").alias("pairs"), count("*").alias("customers"))
    )
    total_pairs = counts_df.agg(F.sum("pairs")).first()[0]
    stats_df = counts_df
    for key in item_keys:
        stats_df = LookupTable(
            counts_df.groupBy(key).agg(F.sum("pairs").alias(f"{key}_pairs")), [key]
        ).attach(stats_df)
    confidence = col("pairs") / col("coffee_item_pairs")
    lift = confidence / (col("electronics_item_pairs") / lit(total_pairs))
    return stats_df.select(
        *item_keys,
        "pairs",
        "customers",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def cross_sell_item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which drinks and electronics items are bought together, and their lift."""
    return measure_item_affinity(read_table(spark, data_dir, "purchases"))


def relate_departments(
    purchases: DataFrame, window: timedelta = PAIR_WINDOW
) -> DataFrame:
    """Compute the share of each department's purchases that co-occur with each other department within ``window``."""
    valid_df = filter_attributable(purchases).where(col("department").isNotNull())
    visits_df = valid_df.select(
        "seq", "customer_id", "purchase_date", lower("department").alias("department")
    )
    other_visits_df = visits_df.withColumnRenamed("department", "other_department")
    matches_df = (
        mark_interval_matches(
            visits_df,
            other_visits_df,
            same_customer_within(window),
            by=["other_department"],
        )
        .where(col("partnered") & (col("department") != col("other_department")))
        .groupBy("department", "other_department")
        .agg(count("*").alias("accompanied"))
    )
    totals_df = visits_df.groupBy("department").agg(count("*").alias("purchase_count"))
    return matches_df.join(totals_df, "department").withColumn(
        "rate", col("accompanied") / col("purchase_count")
    )


def department_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence rates for department pairs, to identify candidates for cross-sell offers."""
    return relate_departments(read_table(spark, data_dir, "purchases"))
