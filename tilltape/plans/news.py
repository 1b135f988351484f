"""Publish the industry news feed and measure trading activity around headlines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from tilltape.functions.times import MINUTE, add_duration
from tilltape.operators.asof import with_prefix_sums
from tilltape.operators.changelog import latest_per_key
from tilltape.sources.stores import AppendLog
from tilltape.sources.tables import read_table
from tilltape.workspace import generate_unique_path


def get_distinct_industries(companies: DataFrame) -> DataFrame:
    """Return the distinct non-null industries across all company records, including superseded ones."""
    return companies.select("industry").dropna().distinct()


def distinct_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industries used as keys in the news feed."""
    return get_distinct_industries(read_table(spark, data_dir, "companies"))


def publish_headlines(
    companies: DataFrame, industry_news: DataFrame, table: str
) -> DataFrame:
    """Append each listed industry's latest headline (null if it has none) to a log keyed by industry."""
    news_df = industry_news.where(col("headline").isNotNull()).select(
        "industry", "seq", "headline"
    )
    latest_df = latest_per_key(news_df, ["industry"]).withColumnRenamed(
        "seq", "news_seq"
    )
    log = AppendLog(companies.sparkSession, table)
    batch_id = log.next_batch()
    log.append(
        get_distinct_industries(companies).join(latest_df, "industry", "left"), batch_id
    )
    return log.read_batch(batch_id)


def industry_news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one headline per listed industry to a new log under the shared directory, and return its rows."""
    companies_df, news_df = (
        read_table(spark, data_dir, table) for table in ("companies", "industry_news")
    )
    return publish_headlines(
        companies_df, news_df, generate_unique_path(spark, "headlines")
    )


def measure_news_reaction(
    industry_news: DataFrame, trades: DataFrame, window: timedelta = 20 * MINUTE
) -> DataFrame:
    """Compute the industry's trade count and share volume in the ``window`` before and starting at each headline.

    Prefix sums are looked up at the three boundaries of the two windows, so the cost per headline does
    not depend on the number of trades in them.
    """
    activity_df = trades.select(
        "seq", "industry", "traded_at", "shares", lit(1).alias("trades")
    )
    boundaries = array(
        *(add_duration("arrived_at", offset * window) for offset in (-1, 0, 1))
    )
    boundaries_df = industry_news.where(col("industry").isNotNull()).select(
        "seq", "industry", posexplode(boundaries).alias("edge", "traded_at")
    )
    metrics = ["trades", "shares"]

    def get_prefix_sum(boundary_index: int, metric: str) -> Column:
        return F.max(when(col("edge") == boundary_index, col(metric)))

    agg_exprs = [
        (get_prefix_sum(index + 1, metric) - get_prefix_sum(index, metric)).alias(
            f"{metric}_{period}"
        )
        for metric in metrics
        for index, period in enumerate(("before", "after"))
    ]
    prefix_sums_df = with_prefix_sums(
        boundaries_df, activity_df, ["industry"], "traded_at", metrics
    )
    return prefix_sums_df.groupBy("seq", "industry").agg(*agg_exprs)


def news_volume_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trading activity in the 20 minutes before and after each headline."""
    news_df, trades_df = (
        read_table(spark, data_dir, table) for table in ("industry_news", "trades")
    )
    return measure_news_reaction(news_df, trades_df)
