"""Table views of the tick changelog. The highest ``seq`` per symbol is current; a null price is a tombstone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log,
    max_by,
    stddev_samp,
    when,
)

from tilltape.functions.numbers import is_finite
from tilltape.functions.times import SECOND, period_end, utc_day
from tilltape.operators.changelog import latest_per_key
from tilltape.operators.history import KeyedWindow, previous_row, running_max
from tilltape.operators.market import get_latest_listings, last_ticks, with_symbol
from tilltape.periods import CUTOFF
from tilltape.sources import wire
from tilltape.sources.stores import KeyedTable
from tilltape.sources.tables import QUOTE_FEEDS, TABLE_FEED, read_table
from tilltape.workspace import generate_unique_path


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest-price table: the latest tick per symbol, excluding deleted symbols."""
    return last_ticks(read_table(spark, data_dir, "ticks")).where(
        col("price").isNotNull()
    )


def describe_tick_changes(ticks: DataFrame) -> DataFrame:
    """Classify each tick as an insert, update or delete on the latest-price table, with old and new prices."""
    history = KeyedWindow.of(with_symbol(ticks).drop("arrived_at"), ["symbol"]).add(
        before=previous_row("price")
    )
    old_price = col("before.price")
    new_price = col("price")
    change_type = (
        when(new_price.isNull(), "delete")
        .when(old_price.isNull(), "insert")
        .otherwise("update")
    )
    return history.rows.select(
        "seq",
        "symbol",
        change_type.alias("change"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
    )


def tick_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to rebuild the latest-price table."""
    return describe_tick_changes(read_table(spark, data_dir, "ticks"))


def coalesce_ticks(
    ticks: DataFrame, flush_interval: timedelta = 15 * SECOND
) -> DataFrame:
    """Emit one update per symbol and flush interval, as a caching table would, with the number of ticks coalesced."""
    latest_price = max_by("price", "seq")
    return (
        with_symbol(ticks)
        .groupBy("symbol", period_end("arrived_at", flush_interval).alias("flush_at"))
        .agg(
            F.max("seq").alias("last_seq"),
            latest_price.alias("price"),
            latest_price.isNull().alias("deleted"),
            count("*").alias("absorbed"),
        )
    )


def tick_coalesced_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the price changelog to at most one update per symbol every 15 seconds."""
    return coalesce_ticks(read_table(spark, data_dir, "ticks"))


def merge_price_load(ticks: DataFrame, table: str, load: int) -> DataFrame:
    """Upsert a load of ticks into the stored latest-price table and return the merge action per symbol.

    Loads are numbered from 0. The table retains tombstones with their ``seq``, so replaying old ticks,
    even under a new load number, cannot restore a deleted symbol or a stale price.
    """
    schema = "symbol string, seq bigint, price double"
    price_table = KeyedTable(
        ticks.sparkSession, table, schema, ["symbol"], newest_by="seq"
    )
    if price_table.is_new_load(load):
        price_table.upsert(last_ticks(ticks), load)
    old_prices = price_table.read(before=load).toDF("symbol", "old_seq", "old_price")
    new_prices = price_table.read(before=load + 1).toDF(
        "symbol", "last_seq", "new_price"
    )
    action = (
        when(col("old_price").isNull(), "inserted")
        .when(col("new_price").isNull(), "deleted")
        .when(col("old_seq") == col("last_seq"), "kept")
        .otherwise("updated")
    )
    return (
        new_prices.join(old_prices, "symbol", "left")
        .where(col("old_price").isNotNull() | col("new_price").isNotNull())
        .select("symbol", action.alias("action"), "old_price", "new_price", "last_seq")
    )


def latest_price_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load the ticks that arrived before ``cutoff``, then merge the rest as one incremental load."""
    ticks = read_table(spark, data_dir, "ticks")
    table = generate_unique_path(spark, "prices")
    is_before_cutoff = col("arrived_at") < cutoff
    merge_price_load(ticks.where(is_before_cutoff), table, load=0)
    return merge_price_load(ticks.where(~is_before_cutoff), table, load=1)


def compact_quote_log(tick_log: DataFrame) -> DataFrame:
    """Compact the table feed to the latest parseable record per key, leaving those records unchanged.

    The result is itself a quote log, from which the ticker can restore the same table without replaying
    the full history. Tombstones are retained so it can also be applied on top of an older table.
    """
    keyed = tick_log.where((col("feed") == TABLE_FEED) & col("msg_key").isNotNull())
    decoded = wire.decode(keyed.withColumn("text", col("payload")), wire.QUOTE_FIELDS)
    valid_records = decoded.where(
        col("status").isin(wire.OK, wire.EMPTY)
    ).withColumnRenamed("text", "payload")
    return latest_per_key(valid_records.select(tick_log.columns), ["msg_key"])


def compacted_quote_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table feed after log compaction."""
    return compact_quote_log(read_table(spark, data_dir, "tick_log"))


def reconcile_feeds(tick_log: DataFrame) -> DataFrame:
    """Compare the raw payloads of the two quote feeds per key, and check whether the latest ones match."""
    is_table_feed, is_stream_feed = (col("feed") == feed for feed in QUOTE_FEEDS)
    payload_stats = (
        tick_log.where(col("msg_key").isNotNull() & (is_table_feed | is_stream_feed))
        .groupBy("msg_key", "payload")
        .agg(
            count_if(is_table_feed).alias("in_table"),
            count_if(is_stream_feed).alias("in_stream"),
            F.max(when(is_table_feed, col("seq"))).alias("table_seq"),
            F.max(when(is_stream_feed, col("seq"))).alias("stream_seq"),
        )
    )
    count_diff = col("in_table") - col("in_stream")
    # The feeds agree if the table feed's latest payload is also the stream feed's latest.
    latest_agrees = max_by("stream_seq", "table_seq") == F.max("stream_seq")
    return payload_stats.groupBy("msg_key").agg(
        F.sum("in_table").alias("table_records"),
        F.sum("in_stream").alias("stream_records"),
        F.sum(greatest(count_diff, lit(0))).alias("only_in_table"),
        F.sum(greatest(-count_diff, lit(0))).alias("only_in_stream"),
        coalesce(latest_agrees, lit(False)).alias("latest_agrees"),
    )


def tick_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the table feed and the stream feed received the same quotes for each key."""
    return reconcile_feeds(read_table(spark, data_dir, "tick_log"))


def measure_volatility(ticks: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each symbol's stddev of daily log returns, lowest price-to-peak ratio and stated volatility."""
    valid_ticks = with_symbol(ticks).where((col("price") > 0) & is_finite("price"))
    daily_stats = (
        KeyedWindow.of(valid_ticks, ["symbol"])
        .add(peak=running_max("price"))
        .rows.groupBy("symbol", utc_day("arrived_at").alias("day"))
        .agg(
            max_by("price", "seq").alias("close"),
            F.min(col("price") / col("peak")).alias("worst"),
        )
    )
    previous_close = lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    realised = (
        daily_stats.withColumn("daily_return", log(col("close") / previous_close))
        .groupBy("symbol")
        .agg(
            count("*").alias("quoted_days"),
            stddev_samp("daily_return").alias("realised_volatility"),
            F.min("worst").alias("worst_ratio"),
        )
    )
    stated = get_latest_listings(companies, "volatility").withColumnRenamed(
        "volatility", "stated_volatility"
    )
    return realised.join(stated, "symbol", "left")


def symbol_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's realised and stated volatility, and its price-to-peak ratio at maximum drawdown."""
    return measure_volatility(
        read_table(spark, data_dir, "ticks"), read_table(spark, data_dir, "companies")
    )
