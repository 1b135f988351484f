"""Traded volume per symbol. A symbol's sector and industry are taken from its first trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tilltape.functions.numbers import zero_if_null
from tilltape.operators.history import KeyedWindow, first_row, running_sum
from tilltape.operators.joins import LookupTable
from tilltape.operators.market import (
    volume_sort_order,
    to_listings,
    share_volume,
    aggregate_symbol_volumes,
    with_symbol,
)
from tilltape.operators.ranking import LEADERBOARD_SIZE, top_n
from tilltape.sources.tables import read_table


def share_volume_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's industry and all-time volume."""
    return aggregate_symbol_volumes(read_table(spark, data_dir, "trades")).drop(
        "first_seq"
    )


def fold_trades(trades: DataFrame, key: str = "symbol") -> DataFrame:
    """Aggregate trades by the ``key`` column, summing shares and taking other attributes from the first trade."""
    totals = (
        trades.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            share_volume().alias("shares"),
            count("*").alias("trade_count"),
            F.min("seq").alias("first_seq"),
        )
    )
    # Joining back on the unique seq has no skew and avoids sorting full rows in the aggregation.
    trade_details = trades.drop("arrived_at", key, "shares").withColumnRenamed(
        "seq", "first_seq"
    )
    joined = LookupTable(totals, ["first_seq"]).attach(trade_details, "inner")
    return joined.select(*totals.columns, *trade_details.drop("first_seq").columns)


def reduce_trades_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trades to one row per symbol."""
    return fold_trades(read_table(spark, data_dir, "trades"))


def replay_volume_changes(trades: DataFrame) -> DataFrame:
    """Build the volume table's changelog, with the retracted total and the new total for each trade."""
    symbol_trades = with_symbol(trades).select("seq", "symbol", "industry", "shares")
    history = KeyedWindow.of(symbol_trades, ["symbol"]).add(
        new_volume=running_sum("shares"), first=first_row("seq", "industry")
    )
    old_volume = when(
        col("seq") > col("first.seq"), col("new_volume") - zero_if_null("shares")
    )
    return history.rows.select(
        "seq", "symbol", "first.industry", old_volume.alias("old_volume"), "new_volume"
    )


def share_volume_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the per-symbol volume table over all trades."""
    return replay_volume_changes(read_table(spark, data_dir, "trades"))


def find_industry_conflicts(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Find volume whose stated and credited industries differ, with the symbol's count of distinct company names."""
    stated_volumes = (
        with_symbol(trades)
        .groupBy("symbol", col("industry").alias("stated_industry"))
        .agg(
            count("*").alias("trade_count"),
            share_volume().alias("shares"),
            F.min("seq").alias("first_seq"),
        )
    )
    credited_industry = min_by("stated_industry", "first_seq").over(
        Window.partitionBy("symbol")
    )
    mismatch = col("stated_industry").isNotNull() & ~col("stated_industry").eqNullSafe(
        col("credited_industry")
    )
    name_counts = (
        to_listings(companies)
        .groupBy("symbol")
        .agg(count_distinct("company_name").alias("listed_names"))
    )
    return (
        stated_volumes.withColumn("credited_industry", credited_industry)
        .where(mismatch)
        .join(name_counts, "symbol", "left")
        .fillna({"listed_names": 0})
        .select(
            "symbol",
            "stated_industry",
            "credited_industry",
            "trade_count",
            "shares",
            "listed_names",
        )
    )


def symbol_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume that the leaderboard credits to a different industry than the trades state."""
    return find_industry_conflicts(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "companies")
    )


def roll_up_volumes(trades: DataFrame) -> DataFrame:
    """Compute symbol count, total volume and the top five symbols' volume per industry, per sector and overall."""
    grouping_sets = {
        "industry": ("sector", "industry"),
        "sector": ("sector",),
        "total": (),
    }
    grouping_structs = [
        struct(
            lit(level).alias("level"),
            *(
                when(lit(name in group_cols), col(name)).alias(name)
                for name in grouping_sets["industry"]
            ),
        )
        for level, group_cols in grouping_sets.items()
    ]
    volumes = aggregate_symbol_volumes(trades, grouping_sets["industry"])
    exploded = volumes.select("symbol", "volume", inline(array(*grouping_structs)))
    keys = ["level", "sector", "industry"]
    top_symbols = top_n(exploded, keys, volume_sort_order(), LEADERBOARD_SIZE).select(
        *keys, col("volume").alias("leading")
    )
    return (
        exploded.unionByName(top_symbols, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            count("symbol").alias("symbols"),
            F.sum("volume").alias("volume"),
            F.sum("leading").alias("top_five_volume"),
        )
    )


def sector_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the volume table by industry and sector."""
    return roll_up_volumes(read_table(spark, data_dir, "trades"))
