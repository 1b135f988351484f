"""Leaderboards of each industry's most traded symbols: current, end-of-day and per flush."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    date_from_unix_date,
    dense_rank,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    nth_value,
    row_number,
    sequence,
    sort_array,
    unix_date,
    when,
)

from tilltape.functions.numbers import zero_if_null
from tilltape.functions.times import SECOND, period_end, utc_day
from tilltape.operators.joins import LookupTable
from tilltape.operators.market import (
    format_leaderboards,
    volume_sort_order,
    rank_within_industry,
    share_volume,
    aggregate_symbol_volumes,
    with_symbol,
)
from tilltape.operators.ranking import LEADERBOARD_SIZE
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize

_INDUSTRY_DAY_KEYS = ["industry", "day"]
_SYMBOL_DAY_KEYS = ["industry", "day", "symbol"]


def rank_symbols(trades: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each industry's top symbols by all-time volume, one row per rank."""
    return rank_within_industry(aggregate_symbol_volumes(trades), size)


def top_symbols_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most traded symbols in each industry."""
    return rank_symbols(read_table(spark, data_dir, "trades"))


def leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time leaderboards in the text format that the streaming job publishes."""
    return format_leaderboards(top_symbols_by_industry(spark, data_dir))


def _compute_daily_standings(trades: DataFrame) -> DataFrame:
    """Compute each ranked symbol's cumulative ``volume`` at the end of every trading day since its first trade.

    Days on which only other symbols traded are forward-filled. ``opening`` is the start-of-day volume
    (null on the symbol's first day), and ``gained`` is the volume added that day before corrections.
    """
    gross_volume = F.sum(greatest("shares", lit(0))).alias("gained")
    by_day = trades.groupBy("symbol", "industry", "day")
    daily_df = materialize(
        by_day.agg(
            share_volume().alias("shares"), gross_volume, F.min("seq").alias("seq")
        )
    )
    # Safe to collect: the list is bounded by the number of calendar days, not the number of trades.
    trading_days = lit(
        daily_df.agg(sort_array(collect_set(unix_date("day")))).first()[0]
    ).cast("array<int>")

    window = Window.partitionBy("symbol").orderBy("traded_on")
    cumulative_df = (
        daily_df.withColumn(
            "industry", min_by("industry", "seq").over(Window.partitionBy("symbol"))
        )
        .where(col("industry").isNotNull())
        .groupBy("symbol", "industry", unix_date("day").alias("traded_on"))
        .agg(F.sum("shares").alias("shares"), F.sum("gained").alias("gained"))
        .withColumns(
            {
                "volume": F.sum("shares").over(window),
                "next_day": lead("traded_on").over(window),
            }
        )
        .withColumn("opening", lag("volume").over(window))
    )
    valid_until = coalesce("next_day", lit(2**31 - 1))
    valid_days = F.filter(
        trading_days, lambda day: (day >= col("traded_on")) & (day < valid_until)
    )
    is_forward_filled = col("day") > col("traded_on")
    return cumulative_df.withColumn("day", explode(valid_days)).select(
        "symbol",
        "industry",
        date_from_unix_date("day").alias("day"),
        "volume",
        when(is_forward_filled, col("volume"))
        .otherwise(col("opening"))
        .alias("opening"),
        when(is_forward_filled, 0).otherwise(col("gained")).alias("gained"),
    )


def track_daily_places(trades: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each industry's all-time leaderboard at the end of every trading day, with previous-day ranks."""
    dated_df = (
        with_symbol(trades)
        .where(col("traded_at").isNotNull())
        .withColumn("day", utc_day("traded_at"))
    )
    rank = row_number().over(
        Window.partitionBy("day", "industry").orderBy(volume_sort_order())
    )
    return (
        _compute_daily_standings(dated_df)
        .withColumn("place", rank)
        .withColumn(
            "previous_place",
            lag("place").over(Window.partitionBy("symbol").orderBy("day")),
        )
        .where(col("place") <= size)
        .select(
            col("day").alias("trade_day"),
            "industry",
            "place",
            "symbol",
            "volume",
            "previous_place",
        )
    )


def daily_leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five symbols per industry, with their previous-day ranks."""
    return track_daily_places(read_table(spark, data_dir, "trades"))


def replay_board_changes(
    trades: DataFrame,
    flush_interval: timedelta = 10 * SECOND,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return every flush at which an industry's leaderboard changed in membership or order.

    Daily totals prune the input to the days on which a leaderboard can change and the symbols that can
    appear on it. Only those are replayed flush by flush, each day independently from its opening volumes.
    """
    windowed_df = with_symbol(trades).withColumn(
        "flush_at", period_end("arrived_at", flush_interval)
    )
    windowed_df = windowed_df.withColumn("day", utc_day("flush_at"))
    candidates = LookupTable(
        _find_leaderboard_candidates(_compute_daily_standings(windowed_df), size),
        ["symbol", "day"],
    )
    replay_df = candidates.attach(windowed_df.drop("industry"), "inner").where(
        "is_followed"
    )
    deltas_df = replay_df.groupBy(*_SYMBOL_DAY_KEYS, "flush_at").agg(
        share_volume().alias("shares")
    )
    opening_df = candidates.table.select(
        *_SYMBOL_DAY_KEYS, col("opening").alias("shares")
    ).dropna()
    snapshots_df = _build_leaderboard_snapshots(
        deltas_df.unionByName(opening_df, allowMissingColumns=True), size
    )
    previous_snapshot = lag("board").over(
        Window.partitionBy(_INDUSTRY_DAY_KEYS).orderBy("moment")
    )
    return (
        snapshots_df.withColumn("previous_board", previous_snapshot)
        .where(
            col("flush_at").isNotNull()
            & ~col("board").eqNullSafe(col("previous_board"))
        )
        .select("industry", "flush_at", "board", "previous_board", "leader_volume")
    )


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each industry's top five, replayed with a 10-second flush interval."""
    return replay_board_changes(read_table(spark, data_dir, "trades"))


def _find_leaderboard_candidates(standings_df: DataFrame, size: int) -> DataFrame:
    """Return candidate symbols and their ``opening`` volumes for the days on which a leaderboard can change.

    A symbol's intraday volume is bounded by ``low`` and ``high``. If that range overlaps no other, its
    rank cannot change, so its trades are replayed (``is_followed``) only if it ranks first.
    """
    is_new = col("opening").isNull()
    low = col("low")
    high = col("high")
    bounds_df = standings_df.withColumns(
        {
            "low": when(~is_new, col("volume") - col("gained")),
            "high": zero_if_null("opening") + col("gained"),
        }
    )
    desc_window = Window.partitionBy(_INDUSTRY_DAY_KEYS).orderBy(low.desc(), "symbol")
    asc_window = Window.partitionBy(_INDUSTRY_DAY_KEYS).orderBy(low, desc("symbol"))
    preceding_frame = (Window.unboundedPreceding, -1)
    threshold = nth_value(low, size).over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    low_above = lag(low).over(desc_window)
    high_below = F.max(high).over(asc_window.rowsBetween(*preceding_frame))
    return (
        bounds_df.withColumn("is_outranked", coalesce(high < threshold, lit(False)))
        .where(~col("is_outranked"))
        .withColumns(
            {
                "can_move": is_new | (high >= low_above) | (low <= high_below),
                "leads": low_above.isNull(),
            }
        )
        .withColumn(
            "is_contested",
            bool_or("can_move").over(Window.partitionBy(_INDUSTRY_DAY_KEYS)),
        )
        .where("is_contested")
        .select(
            *_SYMBOL_DAY_KEYS,
            "opening",
            (col("can_move") | col("leads")).alias("is_followed"),
        )
    )


def _build_leaderboard_snapshots(deltas_df: DataFrame, size: int) -> DataFrame:
    """Build a leaderboard per industry, day and ``moment``: start of day (null ``flush_at``) and each flush."""
    day_window = Window.partitionBy(_INDUSTRY_DAY_KEYS)
    symbol_window = Window.partitionBy(_SYMBOL_DAY_KEYS).orderBy("since")
    snapshot_window = Window.partitionBy(*_INDUSTRY_DAY_KEYS, "moment")
    rank_window = snapshot_window.orderBy(volume_sort_order())
    snapshot_cols = {
        "place": row_number().over(rank_window),
        "board": concat_ws(
            ",",
            "symbol",
            *(lead("symbol", offset).over(rank_window) for offset in range(1, size)),
        ),
        "flush_at": F.max("flush_at").over(
            rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    return (
        deltas_df.withColumn("since", dense_rank().over(day_window.orderBy("flush_at")))
        .withColumn("last", F.max("since").over(day_window))
        .withColumns(
            {
                "volume": F.sum("shares").over(symbol_window),
                "next": lead("since").over(symbol_window),
            }
        )
        .withColumn(
            "moment", explode(sequence("since", coalesce(col("next") - 1, "last")))
        )
        .withColumns(snapshot_cols)
        .where(col("place") == 1)
        .withColumnRenamed("volume", "leader_volume")
    )
