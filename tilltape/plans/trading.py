"""Reports on individual trades and traders. A trade is a sell unless it is flagged as a purchase."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    least,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tilltape.functions.numbers import (
    finite_or_null,
    floor_div,
    is_finite,
    zero_if_null,
)
from tilltape.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_start,
)
from tilltape.operators.asof import as_of_join, with_nearest_event
from tilltape.operators.history import KeyedWindow, last_non_null, next_row, running_sum
from tilltape.operators.joins import LookupTable
from tilltape.operators.market import last_ticks
from tilltape.operators.similarity import find_similar_sets
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize


def _is_buy() -> Column:
    return col("is_purchase").eqNullSafe(True)


def compare_with_quotes(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each trade's price with the latest quote at trade time, using an as-of join."""
    trade_prices = trades.select("seq", "symbol", "share_price", "traded_at")
    joined = as_of_join(
        trade_prices, ticks, ["symbol"], "traded_at", "arrived_at", "tick"
    )
    quote = col("tick.price")
    ratio = when(
        is_finite("share_price") & is_finite(quote) & (quote > 0),
        col("share_price") / quote,
    )
    return joined.select(
        "seq",
        "symbol",
        "share_price",
        col("tick.seq").alias("tick_seq"),
        quote.alias("quote_price"),
        ratio.alias("price_ratio"),
    )


def trades_at_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the latest quote as of its trade time."""
    return compare_with_quotes(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "ticks")
    )


def value_positions(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each customer's net position per symbol and its market value at the latest price."""
    keys = ["customer_id", "symbol"]
    bought, sold = (
        zero_if_null(F.sum(when(side, col("shares"))))
        for side in (_is_buy(), ~_is_buy())
    )
    positions = (
        trades.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            bought.alias("bought"),
            sold.alias("sold"),
            (bought - sold).alias("net_shares"),
        )
    )
    prices = LookupTable(
        last_ticks(ticks).select(
            "symbol", finite_or_null("price").alias("latest_price")
        ),
        ["symbol"],
    )
    market_value = (col("net_shares") * col("latest_price")).alias("market_value")
    return prices.attach(positions).select(
        *positions.columns, "latest_price", market_value
    )


def customer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open and closed positions with their market value."""
    return value_positions(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "ticks")
    )


def build_price_bars(trades: DataFrame) -> DataFrame:
    """Build hourly OHLC bars per symbol by trade time, with volume and volume-weighted average price (VWAP)."""
    price = col("share_price")
    is_valid = (col("shares") > 0) & (price > 0) & is_finite(price)
    sort_key = struct("traded_at", "seq")
    return (
        trades.dropna(subset=["symbol", "traded_at"])
        .where(is_valid)
        .groupBy("symbol", period_start("traded_at", HOUR).alias("hour_start"))
        .agg(
            min_by(price, sort_key).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            max_by(price, sort_key).alias("close_price"),
            F.sum("shares").alias("volume"),
            (F.sum(price * col("shares")) / F.sum("shares")).alias("weighted_price"),
            count("*").alias("trade_count"),
        )
    )


def hourly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price bar for each symbol and hour with at least one trade."""
    return build_price_bars(read_table(spark, data_dir, "trades"))


def find_quick_resales(trades: DataFrame, window: timedelta = 20 * MINUTE) -> DataFrame:
    """Find sells that follow the same customer's latest buy of the same symbol within ``window``."""
    keys = ["customer_id", "symbol"]
    valid_trades = trades.dropna(subset=[*keys, "traded_at"]).where(col("shares") > 0)
    trade_cols = ["seq", "traded_at", "shares", "share_price"]
    events = valid_trades.select(
        *keys, *trade_cols, when(_is_buy(), struct(*trade_cols)).alias("buy")
    )
    holding_micros = micros_between("buy.traded_at", "traded_at")
    return (
        with_nearest_event(events, keys, "traded_at", "buy")
        .where(holding_micros <= to_micros(window))
        .select(
            col("seq").alias("sell_seq"),
            col("buy.seq").alias("buy_seq"),
            *keys,
            floor_div(holding_micros, to_micros(SECOND)).alias("held_seconds"),
            least("shares", "buy.shares").alias("matched_shares"),
            col("buy.share_price").alias("buy_price"),
            col("share_price").alias("sell_price"),
        )
    )


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sells made within 20 minutes after a buy."""
    return find_quick_resales(read_table(spark, data_dir, "trades"))


def match_lots(trades: DataFrame) -> DataFrame:
    """Match buys and sells per customer and symbol in FIFO order by trade time.

    The nth share bought is matched to the nth share sold, regardless of which came first. Matched shares form
    a ``closed`` lot with a ``gain``; the unmatched remainder is ``long`` for a buy and ``short`` for a sell.

    Each trade covers an interval of its side's cumulative share count, and the interval endpoints define the lot
    boundaries. This avoids joining buys to sells and lets a skewed key be distributed across tasks.
    """
    keys = ["customer_id", "symbol"]
    valid_trades = trades.dropna(subset=[*keys, "traded_at"]).where(
        (col("shares") > 0) & is_finite("share_price")
    )
    with_side = valid_trades.select(
        *keys, "seq", "traded_at", "shares", "share_price", _is_buy().alias("is_buy")
    )
    cumulative = (
        KeyedWindow.of(with_side, [*keys, "is_buy"], ["traded_at", "seq"])
        .add(end=running_sum("shares"))
        .rows
    )
    boundaries = materialize(
        cumulative.withColumn("backwards", -col("end")).drop("traded_at", "shares")
    )

    trade = struct("seq", "share_price")
    is_buy = col("is_buy")
    lot_trades = {
        "buy": last_non_null(when(is_buy, trade)),
        "sell": last_non_null(when(~is_buy, trade)),
    }
    lots = (
        KeyedWindow.of(boundaries, keys, ["backwards", "is_buy"])
        .add(**lot_trades, start=next_row("end"))
        .rows
    )
    shares = col("end") - zero_if_null("start.end")
    lot_kind = (
        when(col("sell").isNull(), "long")
        .when(col("buy").isNull(), "short")
        .otherwise("closed")
    )
    return lots.where(shares > 0).select(
        col("buy.seq").alias("buy_seq"),
        col("sell.seq").alias("sell_seq"),
        lot_kind.alias("kind"),
        *keys,
        shares.alias("shares"),
        (shares * (col("sell.share_price") - col("buy.share_price"))).alias("gain"),
    )


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closed lots with their realised gains, and all open lots."""
    return match_lots(read_table(spark, data_dir, "trades"))


def find_similar_traders(
    trades: DataFrame, threshold: float = 0.6, min_symbols: int = 8
) -> DataFrame:
    """Find all customer pairs whose sets of traded symbols have a similarity of at least ``threshold``.

    Symbols are deduplicated per customer, so set size is bounded by the number of symbols, not the number of trades.
    """
    customer_symbols = (
        trades.select(col("customer_id").alias("owner"), "symbol").dropna().distinct()
    )
    symbol_sets = customer_symbols.groupBy("owner").agg(
        sort_array(collect_list("symbol")).alias("members")
    )
    pairs = find_similar_sets(
        symbol_sets.where(size("members") >= min_symbols), threshold
    )
    return pairs.toDF("customer_a", "customer_b", "shared_symbols", "similarity")


def similar_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates for coordinated trading: customer pairs whose symbols overlap by 60% or more."""
    return find_similar_traders(read_table(spark, data_dir, "trades"))
