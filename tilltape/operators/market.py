"""Transformations of trades, ticks and listings shared by the brokerage jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    format_number,
    format_string,
    max_by,
    min_by,
)

from tilltape.functions.numbers import zero_if_null
from tilltape.functions.text import upper
from tilltape.operators.changelog import latest_per_key
from tilltape.operators.ranking import LEADERBOARD_SIZE, concat_by_rank, top_n


def with_symbol(rows: DataFrame) -> DataFrame:
    """Drop rows with a null symbol, since they cannot be keyed."""
    return rows.where(col("symbol").isNotNull())


def share_volume() -> Column:
    """Sum traded shares as a 64-bit integer. Buys and sells both add, and corrections subtract."""
    return F.sum(zero_if_null("shares"))


def aggregate_symbol_volumes(
    trades: DataFrame, attributes: Sequence[str] = ("industry",)
) -> DataFrame:
    """Return each symbol's ``volume`` and ``first_seq``, with the ``attributes`` of its first trade.

    Pre-aggregating by the attributes lets the pass over all trades use a numeric hash aggregate.
    """
    grouped = with_symbol(trades).groupBy("symbol", *attributes)
    partial_volumes = grouped.agg(
        share_volume().alias("volume"), F.min("seq").alias("first_seq")
    )
    merge_aggs = volume_merge_aggregates(attributes)
    return partial_volumes.groupBy("symbol").agg(
        *(expr.alias(name) for name, expr in merge_aggs.items())
    )


def volume_merge_aggregates(
    attributes: Sequence[str] = ("industry",)
) -> dict[str, Column]:
    """Return the aggregate expressions that merge partial results of ``aggregate_symbol_volumes``."""
    first_values = {name: min_by(name, "first_seq") for name in attributes}
    return {**first_values, "volume": F.sum("volume"), "first_seq": F.min("first_seq")}


def volume_sort_order() -> list[Column]:
    """Return the sort order for all leaderboards: volume descending, with ties broken by symbol."""
    return [desc("volume"), asc("symbol")]


def rank_within_industry(volumes: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` symbols by volume per industry, excluding symbols with a null industry."""
    ranked = top_n(
        volumes.where(col("industry").isNotNull()), ["industry"], volume_sort_order(), n
    )
    return ranked.select("industry", "place", "symbol", "volume")


def format_leaderboards(ranked: DataFrame) -> DataFrame:
    """Format one string per industry, with each entry (e.g. ``1)ABCD:12,500``) surrounded by newlines."""
    entry = format_string("\n%s)%s:%s\n", "place", "symbol", format_number("volume", 0))
    return ranked.groupBy("industry").agg(
        F.max("place").alias("entries"), concat_by_rank(entry, "").alias("leaderboard")
    )


def to_listings(companies: DataFrame) -> DataFrame:
    """Normalize company symbols to their uppercase trading form, dropping records with a null symbol."""
    return with_symbol(companies).withColumn("symbol", upper("symbol"))


def get_latest_listings(companies: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest company record for each trading symbol."""
    return latest_per_key(
        to_listings(companies).select("symbol", "seq", *columns), ["symbol"]
    ).drop("seq")


def last_ticks(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick by ``seq``, in batch or streaming. A null price is a tombstone."""
    grouped = with_symbol(ticks).groupBy("symbol")
    return grouped.agg(F.max("seq").alias("seq"), max_by("price", "seq").alias("price"))
