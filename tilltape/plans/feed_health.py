"""Rejected-record metrics for each JSON log, used to detect faulty producers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tilltape.functions.times import utc_day
from tilltape.sources import wire
from tilltape.sources.tables import read_table


def count_rejects(
    purchase_log: DataFrame, trade_log: DataFrame, tick_log: DataFrame
) -> DataFrame:
    """Compute reject counts by reason and the overall reject rate, per log and arrival day.

    An empty quote is a tombstone and does not count as a reject.
    """
    quotes_df = wire.decode(tick_log, wire.QUOTE_FIELDS).replace(
        wire.EMPTY, wire.OK, "status"
    )
    decoded_logs = {
        "purchase_log": wire.decode(
            purchase_log, wire.PURCHASE_FIELDS, required=wire.REQUIRED_ROUTING_COLUMNS
        ),
        "trade_log": wire.decode(trade_log, wire.TRADE_FIELDS),
        "tick_log": quotes_df,
    }
    status_dfs = [
        df.select(lit(name).alias("log"), "arrived_at", "status")
        for name, df in decoded_logs.items()
    ]
    reasons = (wire.EMPTY, wire.BAD_JSON, wire.BAD_VALUE, wire.MISSING_FIELD)
    return (
        reduce(DataFrame.union, status_dfs)
        .groupBy("log", utc_day("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("records"),
            *(count_if(col("status") == reason).alias(reason) for reason in reasons),
            (count_if(col("status") != wire.OK) / count("*")).alias("reject_rate"),
        )
    )


def daily_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily reject counts and rates for all three JSON logs."""
    return count_rejects(
        *(
            read_table(spark, data_dir, log)
            for log in ("purchase_log", "trade_log", "tick_log")
        )
    )
