"""Streaming leaderboards of the most traded symbols in each industry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions.times import HOUR, LATENESS, MINUTE, to_interval_string
from tilltape.operators.changelog import latest_per_key
from tilltape.operators.market import (
    format_leaderboards,
    volume_sort_order,
    rank_within_industry,
    share_volume,
    aggregate_symbol_volumes,
    volume_merge_aggregates,
)
from tilltape.operators.ranking import LEADERBOARD_SIZE, top_n
from tilltape.sources import wire
from tilltape.sources.stores import KeyedTable
from tilltape.streaming.ingest import decode_trades
from tilltape.streaming.job import Flow, StreamJob
from tilltape.streaming.lateness import (
    get_valid_rows,
    set_aside,
    invalid_timestamp_reason,
)
from tilltape.workspace import cached

FLUSH_INTERVAL = timedelta(seconds=10)


def publish_leaderboards(
    job: StreamJob, size: int = LEADERBOARD_SIZE
) -> list[StreamingQuery]:
    """Sum shares per symbol over the trade log and publish each industry's leaderboard when it changes.

    Writes ``boards`` (text, keyed by industry) and ``quarantine``, logs the number of leaderboards published
    per batch, and maintains the ``volumes`` table. Rankings use the volumes of all symbols, so a symbol that
    drops off a leaderboard can re-enter it. The default trigger interval is 10 seconds.
    """
    schema = "symbol string, industry string, volume bigint, first_seq bigint"
    volumes = KeyedTable(job.spark, job.path("volumes"), schema, ["symbol"])

    def prepare(log_df: DataFrame) -> DataFrame:
        return decode_trades(log_df).select(
            "seq", "status", "symbol", "industry", "shares"
        )

    def update_leaderboards(trades: DataFrame, batch_id: int) -> None:
        volumes.accumulate(
            aggregate_symbol_volumes(trades), batch_id, volume_merge_aggregates()
        )
        previous, current = (
            format_leaderboards(rank_within_industry(volumes.read(before), size))
            for before in (batch_id, batch_id + 1)
        )
        job.append(
            batch_id, {"boards": current.join(previous, current.columns, "left_anti")}
        )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        trades = wire.get_accepted_records(records)
        job.append(
            batch_id,
            {"quarantine": wire.get_rejected_records(records)},
            lambda: update_leaderboards(trades, batch_id),
        )

    return job.run(
        "trade_log",
        Flow("leaderboard", prepare, process_batch),
        flush_interval=FLUSH_INTERVAL,
    )


def get_latest_leaderboards(job: StreamJob) -> DataFrame:
    """Return the latest leaderboard that the job published for each industry."""
    return latest_per_key(
        job.log("boards").read_numbered(), ["industry"], "batch"
    ).drop("batch")


def industry_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire trade log and return the final leaderboards."""
    job = StreamJob.over_table(spark, data_dir, "trade_log")
    publish_leaderboards(job)
    return get_latest_leaderboards(job)


def sliding_leaderboards_table(job: StreamJob) -> KeyedTable:
    """Return the table that stores the job's sliding-window leaderboards."""
    schema = "window_start timestamp, industry string, place int, symbol string, volume bigint"
    return KeyedTable(
        job.spark, job.path("boards"), schema, ["window_start", "industry", "place"]
    )


def keep_sliding_boards(
    job: StreamJob,
    length: timedelta = HOUR,
    slide: timedelta = 20 * MINUTE,
    tolerance: timedelta = LATENESS,
    size: int = LEADERBOARD_SIZE,
) -> list[StreamingQuery]:
    """Rank symbols in the typed trade stream by volume, per industry and sliding event-time window.

    Maintains the ``volumes`` and ``boards`` tables; each batch re-ranks only the affected leaderboards.
    Trades with no symbol or industry, or whose arrival and event times differ by more than ``tolerance``,
    are written to ``left_out``, and their count is logged.
    """
    schema = "window_start timestamp, industry string, symbol string, volume bigint"
    leaderboard_keys = ["window_start", "industry"]
    volumes = KeyedTable(
        job.spark, job.path("volumes"), schema, [*leaderboard_keys, "symbol"]
    )
    leaderboards = sliding_leaderboards_table(job)

    def prepare(trades: DataFrame) -> DataFrame:
        missing_key_reason = when(
            col("symbol").isNull() | col("industry").isNull(), "unnamed"
        )
        reason = coalesce(
            missing_key_reason, invalid_timestamp_reason("traded_at", tolerance)
        ).alias("reason")
        return trades.select("seq", "industry", "symbol", "shares", "traded_at", reason)

    def update_leaderboards(trades: DataFrame, batch_id: int) -> None:
        window = F.window(
            "traded_at", to_interval_string(length), to_interval_string(slide)
        )
        windowed = trades.withColumn("window_start", window["start"])
        with cached(
            windowed.groupBy(volumes.keys).agg(share_volume().alias("volume"))
        ) as batch_volumes:
            volumes.accumulate(batch_volumes, batch_id, {"volume": F.sum("volume")})
            affected_volumes = volumes.read(
                before=batch_id + 1, keys_of=batch_volumes.select(leaderboard_keys)
            )
            leaderboards.upsert(
                top_n(affected_volumes, leaderboard_keys, volume_sort_order(), size),
                batch_id,
            )

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        job.append(
            batch_id,
            {"left_out": set_aside(trades)},
            lambda: update_leaderboards(get_valid_rows(trades), batch_id),
        )

    return job.run("trades", Flow("sliding_boards", prepare, process_batch))


def stream_sliding_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return the leaderboards for every window."""
    job = StreamJob.over_table(spark, data_dir, "trades")
    keep_sliding_boards(job)
    return sliding_leaderboards_table(job).read()
