"""Deduplicate trades resent by producer retries before they inflate downstream aggregates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions.times import HOUR, to_micros, within
from tilltape.operators.history import KeyedWindow, next_row, previous_row
from tilltape.sources import wire
from tilltape.sources.stores import SnapshotTable
from tilltape.sources.tables import SCHEMAS
from tilltape.streaming.job import Flow, OrderingRequirement, StreamJob
from tilltape.workspace import cached

# The timestamp comes first: it distinguishes most trades, and sorts compare their first column fastest.
_DEDUP_COLUMNS = [
    "traded_at",
    *(field.column for field in wire.TRADE_FIELDS if field.column != "traded_at"),
]


def recent_trades_table(job: StreamJob) -> SnapshotTable:
    """Return the dedup state table: each trade's last occurrence, if it arrived at or after ``since`` (epoch micros)."""
    return SnapshotTable(
        job.spark, job.path("recent"), f"{SCHEMAS['trades']}, since bigint"
    )


def drop_resent_trades(
    job: StreamJob, horizon: timedelta = HOUR
) -> list[StreamingQuery]:
    """Append typed trades to ``kept``, except duplicates that arrive within ``horizon`` of the previous occurrence.

    Duplicates match on every column except offset and arrival time, and go to ``dropped``. A dropped duplicate
    also counts as a previous occurrence, so continuous retries stay suppressed. The ``recent`` state table
    retains trades for twice the horizon; the logs are read only if arrival times jump back beyond what it covers.
    """
    is_duplicate = within("arrived_at", "before.arrived_at", horizon)

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        arrival_micros = unix_micros("arrived_at")
        min_arrival, last_arrival = (
            micros or 0
            for micros in trades.agg(
                F.min(arrival_micros), max_by(arrival_micros, "seq")
            ).first()
        )
        previous_df, complete_since = _load_previous_trades(
            job, batch_id, min_arrival - to_micros(horizon)
        )
        cutoff = max(complete_since, last_arrival - 2 * to_micros(horizon))

        combined_df = trades.withColumn("is_new", lit(True)).unionByName(
            previous_df, allowMissingColumns=True
        )
        windowed_df = (
            KeyedWindow.of(combined_df, _DEDUP_COLUMNS)
            .add(before=previous_row("arrived_at"), after=next_row("seq"))
            .rows
        )
        is_dropped = col("is_new") & is_duplicate
        is_recent = col("after").isNull() & (arrival_micros >= cutoff)
        with cached(windowed_df.where(is_dropped | is_recent)) as filtered_df:
            state_df = filtered_df.where(is_recent).select(
                *trades.columns, lit(cutoff).cast("bigint").alias("since")
            )
            outputs = {"dropped": filtered_df.where(is_dropped).select(trades.columns)}
            job.append(
                batch_id,
                outputs,
                lambda: recent_trades_table(job).replace(state_df, batch_id),
            )
        job.append(
            batch_id,
            {
                "kept": trades.join(
                    job.log("dropped").read_batch(batch_id), "seq", "left_anti"
                )
            },
        )

    return job.run(
        "trades",
        Flow(
            "dedup",
            lambda trades: trades,
            process_batch,
            order=OrderingRequirement.STRICT,
        ),
    )


def _load_previous_trades(
    job: StreamJob, batch_id: int, lookback_start: int
) -> tuple[DataFrame, int]:
    """Return trades from earlier batches and the time (epoch micros) from which they include every last occurrence."""
    state_df = recent_trades_table(job).read(before=batch_id)
    state_row = state_df.select("since").first()
    if state_row is None or state_row.since <= lookback_start:
        return state_df.drop("since"), (
            lookback_start if state_row is None else state_row.since
        )
    history_df = (
        job.log("kept")
        .read(before=batch_id)
        .unionByName(job.log("dropped").read(before=batch_id))
    )
    is_in_lookback = col("arrived_at") >= timestamp_micros(lit(lookback_start))
    # A duplicate with a higher offset supersedes one in the lookback regardless of arrival time, so include them all.
    min_seq = history_df.where(is_in_lookback).agg(F.min("seq")).first()[0]
    return history_df.where(col("seq") >= lit(min_seq)), lookback_start


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return the deduplicated result."""
    job = StreamJob.over_table(spark, data_dir, "trades")
    drop_resent_trades(job)
    return job.log("kept").read().drop("arrived_at")
