"""Price statistics and alerts over the typed tick stream, where a null price is a tombstone for its symbol."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions.numbers import is_finite, zero_if_null
from tilltape.functions.times import HOUR, to_micros, add_duration
from tilltape.operators.changelog import latest_per_key
from tilltape.operators.history import KeyedWindow, last_non_null, next_row, running_sum
from tilltape.operators.joins import LookupTable
from tilltape.operators.market import get_latest_listings, last_ticks, with_symbol
from tilltape.operators.smoothing import decayed_sum
from tilltape.sources.stores import KeyedTable
from tilltape.sources.tables import read_table
from tilltape.streaming.job import Flow, OrderingRequirement, StreamJob
from tilltape.workspace import cached


def industry_stats_table(job: StreamJob) -> KeyedTable:
    """Return the table that stores the job's per-industry price statistics."""
    schema = """industry string, live_symbols bigint, mean_price double, low_price double, high_price double,
        top_symbol string, deleted boolean"""
    return KeyedTable(job.spark, job.path("industries"), schema, ["industry"])


def summarise_prices(prices: DataFrame) -> DataFrame:
    """Compute statistics per ``industry`` from a DataFrame with one ``price`` per symbol."""
    price_desc_key = struct((-col("price")).alias("negated"), "symbol")
    return (
        prices.where(is_finite("price") & col("industry").isNotNull())
        .groupBy("industry")
        .agg(
            count("*").alias("live_symbols"),
            avg("price").alias("mean_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.min(price_desc_key)["symbol"].alias("top_symbol"),
        )
    )


def keep_industry_prices(job: StreamJob, companies: DataFrame) -> list[StreamingQuery]:
    """Maintain per-industry statistics over each symbol's latest price in the ``industries`` table.

    The latest prices are held in streaming state. Each batch re-aggregates them, so superseded and deleted prices
    drop out, and upserts the industries that changed. An industry with no remaining symbols is soft-deleted.
    """
    industry_lookup = LookupTable(
        get_latest_listings(companies, "industry"), ["symbol"]
    )
    stats_table = industry_stats_table(job)

    def process_batch(prices: DataFrame, batch_id: int) -> None:
        current = summarise_prices(industry_lookup.attach(prices))
        previous = stats_table.read_live(before=batch_id)
        updates = current.join(previous, current.columns, "left_anti").withColumn(
            "deleted", lit(False)
        )
        deletes = previous.join(current, "industry", "left_anti").withColumn(
            "deleted", lit(True)
        )
        stats_table.upsert(updates.unionByName(deletes), batch_id)

    return job.run(
        "ticks", Flow("industry_prices", last_ticks, process_batch, "complete")
    )


def stream_industry_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the per-industry price statistics."""
    job = StreamJob.over_table(spark, data_dir, "ticks")
    keep_industry_prices(job, read_table(spark, data_dir, "companies"))
    return industry_stats_table(job).read_live()


def stale_alerts_table(job: StreamJob) -> KeyedTable:
    """Return the table that stores the job's stale-quote alerts."""
    schema = """seq bigint, symbol string, price double, stale_from timestamp, stale_until timestamp,
        deleted boolean"""
    return KeyedTable(job.spark, job.path("alerts"), schema, ["seq"])


def alert_on_stale_quotes(
    job: StreamJob, patience: timedelta = HOUR
) -> list[StreamingQuery]:
    """Write an alert to the ``alerts`` table for every price with no subsequent tick within ``patience``.

    Staleness is measured in stream time, the latest arrival time of any tick. An alert opens as soon as stream
    time passes the threshold, and the symbol's next tick closes it by setting ``stale_until``. If that tick
    turns out to have arrived in time, the alert is soft-deleted. State is stored in the ``last_ticks`` table.
    """
    schema = (
        "seq bigint, arrived_at timestamp, symbol string, price double, clock bigint"
    )
    state_table = KeyedTable(job.spark, job.path("last_ticks"), schema, ["symbol"])
    alerts = stale_alerts_table(job)

    def is_stale_at(as_of_micros: Column) -> Column:
        is_overdue = as_of_micros - unix_micros("arrived_at") > to_micros(patience)
        return coalesce(col("price").isNotNull() & is_overdue, lit(False))

    def get_alert_changes(
        ticks: DataFrame, previous_stream_time: int | None, stream_time: int | None
    ) -> DataFrame:
        ticks_with_next = (
            KeyedWindow.of(ticks, ["symbol"]).add(after=next_row("arrived_at")).rows
        )
        is_stale = is_stale_at(
            coalesce(unix_micros("after.arrived_at"), lit(stream_time))
        )
        was_open = col("clock").isNotNull() & is_stale_at(lit(previous_stream_time))
        return ticks_with_next.where(
            when(was_open, col("after").isNotNull()).otherwise(is_stale)
        ).select(
            "seq",
            "symbol",
            "price",
            add_duration("arrived_at", patience).alias("stale_from"),
            col("after.arrived_at").alias("stale_until"),
            (~is_stale).alias("deleted"),
        )

    def process_batch(new_ticks: DataFrame, batch_id: int) -> None:
        # Only stored ticks have a ``clock`` value: the stream time of the batch that wrote them.
        ticks = new_ticks.unionByName(
            state_table.read(before=batch_id), allowMissingColumns=True
        )
        previous_stream_time, stream_time = ticks.agg(
            F.max("clock"), F.max(greatest("clock", unix_micros("arrived_at")))
        ).first()
        latest_ticks = latest_per_key(new_ticks, ["symbol"]).withColumn(
            "clock", lit(stream_time).cast("bigint")
        )
        job.together(
            lambda: alerts.upsert(
                get_alert_changes(ticks, previous_stream_time, stream_time), batch_id
            ),
            lambda: state_table.upsert(latest_ticks, batch_id),
        )

    return job.run(
        "ticks",
        Flow(
            "stale_quotes", with_symbol, process_batch, order=OrderingRequirement.STRICT
        ),
    )


def stream_stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the open and closed alerts."""
    job = StreamJob.over_table(spark, data_dir, "ticks")
    alert_on_stale_quotes(job)
    return stale_alerts_table(job).read_live()


def _count_since_delete(ticks: DataFrame) -> DataFrame:
    """Add ``ticks_seen``, the running sum of ``steps`` since the symbol's last delete, and a segment ID, ``run``."""
    windowed = (
        KeyedWindow.of(ticks, ["symbol"])
        .add(count=running_sum("steps"))
        .add(run=last_non_null(when(col("price").isNull(), col("count"))))
    )
    numbered_ticks = windowed.rows.withColumns(
        {"run": zero_if_null("run"), "ticks_seen": col("count") - zero_if_null("run")}
    )
    return numbered_ticks.drop("count", "steps")


def smooth_prices(job: StreamJob, weight: float = 0.2) -> list[StreamingQuery]:
    """Append every priced tick to ``smoothed`` with its symbol's exponential moving average (EMA).

    ``weight`` is the smoothing factor for new prices. The EMA starts at a symbol's first price and resets
    after a delete. The ``memory`` table persists each symbol's EMA between batches.
    """
    schema = "symbol string, seq bigint, smoothed_price double, ticks_seen bigint"
    state_table = KeyedTable(job.spark, job.path("memory"), schema, ["symbol"])
    smoothed_log = job.log("smoothed")
    is_delete = col("price").isNull()

    def prepare(ticks: DataFrame) -> DataFrame:
        valid_ticks = with_symbol(ticks).where(is_delete | is_finite("price"))
        return valid_ticks.select(
            "symbol", "seq", "price", (~is_delete).cast("bigint").alias("steps")
        )

    def process_batch(ticks: DataFrame, batch_id: int) -> None:
        # Seed with the stored EMA as a single full-weight tick that represents all earlier ticks.
        seed_ticks = state_table.read(before=batch_id, keys_of=ticks).toDF(
            *ticks.columns
        )
        combined_ticks = ticks.withColumn("is_new", lit(True)).union(
            seed_ticks.withColumn("is_new", lit(False))
        )
        needs_smoothing = col("is_new") & (col("ticks_seen") > 1)
        with cached(
            _count_since_delete(combined_ticks).where(~is_delete)
        ) as numbered_ticks:
            weighted_price = col("price") * when(needs_smoothing, weight).otherwise(1.0)
            ema_df = decayed_sum(
                numbered_ticks,
                ["symbol", "run"],
                "ticks_seen",
                weighted_price,
                1 - weight,
                "average",
            )
            ema = (
                when(needs_smoothing, col("average"))
                .otherwise(col("price"))
                .alias("smoothed_price")
            )
            smoothed_log.append(
                ema_df.where("is_new").select(
                    "seq", "symbol", "price", ema, "ticks_seen"
                ),
                batch_id,
            )
        deletes = ticks.where(is_delete).select("seq", "symbol")
        state_updates = (
            smoothed_log.read_batch(batch_id)
            .drop("price")
            .unionByName(deletes, allowMissingColumns=True)
        )
        state_table.upsert(latest_per_key(state_updates, ["symbol"]), batch_id)

    return job.run(
        "ticks",
        Flow("smoothing", prepare, process_batch, order=OrderingRequirement.STRICT),
    )


def stream_smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the smoothed prices."""
    job = StreamJob.over_table(spark, data_dir, "ticks")
    smooth_prices(job)
    return job.log("smoothed").read()
