"""Consume the quote log as a stream of ticks and as a table of the latest price per key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions.text import format_labelled_line
from tilltape.functions.times import period_end
from tilltape.operators.changelog import latest_per_key
from tilltape.operators.history import KeyedWindow, key_total, previous_row
from tilltape.sources import wire
from tilltape.sources.stores import KeyedTable
from tilltape.sources.tables import QUOTE_FEEDS, STREAM_FEED, TABLE_FEED
from tilltape.streaming.job import LATEST, Flow, StreamJob

FLUSH_INTERVAL = timedelta(seconds=15)
STREAM_LABEL = "ticker-stream"
TABLE_LABEL = "ticker-table"

_QUOTE_SCHEMA = (
    "msg_key string, seq bigint, symbol string, price double, deleted boolean"
)


def decode_quotes(log: DataFrame, *copied: str) -> DataFrame:
    """Decode both quote feeds. An empty payload is a valid tombstone that marks its key as ``deleted``."""
    records = wire.decode(log.where(col("feed").isin(*QUOTE_FEEDS)), wire.QUOTE_FIELDS)
    is_tombstone = col("status") == wire.EMPTY
    status = when(is_tombstone, wire.OK).otherwise(col("status")).alias("status")
    return records.select(
        "feed",
        status,
        "msg_key",
        "seq",
        "symbol",
        "price",
        is_tombstone.alias("deleted"),
        *copied,
    )


def get_stream_ticks(records: DataFrame) -> DataFrame:
    """Return all valid records from the stream feed, including those with a null key."""
    return (
        wire.get_accepted_records(records)
        .where(col("feed") == STREAM_FEED)
        .drop("feed")
    )


def get_latest_table_changes(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each key in the table feed."""
    keyed_records = wire.get_accepted_records(records).where(
        (col("feed") == TABLE_FEED) & col("msg_key").isNotNull()
    )
    return latest_per_key(keyed_records.drop("feed"), ["msg_key"])


def format_quote_lines(quotes: DataFrame, label: str) -> DataFrame:
    """Return each quote's ``seq`` and a ``line`` formatted as ``[label]: key, value``. Tombstones show ``null``."""
    value = when(~col("deleted"), wire.encode(wire.QUOTE_FIELDS))
    return quotes.select(
        "seq", format_labelled_line(label, "msg_key", value).alias("line")
    )


def latest_quotes_table(job: StreamJob) -> KeyedTable:
    """Return the table that stores a ticker job's latest quote or tombstone for each key."""
    return KeyedTable(
        job.spark, job.path("prices"), _QUOTE_SCHEMA, ["msg_key"], newest_by="seq"
    )


def show_ticker(job: StreamJob) -> list[StreamingQuery]:
    """Emit every tick from the stream feed and the latest value per key from the table feed.

    Writes ``ticks``, ``stream_lines``, ``table_lines`` (at most one line per key per flush) and
    ``quarantine``, and upserts the ``prices`` table. Flushes every 15 seconds by default.
    """
    prices_table = latest_quotes_table(job)
    stream_lines = job.lines("stream_lines")
    table_lines = job.lines("table_lines")

    def process_batch(records: DataFrame, batch_id: int) -> None:
        ticks = get_stream_ticks(records)
        changes = get_latest_table_changes(records)
        job.append(
            batch_id,
            {"ticks": ticks, "quarantine": wire.get_rejected_records(records)},
            lambda: prices_table.upsert(changes, batch_id),
            lambda: stream_lines.append(
                format_quote_lines(ticks, STREAM_LABEL).drop("seq"), batch_id
            ),
            lambda: table_lines.append(
                format_quote_lines(changes, TABLE_LABEL).drop("seq"), batch_id
            ),
        )

    return job.run(
        "tick_log",
        Flow("ticker", decode_quotes, process_batch),
        flush_interval=FLUSH_INTERVAL,
    )


def read_stream_and_table_views(job: StreamJob) -> DataFrame:
    """Return the union of a ticker job's ticks and non-deleted table rows, tagged by ``feed``."""
    ticks = job.log("ticks").read().drop("deleted").withColumn("feed", lit(STREAM_FEED))
    latest_quotes = (
        latest_quotes_table(job).read_live().withColumn("feed", lit(TABLE_FEED))
    )
    return ticks.unionByName(latest_quotes).select(
        "feed", "seq", "msg_key", "symbol", "price"
    )


def ticker_table_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full quote log and return both the stream and table views."""
    job = StreamJob.over_table(spark, data_dir, "tick_log")
    show_ticker(job)
    return read_stream_and_table_views(job)


def print_ticks(job: StreamJob, label: str = STREAM_LABEL) -> list[StreamingQuery]:
    """Emit each valid record from the stream feed as a ``[label]: key, value`` line.

    Writes ``lines`` (plain text, also printed if the job has a console), ``printed`` (the same lines with their
    ``seq``) and ``quarantine``.
    """

    def prepare(log: DataFrame) -> DataFrame:
        return decode_quotes(log.where(col("feed") == STREAM_FEED))

    def process_batch(records: DataFrame, batch_id: int) -> None:
        lines = format_quote_lines(get_stream_ticks(records), label)
        outputs = {"printed": lines, "quarantine": wire.get_rejected_records(records)}
        job.append(
            batch_id,
            outputs,
            lambda: job.lines("lines").append(lines.drop("seq"), batch_id),
        )

    return job.run("tick_log", Flow("print", prepare, process_batch))


def labelled_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full quote log and return the printed lines."""
    job = StreamJob.over_table(spark, data_dir, "tick_log")
    print_ticks(job)
    return job.log("printed").read()


def push_live_prices(
    job: StreamJob, period: timedelta = FLUSH_INTERVAL
) -> list[StreamingQuery]:
    """Consume the table feed from the latest offset and emit the price changes in each ``period``.

    Writes ``updates``, each with its previous price and processing time. At most one update is emitted per key,
    batch and arrival-time window (ending at ``flush_at``), so a lagging job emits the updates it would have emitted
    in real time. Unchanged prices and tombstones for absent keys are suppressed.
    Also writes ``quarantine`` and upserts ``prices``. The trigger interval defaults to ``period``.
    """
    prices_table = latest_quotes_table(job)

    def prepare(log: DataFrame) -> DataFrame:
        table_feed = log.where(col("feed") == TABLE_FEED).withColumn(
            "flush_at", period_end("arrived_at", period)
        )
        # Spark checkpoints the batch timestamp, so a replayed batch gets the same read_at value.
        return decode_quotes(table_feed, "flush_at").withColumn(
            "read_at", current_timestamp()
        )

    def get_price_updates(quotes: DataFrame, stored_quotes: DataFrame) -> DataFrame:
        history = latest_per_key(quotes, ["msg_key", "flush_at"]).unionByName(
            stored_quotes, allowMissingColumns=True
        )
        stored_seq = key_total(when(col("flush_at").isNull(), col("seq")))
        with_previous = (
            KeyedWindow.of(history, ["msg_key"])
            .add(old=previous_row("price"), shown_seq=stored_seq)
            .rows
        )
        is_newer = col("shown_seq").isNull() | (col("seq") > col("shown_seq"))
        changed = with_previous.where(
            is_newer & ~col("price").eqNullSafe(col("old.price"))
        )
        return changed.select(*quotes.columns, col("old.price").alias("old_price"))

    def process_batch(records: DataFrame, batch_id: int) -> None:
        quotes = (
            wire.get_accepted_records(records).dropna(subset="msg_key").drop("feed")
        )
        with prices_table.touched_by(quotes, batch_id) as stored_quotes:
            job.append(
                batch_id,
                {
                    "updates": get_price_updates(quotes, stored_quotes),
                    "quarantine": wire.get_rejected_records(records),
                },
                lambda: prices_table.upsert(
                    get_latest_table_changes(records).select(stored_quotes.columns),
                    batch_id,
                ),
            )

    return job.run(
        "tick_log",
        Flow("live_prices", prepare, process_batch),
        start=LATEST,
        flush_interval=period,
    )
