"""Publish typed rows as JSON logs for downstream jobs. Reruns publish only new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, get_json_object, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions.numbers import is_finite, round_to_cent
from tilltape.functions.text import upper
from tilltape.operators.market import with_symbol
from tilltape.sources import wire
from tilltape.sources.tables import QUOTE_FEEDS
from tilltape.streaming.job import Flow, StreamJob


def publish_purchases(job: StreamJob) -> list[StreamingQuery]:
    """Publish unmasked purchases as a JSON log with null message keys.

    Writes valid rows to ``records`` and rows with a non-finite price, which JSON cannot represent, to ``rejects``.
    """
    return job.run(
        "purchases", *_build_publish_flows(job, wire.PURCHASE_FIELDS, "price")
    )


def publish_trades(job: StreamJob) -> list[StreamingQuery]:
    """Publish trades as a JSON log with null message keys.

    Writes valid rows to ``records`` and rows with a non-finite price, which JSON cannot represent, to ``rejects``.
    """
    return job.run(
        "trades", *_build_publish_flows(job, wire.TRADE_FIELDS, "share_price")
    )


def publish_quotes(job: StreamJob) -> list[StreamingQuery]:
    """Publish ticks to both quote feeds, keyed by uppercase symbol, with prices rounded to the cent.

    Writes the ``table`` and ``stream`` logs, which together form a quote log. Deletes are tombstones (null payload).
    """

    def prepare(ticks: DataFrame) -> DataFrame:
        quotes = with_symbol(ticks).where(col("price").isNull() | is_finite("price"))
        quotes = quotes.withColumns(
            {"symbol": upper("symbol"), "price": round_to_cent("price")}
        )
        payload = when(col("price").isNotNull(), wire.encode(wire.QUOTE_FIELDS))
        return quotes.select(
            "seq",
            "arrived_at",
            col("symbol").alias("msg_key"),
            payload.alias("payload"),
        )

    def build_outputs(quotes: DataFrame) -> dict[str, DataFrame]:
        return {feed: quotes.withColumn("feed", lit(feed)) for feed in QUOTE_FEEDS}

    return job.run("ticks", job.fanning_out("quotes", prepare, build_outputs))


def purchase_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all purchases and return the log with each payload's field count and raw date string."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    publish_purchases(job)
    return _extract_payload_diagnostics(job.log("records").read(), "purchaseDate")


def trade_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all trades and return the log with each payload's field count and raw date string."""
    job = StreamJob.over_table(spark, data_dir, "trades")
    publish_trades(job)
    return _extract_payload_diagnostics(
        job.log("records").read(), "transactionTimestamp"
    )


def quote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ticks and return both quote feeds with the price parsed from each payload."""
    job = StreamJob.over_table(spark, data_dir, "ticks")
    publish_quotes(job)
    table_feed, stream_feed = (job.log(feed).read() for feed in QUOTE_FEEDS)
    price = get_json_object("payload", "$.price").cast("double").alias("price")
    return table_feed.unionByName(stream_feed).select(
        "feed", "seq", "msg_key", price, "payload"
    )


def _build_publish_flows(
    job: StreamJob, fields: Sequence[wire.Field], price_col: str
) -> list[Flow]:
    """Build one flow per output so that the rejects flow scans only ``seq`` and the price column."""
    is_serializable = col(price_col).isNull() | is_finite(price_col)
    key = lit(None).cast("string").alias("msg_key")
    payload = wire.encode(fields, wire.get_default_time_zone(job.spark)).alias(
        "payload"
    )
    reason = lit("non_finite_price").alias("reason")
    return [
        job.copying(
            "records",
            lambda df: df.where(is_serializable).select(
                "seq", "arrived_at", key, payload
            ),
        ),
        job.copying(
            "rejects", lambda df: df.where(~is_serializable).select("seq", reason)
        ),
    ]


def _extract_payload_diagnostics(records: DataFrame, date_field: str) -> DataFrame:
    parsed = records.withColumn("fields", from_json("payload", "map<string, string>"))
    field_count = size("fields").alias("field_count")
    date_text = col("fields")[date_field].alias("date_text")
    return parsed.select("seq", "msg_key", "payload", field_count, date_text)
