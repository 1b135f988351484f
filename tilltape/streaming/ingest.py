"""Incrementally ingest the raw JSON logs into typed tables. Each run processes only new records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tilltape.operators.purchases import mask_cards
from tilltape.sources import wire
from tilltape.streaming.job import StreamJob


def decode_purchases(
    log: DataFrame, required: Sequence[str] = wire.REQUIRED_ROUTING_COLUMNS
) -> DataFrame:
    """Decode the purchase log and mask card numbers immediately, so that no downstream step sees them."""
    return mask_cards(wire.decode(log, wire.PURCHASE_FIELDS, required))


def decode_trades(log: DataFrame) -> DataFrame:
    """Decode the trade log. All fields are optional."""
    return wire.decode(log, wire.TRADE_FIELDS)


def ingest_purchases(job: StreamJob) -> list[StreamingQuery]:
    """Load the purchase log into a typed table with masked card numbers.

    Writes valid records to ``accepted``, and the offset and reason of invalid ones to ``rejects``. In strict
    mode, a batch containing an invalid record fails before any of it is written.
    """
    return job.run(
        "purchase_log", job.fanning_out("ingest", decode_purchases, _split_by_validity)
    )


def ingest_trades(job: StreamJob) -> list[StreamingQuery]:
    """Load the trade log into a typed table.

    Writes valid records to ``accepted``, and the offset and reason of invalid ones to ``rejects``. In strict
    mode, a batch containing an invalid record fails before any of it is written.
    """
    return job.run(
        "trade_log", job.fanning_out("ingest", decode_trades, _split_by_validity)
    )


def purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the purchase log and return each record's status and, if it was accepted, its fields."""
    job = StreamJob.over_table(spark, data_dir, "purchase_log")
    ingest_purchases(job)
    return read_ingest_outcomes(job)


def trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trade log and return each record's status and, if it was accepted, its fields."""
    job = StreamJob.over_table(spark, data_dir, "trade_log")
    ingest_trades(job)
    return read_ingest_outcomes(job)


def read_ingest_outcomes(job: StreamJob) -> DataFrame:
    """Return an ingest job's accepted and rejected records, each with its status."""
    accepted_df = job.log("accepted").read()
    data_columns = accepted_df.drop("seq", "arrived_at").columns
    rejected_df = job.log("rejects").read().withColumnRenamed("reason", "status")
    accepted_with_status_df = accepted_df.select(
        "seq", lit(wire.OK).alias("status"), *data_columns
    )
    return accepted_with_status_df.unionByName(rejected_df, allowMissingColumns=True)


def _split_by_validity(records: DataFrame) -> dict[str, DataFrame]:
    return {
        "accepted": wire.get_accepted_records(records),
        "rejects": wire.get_rejected_records(records),
    }
