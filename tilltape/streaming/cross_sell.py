"""Streaming joins that pair a customer's coffee and electronics purchases within a short time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions import retail
from tilltape.functions.text import format_labelled_line
from tilltape.functions.times import LATENESS, to_micros
from tilltape.operators.intervals import interval_join, stream_interval_join
from tilltape.operators.purchases import (
    PAIR_PREFIXES,
    filter_attributable,
    to_pair_records,
    split_pair_sides,
    same_customer_within,
)
from tilltape.sources import wire
from tilltape.sources.stores import SnapshotTable
from tilltape.streaming.ingest import decode_purchases
from tilltape.streaming.job import Flow, OrderingRequirement, StreamJob
from tilltape.streaming.retail_routing import build_common_outputs


def pending_purchases_table(job: StreamJob) -> SnapshotTable:
    """Return the state table of purchases that can still be matched in a later batch."""
    schema = """seq bigint, customer_id string, department string, item_purchased string, price double,
        purchase_date timestamp"""
    return SnapshotTable(job.spark, job.path("waiting"), schema)


def _select_pair_candidates(purchases: DataFrame) -> DataFrame:
    candidates = filter_attributable(purchases).where(
        retail.route() != retail.OTHER_ROUTE
    )
    return candidates.select(
        "seq", "customer_id", "department", "item_purchased", "price", "purchase_date"
    )


def pair_lines(pairs: DataFrame, label: str) -> DataFrame:
    """Format each pair as a line ``[label]: customer id, value``, where the value is JSON."""
    value = to_json(struct(*pairs.drop("customer_id").columns), {"timeZone": "UTC"})
    return pairs.select(format_labelled_line(label, "customer_id", value).alias("line"))


def pair_purchases(
    job: StreamJob,
    window: timedelta = retail.PAIR_WINDOW,
    lateness: timedelta = LATENESS,
    price_limit: float = retail.PRICE_LIMIT,
    label: str = "cross-sell",
) -> list[StreamingQuery]:
    """Pair coffee and electronics purchases from the purchase log by customer and purchase date.

    Writes ``pairs``, their text form in ``pair_lines``, and ``purchases``, ``patterns``, ``rewards``
    and ``quarantine``. A purchase is evicted from the ``waiting`` state table once it could only match records more
    than ``lateness`` behind the batch's maximum event time. The cutoff ignores earlier batches, so the job recovers
    from a purchase with a far-future timestamp. The join is planned per batch, so a customer who suddenly becomes
    a hot key is spread across as many tasks as needed.
    """
    join_spec = same_customer_within(window)
    state_table = pending_purchases_table(job)
    pairs_log = job.log("pairs")
    lines_log = job.lines("pair_lines")

    def prepare(log: DataFrame) -> DataFrame:
        return decode_purchases(
            log, required=["credit_card_number", "department", "purchase_date"]
        )

    def write_pairs(pending_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        combined_df = new_df.withColumn("is_new", lit(True)).union(
            pending_df.withColumn("is_new", lit(False))
        )
        joined_df = interval_join(
            *split_pair_sides(combined_df, "item_purchased", "price", "is_new"),
            join_spec,
            prefixes=PAIR_PREFIXES,
        )
        # Emit each pair only once, in the batch where the later of its two records arrives.
        pairs_log.append(
            to_pair_records(joined_df.where("coffee_is_new OR electronics_is_new")),
            batch_id,
        )
        lines_log.append(pair_lines(pairs_log.read_batch(batch_id), label), batch_id)

    def update_state(pending_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        event_micros = unix_micros("purchase_date")
        combined_df = new_df.union(pending_df)
        max_micros = new_df.agg(F.max(event_micros)).first()[0]
        state_table.replace(
            (
                combined_df
                if max_micros is None
                else combined_df.where(
                    event_micros >= max_micros - to_micros(lateness + window)
                )
            ),
            batch_id,
        )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        pending_df = state_table.read(before=batch_id)
        new_df = _select_pair_candidates(wire.get_accepted_records(records))
        job.append(
            batch_id,
            build_common_outputs(records, price_limit),
            lambda: write_pairs(pending_df, new_df, batch_id),
            lambda: update_state(pending_df, new_df, batch_id),
        )

    return job.run(
        "purchase_log",
        Flow("cross_sell", prepare, process_batch, order=OrderingRequirement.ROUGH),
    )


def cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire purchase log and return the resulting pairs."""
    job = StreamJob.over_table(spark, data_dir, "purchase_log")
    pair_purchases(job)
    return job.log("pairs").read()


def pair_typed_purchases(
    job: StreamJob,
    window: timedelta = retail.PAIR_WINDOW,
    lateness: timedelta = LATENESS,
    salts: int = 4,
) -> list[StreamingQuery]:
    """Pair typed purchases using a watermarked stream-stream join with Spark-managed state.

    Writes only ``pairs``. A pair may be missed if either record arrives ``lateness`` or more behind the newest event.
    A customer's simultaneous purchases are salted across ``salts`` tasks, with the electronics side replicated to each.
    """

    def prepare(purchases: DataFrame) -> DataFrame:
        coffee, electronics = split_pair_sides(purchases, "item_purchased", "price")
        join_spec = same_customer_within(window)
        return to_pair_records(
            stream_interval_join(
                coffee, electronics, join_spec, lateness, PAIR_PREFIXES, salts
            )
        )

    return job.run_watermarked(
        "purchases",
        _select_pair_candidates,
        Flow("pairs", prepare, job.log("pairs").append, "append"),
    )


def bounded_lateness_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watermarked join over the typed purchases and return the resulting pairs."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    pair_typed_purchases(job)
    return job.log("pairs").read()
