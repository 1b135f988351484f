"""Event-time shopping analytics: hourly sales, store visits and missed cross-sell opportunities.

All three jobs read typed purchases. A purchase is included only if it arrived within ``tolerance`` of its
event time; excluded purchases are written to the ``set_aside`` log with their ``seq`` and reason.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions import retail
from tilltape.functions.times import (
    HOUR,
    LATENESS,
    MINUTE,
    to_micros,
    micros_between,
    period_number,
    period_start,
)
from tilltape.operators.intervals import IntervalCondition, mark_interval_matches
from tilltape.operators.purchases import filter_attributable, sales_totals
from tilltape.sources.stores import KeyedTable
from tilltape.streaming.job import Flow, OrderingRequirement, StreamJob
from tilltape.streaming.lateness import (
    PendingResultBuffer,
    get_valid_rows,
    set_aside,
    get_active_entries,
    invalid_timestamp_reason,
)

VISIT_GAP = 20 * MINUTE

_VISIT_SCHEMA = """customer_id string, store_id string, visit_start timestamp, visit_end timestamp, purchase_count bigint,
    amount double, has_coffee boolean, has_electronics boolean, cross_sell boolean"""
_PAIR_SIDE_SCHEMA = "seq bigint, side string, customer_id string, item_purchased string, purchase_date timestamp, matched boolean"


def _with_exclusion_reason(purchases: DataFrame, tolerance: timedelta) -> DataFrame:
    return purchases.withColumn(
        "reason", invalid_timestamp_reason("purchase_date", tolerance)
    )


def hourly_sales_table(job: StreamJob) -> KeyedTable:
    """Return the hourly sales table maintained by ``keep_hourly_sales``."""
    schema = """store_id string, route string, hour_start timestamp, purchase_count bigint, units bigint,
        amount double"""
    return KeyedTable(
        job.spark, job.path("hourly_sales"), schema, ["hour_start", "store_id", "route"]
    )


def keep_hourly_sales(
    job: StreamJob, tolerance: timedelta = LATENESS
) -> list[StreamingQuery]:
    """Incrementally aggregate sales by store, route and purchase hour into the ``hourly_sales`` table.

    Each batch adds its totals to those stored for the affected hours. Hourly windows never close, so every purchase
    is either counted or written to ``set_aside``, regardless of the order in which the log is read.
    """
    sales_table = hourly_sales_table(job)
    merge_exprs = {
        column: F.sum(column) for column in ("purchase_count", "units", "amount")
    }

    def prepare(purchases: DataFrame) -> DataFrame:
        group_cols = (
            "store_id",
            retail.route().alias("route"),
            period_start("purchase_date", HOUR).alias("hour_start"),
        )
        return _with_exclusion_reason(purchases, tolerance).select(
            "seq", "reason", *group_cols, "quantity", "price"
        )

    def process_batch(purchases: DataFrame, batch_id: int) -> None:
        batch_totals = (
            get_valid_rows(purchases).groupBy(sales_table.keys).agg(*sales_totals())
        )
        job.append(
            batch_id,
            {"set_aside": set_aside(purchases)},
            lambda: sales_table.accumulate(batch_totals, batch_id, merge_exprs),
        )

    return job.run("purchases", Flow("hourly_sales", prepare, process_batch))


def stream_department_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases and return the hourly sales table."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    keep_hourly_sales(job)
    return hourly_sales_table(job).read()


def merge_visits(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge visits for the same customer and store that overlap or are at most ``gap`` apart.

    Visits that start in the same ``gap``-sized time bucket always merge. Pre-aggregating them limits the
    window function's input to one row per bucket, regardless of the customer's purchase volume.
    """
    group_cols = ["customer_id", "store_id"]
    aggregations = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *(F.sum(column).alias(column) for column in ("purchase_count", "amount")),
        *(F.max(column).alias(column) for column in ("has_coffee", "has_electronics")),
    ]
    pre_aggregated = visits.groupBy(
        *group_cols, period_number("visit_start", gap).alias("period")
    ).agg(*aggregations)
    window_spec = Window.partitionBy(group_cols).orderBy("period")
    previous_end = F.max("visit_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pre_aggregated.withColumn(
        "is_new", micros_between(previous_end, "visit_start") > to_micros(gap)
    )
    visit_id = count_if("is_new").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = (
        flagged.withColumn("visit", visit_id)
        .groupBy(*group_cols, "visit")
        .agg(*aggregations)
        .drop("visit")
    )
    return merged.withColumn("cross_sell", col("has_coffee") & col("has_electronics"))


def track_visits(
    job: StreamJob,
    gap: timedelta = VISIT_GAP,
    tolerance: timedelta = LATENESS,
    final: bool = False,
) -> list[StreamingQuery]:
    """Sessionize purchases by customer and store into visits that end after ``gap`` of inactivity.

    A visit stays in ``pending`` until the stream's arrival time is more than ``gap + tolerance`` past its end, then
    is appended to ``settled``. ``cross_sell`` flags visits with both coffee and electronics. If arrival time moves
    backward and a purchase changes a published visit, a ``withdrawn`` entry in the same log retracts that visit.
    With ``final``, the end of the log is treated as the end of the stream and all pending visits are flushed.
    """
    result_buffer = PendingResultBuffer(
        job,
        _VISIT_SCHEMA,
        ["customer_id", "store_id"],
        ("visit_start", "visit_end"),
        gap,
        tolerance,
    )

    def prepare(purchases: DataFrame) -> DataFrame:
        return _with_exclusion_reason(purchases, tolerance).select(
            "seq",
            "arrived_at",
            "reason",
            "customer_id",
            "store_id",
            col("purchase_date").alias("visit_start"),
            col("purchase_date").alias("visit_end"),
            lit(1).cast("bigint").alias("purchase_count"),
            retail.purchase_total().alias("amount"),
            (retail.route() == retail.COFFEE).alias("has_coffee"),
            (retail.route() == retail.ELECTRONICS).alias("has_electronics"),
            lit(False).alias("cross_sell"),
        )

    def process_batch(purchases: DataFrame, batch_id: int) -> None:
        keyed_purchases = purchases.dropna(subset=result_buffer.keys)
        job.append(
            batch_id,
            {"set_aside": set_aside(keyed_purchases)},
            lambda: result_buffer.advance(
                purchases,
                get_valid_rows(keyed_purchases),
                batch_id,
                lambda visits: merge_visits(visits, gap),
            ),
        )

    return _run_buffered_flow(
        job,
        Flow("visits", prepare, process_batch, order=OrderingRequirement.ROUGH),
        result_buffer.close if final else None,
    )


def _run_buffered_flow(
    job: StreamJob, flow: Flow, on_complete: Callable[[], None] | None
) -> list[StreamingQuery]:
    if on_complete and job.follow:
        raise ValueError("a job that follows its log has no end, so it cannot be final")
    queries = job.run("purchases", flow)
    if on_complete:
        on_complete()
    return queries


def stream_shopping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases to completion and return the published visits, excluding retracted ones."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    track_visits(job, final=True)
    return get_active_entries(job.log("settled").read()).drop(
        "has_coffee", "has_electronics"
    )


def mark_matches(purchases: DataFrame, window: timedelta) -> DataFrame:
    """Set ``matched`` where the customer has a purchase on the opposite ``side`` within ``window``."""
    other_side = when(col("side") == retail.COFFEE, retail.ELECTRONICS).otherwise(
        retail.COFFEE
    )
    match_condition = IntervalCondition(
        ["customer_id", "side"], "purchase_date", window
    )
    flagged = mark_interval_matches(
        purchases, purchases.withColumn("side", other_side), match_condition
    )
    return flagged.withColumn("matched", col("matched") | col("partnered")).drop(
        "partnered"
    )


def find_unmatched(
    job: StreamJob,
    window: timedelta = retail.PAIR_WINDOW,
    tolerance: timedelta = LATENESS,
    final: bool = False,
) -> list[StreamingQuery]:
    """Report unmatched coffee and electronics purchases as missed cross-sell opportunities.

    A purchase stays in ``pending`` until the stream's arrival time is more than ``window + tolerance`` past its event
    time. It then moves to ``settled`` and, if it has no match, is appended to ``unmatched``. If arrival time moves
    backward and a late match appears, a ``withdrawn`` entry in the same log retracts the purchase. With ``final``,
    the end of the log is treated as the end of the stream and all pending purchases are flushed.
    """

    def publish_unmatched(entries: DataFrame, batch_id: int) -> None:
        job.append(
            batch_id, {"unmatched": entries.where(~col("matched")).drop("matched")}
        )

    result_buffer = PendingResultBuffer(
        job,
        _PAIR_SIDE_SCHEMA,
        ["customer_id"],
        ("purchase_date", "purchase_date"),
        window,
        tolerance,
        publish_unmatched,
    )

    def prepare(purchases: DataFrame) -> DataFrame:
        passthrough_cols = (
            "seq",
            "arrived_at",
            "reason",
            "customer_id",
            "item_purchased",
            "purchase_date",
        )
        return _with_exclusion_reason(purchases, tolerance).select(
            *passthrough_cols, retail.route().alias("side")
        )

    def publish_missing_batches() -> None:
        """Publish batches that an interrupted run wrote to ``settled`` but not to ``unmatched``."""
        for batch_id in sorted(
            set(result_buffer.settled.batches()) - set(job.log("unmatched").batches())
        ):
            publish_unmatched(result_buffer.settled.read_batch(batch_id), batch_id)

    def process_batch(purchases: DataFrame, batch_id: int) -> None:
        publish_missing_batches()
        candidates = (
            filter_attributable(purchases)
            .where(col("side") != retail.OTHER_ROUTE)
            .withColumn("matched", lit(False))
        )
        job.append(
            batch_id,
            {"set_aside": set_aside(candidates)},
            lambda: result_buffer.advance(
                purchases,
                get_valid_rows(candidates),
                batch_id,
                lambda df: mark_matches(df, window),
            ),
        )

    def finalize() -> None:
        publish_missing_batches()
        result_buffer.close()

    return _run_buffered_flow(
        job,
        Flow("unmatched", prepare, process_batch, order=OrderingRequirement.ROUGH),
        finalize if final else None,
    )


def stream_unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases to completion and return the unmatched purchases, excluding retracted ones."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    find_unmatched(job, final=True)
    return get_active_entries(job.log("unmatched").read())
