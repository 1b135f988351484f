"""Mask the purchase stream once and route it to each downstream team's output."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions import retail
from tilltape.functions.times import HOUR, period_start
from tilltape.operators.purchases import (
    keyed_by_time,
    split_by_department,
    to_audit_records,
    to_patterns,
    to_rewards,
)
from tilltape.sources import wire
from tilltape.sources.stores import KeyedTable
from tilltape.streaming.ingest import decode_purchases
from tilltape.streaming.job import Flow, StreamJob

_FIXED_OUTPUTS = {"purchases", "patterns", "rewards", "audit", "quarantine"}


def build_common_outputs(
    records: DataFrame, price_limit: float
) -> dict[str, DataFrame]:
    """Build the outputs shared by the routing and cross-sell jobs from decoded purchase records."""
    purchases = wire.get_accepted_records(records)
    return {
        "purchases": keyed_by_time(
            purchases.where(retail.is_priced_above(price_limit))
        ),
        "patterns": to_patterns(purchases),
        "rewards": to_rewards(purchases),
        "quarantine": wire.get_rejected_records(records),
    }


def routed_outputs(
    records: DataFrame, departments: Sequence[str], price_limit: float, employee_id: str
) -> dict[str, DataFrame]:
    """Build all routing outputs from decoded purchase records, keyed by output name."""
    purchases = wire.get_accepted_records(records)
    return {
        **split_by_department(purchases, departments),
        **build_common_outputs(records, price_limit),
        "audit": to_audit_records(purchases, employee_id),
    }


def route_purchases(
    job: StreamJob,
    departments: Sequence[str] = retail.ROUTED_DEPARTMENTS,
    price_limit: float = retail.PRICE_LIMIT,
    employee_id: str = retail.AUDITED_EMPLOYEE,
) -> list[StreamingQuery]:
    """Decode the purchase log, mask card numbers and write all retail outputs without a shuffle.

    Writes one log per department, ``purchases`` (priced above the limit, keyed by time), ``patterns``,
    ``rewards``, ``audit`` (the audited employee's sales) and ``quarantine``, and logs their row counts.
    """
    if conflicting_names := _FIXED_OUTPUTS.intersection(departments):
        raise ValueError(
            f"a department cannot be named like another output: {sorted(conflicting_names)}"
        )

    build_outputs = partial(
        routed_outputs,
        departments=departments,
        price_limit=price_limit,
        employee_id=employee_id,
    )
    return job.run(
        "purchase_log", job.fanning_out("routing", decode_purchases, build_outputs)
    )


def read_routed_records(
    job: StreamJob, departments: Sequence[str] = retail.ROUTED_DEPARTMENTS
) -> DataFrame:
    """Return one row per purchase and destination sink, with that sink's main columns."""
    purchase_cols = [
        col("credit_card_number").alias("card"),
        col("item_purchased").alias("item"),
        "purchase_date",
    ]
    cols_by_sink = {
        **dict.fromkeys(departments, purchase_cols),
        "patterns": ["item", "purchase_date", "zip_code", "amount"],
        "rewards": [
            col("purchase_total").alias("amount"),
            "member",
            col("current_points").alias("points"),
        ],
        "purchases": [*purchase_cols, col("msg_key").alias("time_key")],
        "audit": purchase_cols[1:],
    }
    logs = [
        job.log(sink).read().select(lit(sink).alias("sink"), "seq", *cols_by_sink[sink])
        for sink in cols_by_sink
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), logs)


def retail_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the full purchase log and return the records delivered to each sink."""
    job = StreamJob.over_table(spark, data_dir, "purchase_log")
    route_purchases(job)
    return read_routed_records(job)


def route_counts(price_limit: float, employee_id: str) -> list[Column]:
    """Return aggregate expressions that count the typed purchases each route would receive."""
    is_routable = reduce(
        operator.and_,
        [col(column).isNotNull() for column in wire.REQUIRED_ROUTING_COLUMNS],
    )
    route_conditions = {
        "coffee": retail.route() == retail.COFFEE,
        "electronics": retail.route() == retail.ELECTRONICS,
        "unrouted": retail.route() == retail.OTHER_ROUTE,
        "above_price": retail.is_priced_above(price_limit),
        "audited": retail.is_sold_by(employee_id),
    }
    return [
        count("*").alias("records"),
        count_if(~is_routable).alias("rejected"),
        *(
            count_if(is_routable & condition).alias(name)
            for name, condition in route_conditions.items()
        ),
    ]


def hourly_counts_table(job: StreamJob) -> KeyedTable:
    """Return the hourly route counts table maintained by ``watch_routes``."""
    schema = """hour_start timestamp, records bigint, rejected bigint, coffee bigint, electronics bigint,
        unrouted bigint, above_price bigint, audited bigint"""
    return KeyedTable(job.spark, job.path("hourly_counts"), schema, ["hour_start"])


def watch_routes(
    job: StreamJob,
    price_limit: float = retail.PRICE_LIMIT,
    employee_id: str = retail.AUDITED_EMPLOYEE,
) -> list[StreamingQuery]:
    """Pass typed purchases through unchanged and count how many each route would receive.

    Writes ``purchases`` and upserts ``hourly_counts`` by arrival hour. Per-batch counts are
    also reported to streaming listeners as the observed metric ``routes``.
    """
    counts = route_counts(price_limit, employee_id)

    def aggregate_by_hour(purchases: DataFrame) -> DataFrame:
        # State is only one row per hour, so no watermark is needed and late records are never dropped.
        return purchases.groupBy(
            period_start("arrived_at", HOUR).alias("hour_start")
        ).agg(*counts)

    return job.run(
        "purchases",
        job.copying(
            "purchases", lambda purchases: purchases.observe("routes", *counts)
        ),
        Flow(
            "hourly_counts",
            aggregate_by_hour,
            hourly_counts_table(job).upsert,
            "update",
        ),
    )


def routing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases and return the hourly route counts."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    watch_routes(job)
    return hourly_counts_table(job).read()
