"""Reports on late-arriving purchases and the data a streaming job would lose by dropping them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    unix_millis,
    when,
)

from tilltape.functions import retail
from tilltape.functions.numbers import zero_if_null
from tilltape.functions.times import (
    LATENESS,
    MINUTE,
    to_micros,
    micros_between,
    add_duration,
)
from tilltape.operators.asof import with_prefix_sums
from tilltape.operators.history import KeyedWindow, running_max
from tilltape.operators.quantiles import compute_cumulative_counts, percentile
from tilltape.sources import wire
from tilltape.sources.tables import read_table
from tilltape.workspace import write_and_reload

GRACE_MINUTES = (0, 5, 20, 40, 120, 1440)


def assign_event_times(
    purchase_log: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Extract the event time from each parseable payload that has a purchase date, and flag late records.

    ``stream_time`` is the maximum event time up to and including the record. ``is_late`` marks records that
    trail it by ``lateness`` or more; the streaming join may miss their pairs.
    """
    accepted = wire.get_accepted_records(
        wire.decode(purchase_log, wire.PURCHASE_FIELDS, required=["purchase_date"])
    )
    events = write_and_reload(
        accepted.select("seq", "arrived_at", col("purchase_date").alias("event_time"))
    )
    with_stream_time = (
        KeyedWindow.of_all(events).add(stream_time=running_max("event_time")).rows
    )
    return with_stream_time.withColumn(
        "is_late", micros_between("event_time", "stream_time") >= to_micros(lateness)
    )


def payload_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event time and stream time for the full purchase log."""
    return assign_event_times(read_table(spark, data_dir, "purchase_log"))


def profile_lateness(
    purchases: DataFrame, late_after: timedelta = LATENESS
) -> DataFrame:
    """Summarise the lag from event time to arrival time per store, with exact percentiles in milliseconds."""
    lag = col("lag")
    lags = purchases.select(
        "store_id",
        (unix_millis("arrived_at") - unix_millis("purchase_date")).alias("lag"),
    )
    conditions = {
        "undated": lag.isNull(),
        "early": lag < 0,
        "late": lag * 1000 > to_micros(late_after),
    }
    return (
        compute_cumulative_counts(lags, ["store_id"], "lag")
        .groupBy("store_id")
        .agg(
            F.sum("occurrences").alias("records"),
            *(
                zero_if_null(F.sum(when(cond, col("occurrences")))).alias(name)
                for name, cond in conditions.items()
            ),
            percentile("lag", 50).alias("median_lag_ms"),
            percentile("lag", 99).alias("p99_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival lag per store, to identify tills that report late or whose clocks run ahead."""
    return profile_lateness(read_table(spark, data_dir, "purchases"))


def weigh_grace_periods(
    purchases: DataFrame,
    grace_minutes: Sequence[int] = GRACE_MINUTES,
    window: timedelta = retail.PAIR_WINDOW,
) -> DataFrame:
    """Count the late purchases and affected cross-sell pairs for each candidate grace period.

    A purchase's delay is how far its event time trails the maximum event time seen so far.
    """
    grace_periods = sorted(set(grace_minutes))
    on_time_cols = [f"within_{index}" for index in range(len(grace_periods))]
    counts = _count_by_delay(purchases, dict(zip(on_time_cols, grace_periods)))
    count_cols = ["all", *on_time_cols]
    # Union the single-row purchase totals and pair totals, then collapse them into one row.
    totals = counts.agg(
        *(F.sum(name).alias(f"purchases_{name}") for name in count_cols)
    ).unionByName(_count_pairs(counts, count_cols, window), allowMissingColumns=True)
    totals = totals.agg(
        *(
            zero_if_null(F.max(name)).cast("bigint").alias(name)
            for name in totals.columns
        )
    )
    grace_structs = [
        struct(
            lit(minutes).alias("grace_minutes"),
            (col("purchases_all") - col(f"purchases_{name}")).alias("late_purchases"),
            col("pairs_all").alias("pairs"),
            (col("pairs_all") - col(f"pairs_{name}")).alias("pairs_at_risk"),
        )
        for name, minutes in zip(on_time_cols, grace_periods)
    ]
    return totals.select(inline(array(*grace_structs)))


def grace_period_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potential data loss for six grace periods, ranging from zero to one day."""
    return weigh_grace_periods(read_table(spark, data_dir, "purchases"))


def _count_by_delay(purchases: DataFrame, grace_periods: dict[str, int]) -> DataFrame:
    """Count ``all`` purchases and those within each grace period, by customer, join side and purchase date.

    Purchases that are not eligible for the cross-sell join are aggregated into a single row.
    """
    join_side = when(
        col("customer_id").isNotNull(), nullif(retail.route(), lit(retail.OTHER_ROUTE))
    )
    dated_purchases = purchases.where(col("purchase_date").isNotNull())
    events = dated_purchases.select(
        "seq", "purchase_date", "customer_id", join_side.alias("side")
    )
    with_stream_time = (
        KeyedWindow.of_all(events).add(stream_time=running_max("purchase_date")).rows
    )
    delay = micros_between("purchase_date", "stream_time")
    group_cols = [
        when(col("side").isNotNull(), col(name)).alias(name)
        for name in ("customer_id", "purchase_date")
    ]
    counts = with_stream_time.groupBy("side", *group_cols).agg(
        count("*").alias("all"),
        *(
            count_if(delay <= to_micros(minutes * MINUTE)).alias(name)
            for name, minutes in grace_periods.items()
        ),
    )
    return write_and_reload(counts)


def _count_pairs(
    counts: DataFrame, count_cols: Sequence[str], window: timedelta
) -> DataFrame:
    """For each count column, count the pairs in which both purchases qualify, without materializing the pairs.

    A coffee purchase's match count is the electronics prefix sum at its window end minus that before its window start.
    """
    offsets_by_sign = {-1: -window, 1: window + timedelta(microseconds=1)}
    bounds = [
        struct(
            lit(sign).alias("sign"),
            add_duration("purchase_date", offset).alias("purchase_date"),
        )
        for sign, offset in offsets_by_sign.items()
    ]
    coffee_bounds = counts.where(col("side") == retail.COFFEE).select(
        "customer_id",
        inline(array(*bounds)),
        *(col(name).alias(f"coffees_{name}") for name in count_cols),
    )
    electronics = counts.where(col("side") == retail.ELECTRONICS)
    prefix_sums = with_prefix_sums(
        coffee_bounds, electronics, ["customer_id"], "purchase_date", count_cols
    )
    # Use decimals because each term can overflow 64 bits long before their difference does.
    sign = col("sign").cast("decimal(1, 0)")
    return prefix_sums.agg(
        *(
            F.sum(sign * col(f"coffees_{name}") * col(name)).alias(f"pairs_{name}")
            for name in count_cols
        )
    )
