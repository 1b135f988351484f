"""Anomaly scoring and ranking of each employee's daily till activity."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, when

from tilltape.functions import retail
from tilltape.functions.numbers import is_finite
from tilltape.functions.text import lower
from tilltape.functions.times import utc_day, utc_hour
from tilltape.operators.joins import LookupTable
from tilltape.operators.purchases import build_staff_roster, compute_median_prices
from tilltape.operators.ranking import with_global_rank
from tilltape.operators.routing import first_match
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize

# An hour of the day is quiet if its sale count is below this fraction of the hourly average.
_QUIET_HOUR_RATIO = 0.2


def rank_employee_days(purchases: DataFrame, store_staff: DataFrame) -> DataFrame:
    """Rank employee-days for audit by descending anomaly score.

    Four signals are counted per sale: a price far below the item's median, a return, a quiet hour, and a
    missing or malformed card. Median prices, quiet hours and baseline rates are estimated from all
    purchases. ``score`` sums the log-likelihood ratios of signals above their baseline, and ``main_reason``
    names the largest contributor. The fifth signal, ``off_roster``, flags work at a store whose roster does
    not list the employee. It contributes once per day, regardless of how many sales were affected.
    """
    sales = purchases.dropna(subset=["employee_id", "purchase_date"]).withColumn(
        "employee", lower("employee_id")
    )
    signals = _anomaly_signals(_find_quiet_hours(sales))
    prices = LookupTable(
        compute_median_prices(
            purchases.where((col("price") >= 0) & is_finite("price"))
        ),
        ["item_purchased"],
    )
    roster = LookupTable(
        build_staff_roster(store_staff).withColumn("on_roster", lit(True)),
        ["store_id", "employee"],
    )
    daily_counts = materialize(
        roster.attach(prices.attach(sales))
        .groupBy(
            col("employee").alias("employee_id"),
            utc_day("purchase_date").alias("sales_day"),
        )
        .agg(
            F.count("*").alias("sale_count"),
            *(count_if(condition).alias(name) for name, condition in signals.items()),
        )
    )

    is_off_roster = col("off_roster") > 0
    sale_signals = [name for name in signals if name != "off_roster"]
    rate_exprs = (
        (F.sum(name) + 1) / (F.sum("sale_count") + 2) for name in sale_signals
    )
    off_roster_rate, *baseline_rates = daily_counts.agg(
        (count_if(is_off_roster) + 1) / (F.count("*") + 2), *rate_exprs
    ).first()
    signal_scores = {
        f"_{name}": _log_likelihood_ratio(name, lit(rate))
        for name, rate in zip(sale_signals, baseline_rates)
    }
    signal_scores["_off_roster"] = when(
        is_off_roster, -math.log(off_roster_rate)
    ).otherwise(0.0)
    total_score = sum(map(col, signal_scores))
    max_score = greatest(*signal_scores)
    reason = first_match(
        {name: (col(f"_{name}") == max_score) & (max_score > 0) for name in signals}
    )
    score_columns = {
        "score": total_score,
        "main_reason": reason,
        "negated": -total_score,
    }
    scored = (
        daily_counts.withColumns(signal_scores)
        .withColumns(score_columns)
        .drop(*signal_scores)
    )
    return with_global_rank(scored, ["negated", "employee_id", "sales_day"]).drop(
        "negated"
    )


def unusual_employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employee-days, ranked for audit."""
    return rank_employee_days(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "store_staff"),
    )


def _find_quiet_hours(sales: DataFrame) -> list[int]:
    hourly_counts = dict(sales.groupBy(utc_hour("purchase_date")).count().collect())
    return [
        hour
        for hour, count in hourly_counts.items()
        if count < _QUIET_HOUR_RATIO * sum(hourly_counts.values()) / 24
    ]


def _anomaly_signals(quiet_hours: list[int]) -> dict[str, Column]:
    return {
        "underpriced": col("price") < col("usual_price") * retail.UNDERPRICED_RATIO,
        "returns": col("quantity") < 0,
        "quiet_hour": utc_hour("purchase_date").isin(quiet_hours),
        "odd_card": ~retail.has_wellformed_card().eqNullSafe(True),
        "off_roster": col("on_roster").isNull(),
    }


def _log_likelihood_ratio(count_col: str, baseline_rate: Column) -> Column:
    """Return the log-likelihood ratio of the daily rate against the baseline, or 0 unless the daily rate is higher."""
    flagged = col(count_col)
    unflagged = col("sale_count") - col(count_col)
    rate = flagged / col("sale_count")
    unflagged_term = when(
        unflagged > 0, unflagged * log((1 - rate) / (1 - baseline_rate))
    ).otherwise(0.0)
    return when(
        rate > baseline_rate, flagged * log(rate / baseline_rate) + unflagged_term
    ).otherwise(0.0)
