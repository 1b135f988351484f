"""Daily trading volume forecasts per symbol."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    sqrt,
    when,
)

from tilltape.functions.numbers import zero_if_null
from tilltape.functions.times import utc_day
from tilltape.models.training import TrainingRuns, build_feature_vector
from tilltape.periods import CUTOFF
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize, generate_unique_path

_DAYS_PER_WEEK = 7

# Half-life of the exponentially weighted average of a symbol's daily trade count.
_HALF_LIFE_DAYS = 4 * _DAYS_PER_WEEK


def forecast_volumes(
    trades: DataFrame, runs: str, first_day: date = CUTOFF.date(), days: int = 14
) -> DataFrame:
    """Forecast ``days`` of volume starting at ``first_day``, for every symbol traded before that date.

    Expected daily trades combine a symbol's trade rate with market-wide weekly seasonality. A linear
    regression predicts log volume from that estimate and the symbol's typical trade size. The model is
    saved under ``runs`` with its RMSE and that of a seasonal naive baseline that repeats the last week.
    """
    daily_totals = materialize(
        trades.dropna(subset=["symbol", "traded_at"])
        .where(col("shares") > 0)
        .groupBy("symbol", datediff(utc_day("traded_at"), lit(first_day)).alias("day"))
        .agg(
            F.sum("shares").alias("volume"),
            F.count("*").alias("trades"),
            F.sum(log("shares")).alias("log_sizes"),
        )
    )
    grid = materialize(_build_symbol_day_grid(daily_totals, days)).withColumn(
        "label", log1p("volume")
    )
    features_df = grid.withColumn("features", build_feature_vector(_feature_columns()))
    # Zero expected trades imply zero volume. Adding this row also keeps the fit defined when there is no history.
    zero_row = trades.sparkSession.range(0, 1, numPartitions=1).select(
        build_feature_vector([lit(0)] * 3), lit(0.0)
    )
    training_df = (
        features_df.where(col("day") < 0).select("features", "label").union(zero_row)
    )
    model = LinearRegression(solver="normal", regParam=1e-6).fit(training_df)

    forecast = model.transform(features_df.where(col("day") >= 0))
    forecast = forecast.withColumn(
        "forecast_volume", expm1(greatest("prediction", lit(0.0)))
    )
    errors = forecast.agg(
        _log_volume_rmse("forecast_volume").alias("error"),
        _log_volume_rmse("last_week").alias("baseline_error"),
    )
    report = errors.first().asDict() | {
        "training_rows": grid.where(col("day") < 0).count()
    }
    TrainingRuns(trades.sparkSession, runs).save(model, report)
    trade_day = date_add(lit(first_day), "day").alias("trade_day")
    return forecast.select(
        "symbol", trade_day, col("volume").alias("actual_volume"), "forecast_volume"
    )


def symbol_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily volume per symbol for the two weeks from the default cutoff."""
    return forecast_volumes(
        read_table(spark, data_dir, "trades"),
        generate_unique_path(spark, "volume-model"),
    )


def _build_symbol_day_grid(daily_totals: DataFrame, days: int) -> DataFrame:
    """Build one row per known symbol and training or forecast ``day``, with its ``expected_trades``.

    Training days span the full history, covering every day of every week that has at least one trade.
    """
    day = col("day")
    weekday = pmod("day", lit(_DAYS_PER_WEEK))
    history = daily_totals.where(day < 0)
    weekday_exprs = [
        zero_if_null(F.sum(when(weekday == index, col("trades"))))
        for index in range(_DAYS_PER_WEEK)
    ]
    range_exprs = least(F.min(day), lit(-1)), collect_set(day - weekday)
    start_day, week_starts, *weekday_counts = history.agg(
        *range_exprs, *weekday_exprs
    ).first()
    seasonality = lit(
        [
            _DAYS_PER_WEEK * (count + 1) / (sum(weekday_counts) + _DAYS_PER_WEEK)
            for count in weekday_counts
        ]
    )
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    total_weight = (1 - decay**-start_day) / (1 - decay)

    last_week = [
        F.sum(when(day == index - _DAYS_PER_WEEK, col("volume")))
        for index in range(_DAYS_PER_WEEK)
    ]
    symbol_stats = history.groupBy("symbol").agg(
        (F.sum(col("trades") * F.pow(lit(decay), -day - 1)) / total_weight).alias(
            "pace"
        ),
        (F.sum("log_sizes") / F.sum("trades")).alias("log_size"),
        array(*last_week).alias("last_week"),
    )
    return (
        symbol_stats.withColumn(
            "week",
            explode(lit([*sorted(week_starts), *range(0, days, _DAYS_PER_WEEK)])),
        )
        .withColumn("day", explode(sequence("week", col("week") + _DAYS_PER_WEEK - 1)))
        .where(day.between(start_day, days - 1))
        .join(daily_totals, ["symbol", "day"], "left")
        .select(
            "symbol",
            "day",
            "log_size",
            zero_if_null("volume").alias("volume"),
            zero_if_null(col("last_week")[weekday]).alias("last_week"),
            (col("pace") * seasonality[weekday]).alias("expected_trades"),
        )
    )


def _feature_columns() -> list[Column]:
    """Return the daily probability of any trade and its interactions with log trade count and log trade size."""
    trade_prob = -expm1(-col("expected_trades"))
    return [
        trade_prob,
        trade_prob * log1p("expected_trades"),
        trade_prob * col("log_size"),
    ]


def _log_volume_rmse(forecast_col: str) -> Column:
    """Return an aggregate expression for the RMSE between forecast and actual log volume."""
    return sqrt(avg(F.pow(log1p(forecast_col) - col("label"), 2)))
