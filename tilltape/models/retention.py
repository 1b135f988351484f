"""Repeat-purchase prediction, used to target rewards at customers who are likely to churn."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    least,
    lit,
    log1p,
    when,
)

from tilltape.functions.times import DAY, HOUR, to_micros, micros_between, period_number
from tilltape.models.training import (
    TrainingRuns,
    fit_logistic_regression,
    compute_ranking_metrics,
    with_predicted_probability,
)
from tilltape.operators.purchases import filter_attributable
from tilltape.periods import CUTOFF
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize, generate_unique_path

HORIZON = 14 * DAY

# Training snapshots are taken at these quantiles of the historical purchase timestamps.
_SNAPSHOT_QUANTILES = (0.2, 0.35, 0.5, 0.65, 0.8)

_EPOCH = datetime.fromtimestamp(0, UTC)


def _build_customer_snapshots(
    purchases: DataFrame, cutoffs: Sequence[datetime], horizon: timedelta
) -> DataFrame:
    """Compute prior activity and the ``returned`` label for every customer seen before each cutoff."""
    micros_to_cutoff = micros_between("purchase_date", "moment")
    age_days = when(micros_to_cutoff > 0, micros_to_cutoff / to_micros(DAY))
    return (
        filter_attributable(purchases)
        .withColumn("moment", explode(lit(list(cutoffs))))
        .where(micros_to_cutoff > -to_micros(horizon))
        .groupBy("customer_id", "moment")
        .agg(
            F.count(age_days).alias("past_purchases"),
            count_distinct(
                when(micros_to_cutoff > 0, period_number("purchase_date", DAY))
            ).alias("days_active"),
            F.min(age_days).alias("days_silent"),
            F.max(age_days).alias("days_known"),
            bool_or(micros_to_cutoff <= 0).alias("returned"),
        )
        .where(col("past_purchases") > 0)
    )


def _choose_training_cutoffs(
    history: DataFrame, cutoff: datetime, horizon: timedelta
) -> tuple[list[datetime], timedelta]:
    """Return the training cutoffs and a horizon for which ``history`` has complete labels.

    Cutoffs follow purchase quantiles rather than calendar intervals, so gaps and outlier dates do not produce
    empty snapshots. The horizon is capped at the duration of the second half of the history.
    """
    hourly_counts = sorted(
        history.groupBy(period_number("purchase_date", HOUR)).count().collect()
    )
    if not hourly_counts:
        return [cutoff - horizon], horizon
    hours = [_EPOCH + hour * HOUR for hour, _ in hourly_counts]
    cumulative = list(accumulate(count for _, count in hourly_counts))
    quantile_times = [
        hours[bisect_left(cumulative, quantile * cumulative[-1])]
        for quantile in _SNAPSHOT_QUANTILES
    ]
    history_end = min(hours[-1] + HOUR, cutoff)
    horizon = min(horizon, history_end - quantile_times[len(quantile_times) // 2])
    return (
        sorted(
            {
                min(timestamp, history_end - horizon)
                for timestamp in [*quantile_times, history_end]
            }
        ),
        horizon,
    )


def _feature_columns() -> list[Column]:
    """Return the model features. Tenure is excluded because it grows with the history and would not generalise."""
    recency = col("days_silent")
    visit_rate = col("days_active") / (col("days_known") - recency + 7)
    # Inactivity beyond a year adds no signal. The last feature estimates missed visits at the customer's own rate.
    capped_recency = least(recency, lit(365))
    return [
        capped_recency,
        log1p("days_active"),
        log1p(visit_rate),
        visit_rate * capped_recency,
    ]


def _score(
    purchases: DataFrame,
    model: LogisticRegressionModel,
    training_horizon: timedelta,
    cutoff: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Score customers at ``cutoff``, compounding the probability from ``training_horizon`` to ``horizon``."""
    scored = with_predicted_probability(
        _build_customer_snapshots(purchases, [cutoff], horizon),
        _feature_columns(),
        model,
    )
    score = 1 - F.pow(1 - col("score"), horizon / training_horizon)
    return scored.select(
        "customer_id", "past_purchases", "returned", score.alias("score")
    )


def train_return_model(
    purchases: DataFrame,
    runs: str,
    cutoff: datetime = CUTOFF,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Predict the probability that each customer seen before ``cutoff`` buys again within ``horizon``.

    The model is trained on several earlier snapshots whose label windows all end by the cutoff. It is
    saved under ``runs`` with training metadata and evaluation metrics for the holdout period.
    """
    history = filter_attributable(purchases).where(col("purchase_date") < cutoff)
    training_cutoffs, training_horizon = _choose_training_cutoffs(
        history, cutoff, horizon
    )
    training_df = materialize(
        _build_customer_snapshots(history, training_cutoffs, training_horizon)
    )
    model = fit_logistic_regression(training_df, _feature_columns(), col("returned"))
    scored = materialize(_score(purchases, model, training_horizon, cutoff, horizon))
    metadata = {
        "training_rows": training_df.count(),
        "training_horizon_days": training_horizon / DAY,
    }
    TrainingRuns(purchases.sparkSession, runs).save(
        model, compute_ranking_metrics(scored, "returned") | metadata
    )
    return scored


def score_returns(
    purchases: DataFrame,
    runs: str,
    cutoff: datetime = CUTOFF,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Score the customers seen before ``cutoff`` with the latest model saved under ``runs``."""
    training_runs = TrainingRuns(purchases.sparkSession, runs)
    model = LogisticRegressionModel.load(training_runs.model_path())
    return _score(
        purchases,
        model,
        training_runs.report()["training_horizon_days"] * DAY,
        cutoff,
        horizon,
    )


def customer_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the two weeks from the default cutoff."""
    return train_return_model(
        read_table(spark, data_dir, "purchases"),
        generate_unique_path(spark, "return-model"),
    )
