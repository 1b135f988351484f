"""Cross-sell propensity model: predict whether a customer buying coffee will go on to buy electronics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, log, log1p, when

from tilltape.functions import retail
from tilltape.functions.numbers import zero_if_null
from tilltape.functions.times import DAY, period_start, add_duration, utc_hour
from tilltape.models.training import (
    TrainingRuns,
    fit_logistic_regression,
    compute_ranking_metrics,
    with_predicted_probability,
)
from tilltape.operators.asof import with_prefix_sums
from tilltape.operators.purchases import (
    filter_attributable,
    compute_time_to_electronics,
)
from tilltape.periods import CUTOFF
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize, generate_unique_path, write_and_reload

# Rates are smoothed with a prior of this many pseudo-observations at this success rate.
_PRIOR_CASES, _PRIOR_RATE = 5, 0.2


def _log_odds(successes_col: str, trials_col: str) -> Column:
    rate = (zero_if_null(successes_col) + _PRIOR_CASES * _PRIOR_RATE) / (
        zero_if_null(trials_col) + _PRIOR_CASES
    )
    return log(rate / (1 - rate))


def _feature_columns() -> list[Column]:
    hour = utc_hour("purchase_date")
    return [
        _log_odds("customer_converted", "customer_coffees"),
        _log_odds("customer_electronics", "customer_purchases"),
        _log_odds("item_converted", "item_coffees"),
        log1p(zero_if_null("customer_purchases")),
        hour.between(11, 15),
        hour >= 16,
    ]


def _label_conversions(purchases: DataFrame, window: timedelta) -> DataFrame:
    """Label each coffee purchase with ``converted``, which is known only once its window closes at ``decided_at``."""
    coffees = compute_time_to_electronics(purchases, window, "item_purchased")
    label_cols = {
        "converted": col("wait_seconds").isNotNull(),
        "decided_at": add_duration("purchase_date", window),
    }
    return write_and_reload(coffees.withColumns(label_cols).drop("wait_seconds"))


def _build_coffee_features(
    purchases: DataFrame, window: timedelta, cutoff: datetime, predicate: Column
) -> DataFrame:
    """Build point-in-time customer and item features for the coffee purchases matching ``predicate``.

    Features are computed as of the start of the purchase day, or as of ``cutoff`` for purchases on or after it.
    """
    outcomes = _label_conversions(purchases, window)
    date = col("purchase_date")
    converted = col("converted")
    as_of = when(date < cutoff, period_start(date, DAY)).otherwise(cutoff)
    coffees = outcomes.where(predicate).withColumn("as_of", as_of)

    def count_daily(
        df: DataFrame, key: str, time_col: str, **conditions: Column
    ) -> DataFrame:
        per_day = df.where(col(time_col) < cutoff).groupBy(
            key, period_start(time_col, DAY).alias("as_of")
        )
        return per_day.agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )

    def with_running_totals(df: DataFrame, key: str, daily: DataFrame) -> DataFrame:
        return materialize(
            with_prefix_sums(
                df, materialize(daily), [key], "as_of", daily.drop(key, "as_of").columns
            )
        )

    attributable = filter_attributable(purchases)
    all_rows = lit(True)
    is_electronics = retail.route() == retail.ELECTRONICS
    purchase_counts = count_daily(
        attributable,
        "customer_id",
        "purchase_date",
        customer_purchases=all_rows,
        customer_electronics=is_electronics,
    )
    coffee_counts = count_daily(
        outcomes,
        "customer_id",
        "decided_at",
        customer_coffees=all_rows,
        customer_converted=converted,
    )
    item_counts = count_daily(
        outcomes,
        "item_purchased",
        "decided_at",
        item_coffees=all_rows,
        item_converted=converted,
    )
    enriched = with_running_totals(
        coffees,
        "customer_id",
        purchase_counts.unionByName(coffee_counts, allowMissingColumns=True),
    )
    return with_running_totals(enriched, "item_purchased", item_counts)


def _score(coffees: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    return with_predicted_probability(coffees, _feature_columns(), model).select(
        "seq", "customer_id", "converted", "score"
    )


def train_cross_sell(
    purchases: DataFrame,
    runs: str,
    cutoff: datetime = CUTOFF,
    window: timedelta = retail.PAIR_WINDOW,
) -> DataFrame:
    """Train a conversion model on all purchases before ``cutoff``, and score the coffee purchases on or after it.

    Scores are based on customer history, item history and time of day. The model and its evaluation
    metrics on the scored purchases are saved under ``runs``.
    """
    coffees = _build_coffee_features(purchases, window, cutoff, lit(True))
    training_set = coffees.where(col("decided_at") < cutoff)
    model = fit_logistic_regression(training_set, _feature_columns(), col("converted"))
    scored = _score(coffees.where(col("purchase_date") >= cutoff), model)
    metrics = compute_ranking_metrics(scored, "converted") | {
        "training_rows": training_set.count()
    }
    TrainingRuns(purchases.sparkSession, runs).save(model, metrics)
    return scored


def score_cross_sell(
    purchases: DataFrame,
    runs: str,
    cutoff: datetime = CUTOFF,
    window: timedelta = retail.PAIR_WINDOW,
) -> DataFrame:
    """Score the coffee purchases on or after ``cutoff``, using the latest model saved under ``runs``."""
    model = LogisticRegressionModel.load(
        TrainingRuns(purchases.sparkSession, runs).model_path()
    )
    return _score(
        _build_coffee_features(
            purchases, window, cutoff, col("purchase_date") >= cutoff
        ),
        model,
    )


def cross_sell_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion probability and actual outcome of each coffee purchase on or after the default cutoff."""
    return train_cross_sell(
        read_table(spark, data_dir, "purchases"),
        generate_unique_path(spark, "cross-sell-model"),
    )
