"""Test the ML jobs for holdout performance, data leakage, model persistence, and edge-case or empty input."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    load_table,
    name_of,
    collect_dicts,
    collect_tuples,
)
from tilltape.models import (
    departments,
    propensity,
    recommendations,
    retention,
    segments,
    volume_forecast,
)
from tilltape.models.till_anomalies import rank_employee_days, unusual_employee_sales
from tilltape.models.training import TrainingRuns
from tilltape.periods import CUTOFF
from tilltape.sources.tables import read_table


@pytest.fixture
def runs(spark, tmp_path) -> TrainingRuns:
    return TrainingRuns(spark, f"{tmp_path}/runs")


@pytest.fixture(scope="module")
def purchases(spark, medium_data):
    return read_table(spark, medium_data, "purchases")


def load_customer_timelines(data_dir: str) -> dict[str, list[dict]]:
    timelines = defaultdict(list)
    for row in load_table(data_dir, "purchases"):
        if None not in (row["customer_id"], row["purchase_date"]):
            timelines[row["customer_id"]].append(row)
    return timelines


def area_under_roc(predictions: list[dict], label_col: str) -> float:
    positives, negatives = (
        np.array([row["score"] for row in predictions if row[label_col] == label])
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_cross_sell_model_meets_auc_threshold_without_leakage(purchases, runs):
    predictions = collect_dicts(propensity.train_cross_sell(purchases, runs.path))

    assert runs.report()["area_under_roc"] == pytest.approx(
        area_under_roc(predictions, "converted"), abs=1e-3
    )
    assert runs.report()["area_under_roc"] >= 0.62
    no_outcomes_df = purchases.where(
        (col("purchase_date") < CUTOFF) | col("department").rlike("(?i)^coffee$")
    )
    rescored_df = propensity.score_cross_sell(no_outcomes_df, runs.path)
    assert_same_rows(rescored_df, [{**row, "converted": False} for row in predictions])


def test_cross_sell_trains_on_full_history_when_last_two_weeks_are_missing(
    purchases, runs
):
    date = col("purchase_date")
    propensity.train_cross_sell(
        purchases.where((date < CUTOFF - timedelta(days=14)) | (date >= CUTOFF)),
        runs.path,
    )

    assert (
        runs.report()["area_under_roc"] >= 0.62 and runs.report()["training_rows"] > 500
    )


def test_cross_sell_labels_on_edge_case_data(spark, odd_data):
    expected = {}
    for timeline in load_customer_timelines(odd_data).values():
        coffees, electronics = (
            [row for row in timeline if (row["department"] or "").lower() == department]
            for department in ("coffee", "electronics")
        )
        for coffee in coffees:
            delays = [
                (row["purchase_date"] - coffee["purchase_date"]).total_seconds()
                for row in electronics
            ]
            if coffee["purchase_date"] >= CUTOFF:
                expected[coffee["seq"]] = any(0 <= delay <= 1200 for delay in delays)

    predictions = collect_tuples(
        propensity.cross_sell_propensity(spark, odd_data), "seq", "converted", "score"
    )

    assert [row[:2] for row in predictions] == sorted(expected.items())
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_retention_model_meets_auc_threshold_without_leakage(
    purchases, medium_data, runs
):
    predictions = collect_dicts(retention.train_return_model(purchases, runs.path))

    expected = {}
    for customer, timeline in load_customer_timelines(medium_data).items():
        day_offsets = [
            (row["purchase_date"] - CUTOFF) / timedelta(days=1) for row in timeline
        ]
        if min(day_offsets) < 0:
            expected[customer] = (
                sum(day < 0 for day in day_offsets),
                any(0 <= day < 14 for day in day_offsets),
            )
    assert {
        row["customer_id"]: (row["past_purchases"], row["returned"])
        for row in predictions
    } == expected
    assert runs.report()["area_under_roc"] == pytest.approx(
        area_under_roc(predictions, "returned"), abs=1e-3
    )
    assert runs.report()["area_under_roc"] >= 0.75

    retention.train_return_model(
        purchases.where(col("purchase_date") < CUTOFF), runs.path
    )
    assert_same_rows(retention.score_returns(purchases, runs.path), predictions)


def test_retention_model_trains_on_two_weeks_of_history(purchases, runs):
    retention.train_return_model(
        purchases.where(col("purchase_date") >= CUTOFF - timedelta(days=14)), runs.path
    )

    report = runs.report()
    assert (
        report["training_rows"] > 300
        and 5 < report["training_horizon_days"] < 9
        and report["area_under_roc"] >= 0.7
    )


def test_retention_scores_on_edge_case_data(spark, odd_data):
    scores = collect_tuples(
        retention.customer_return_forecast(spark, odd_data), "score"
    )
    assert scores and all(0 <= score <= 1 for (score,) in scores)


def test_segments_are_compact_and_reproducible_from_saved_centroids(purchases, runs):
    profiles = segments.segment_customers(purchases, runs.path).toPandas()

    log_amount = np.log1p(profiles["mean_amount"].clip(lower=0))
    features = np.c_[
        np.log(profiles["purchase_count"]),
        profiles[["coffee_share", "electronics_share"]],
        log_amount,
    ]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = profiles["segment"].to_numpy()
    cluster_means = np.array(
        [scaled_features[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )

    def assign_clusters(centroids: np.ndarray) -> np.ndarray:
        return ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert (assign_clusters(cluster_means) == labels).mean() >= 0.95
    assert ((scaled_features - cluster_means[labels]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2
    assert (assign_clusters(np.array(runs.report()["centres"])) == labels).all()
    assert [
        scale["deviation"] for scale in runs.report()["scaling"].values()
    ] == pytest.approx(features.std(axis=0))


def test_identical_customers_share_one_segment(spark, runs):
    rows = [
        {"customer_id": customer, "price": math.nan, "department": "COFFEE"}
        for customer in ("a", "", None)
    ]
    profiles_df = segments.segment_customers(
        make_dataframe(spark, "purchases", rows), runs.path
    )
    assert collect_tuples(profiles_df) == [
        ("", 1, 1.0, 0.0, 0.0, 0),
        ("a", 1, 1.0, 0.0, 0.0, 0),
    ]


def load_train_test_baskets(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the items each customer bought before the cutoff (train) and on or after it (test)."""
    train_baskets = defaultdict(set)
    test_baskets = defaultdict(set)
    for customer, timeline in load_customer_timelines(data_dir).items():
        for row in timeline:
            if row["item_purchased"] is not None:
                (train_baskets if row["purchase_date"] < CUTOFF else test_baskets)[
                    customer
                ].add(row["item_purchased"])
    return train_baskets, test_baskets


def validate_recommendations(
    recommended_rows: list[tuple], train_baskets: dict[str, set]
) -> dict[str, set]:
    """Assert that each customer gets up to five unpurchased items by descending score, and return those items."""
    catalogue = set().union(*train_baskets.values())
    items_by_customer = {}
    for customer, basket in train_baskets.items():
        rows = [row for row in recommended_rows if row[0] == customer]
        items_by_customer[customer], scores = {row[2] for row in rows}, [
            row[3] for row in rows
        ]
        assert [row[1] for row in rows] == list(
            range(1, min(5, len(catalogue - basket)) + 1)
        )
        assert (
            len(items_by_customer[customer]) == len(rows)
            and items_by_customer[customer] <= catalogue - basket
        )
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    return items_by_customer


def test_recommendations_beat_popularity_baseline_without_leakage(
    purchases, medium_data, runs, tmp_path
):
    recommended_rows = collect_tuples(
        recommendations.recommend_items(purchases, str(tmp_path))
    )

    train_baskets, test_baskets = load_train_test_baskets(medium_data)
    buyer_counts = Counter(item for basket in train_baskets.values() for item in basket)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        customer: [item for item in popular_items if item not in basket][:5]
        for customer, basket in train_baskets.items()
    }
    hits, baseline_hits = (
        sum(
            not test_baskets[customer].isdisjoint(items)
            for customer, items in items_by_customer.items()
        )
        for items_by_customer in (
            validate_recommendations(recommended_rows, train_baskets),
            baseline,
        )
    )
    assert runs.report() == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits > baseline_hits
    train_df = purchases.where(col("purchase_date") < CUTOFF)
    assert (
        collect_tuples(recommendations.recommend_items(train_df, str(tmp_path)))
        == recommended_rows
    )


def test_recommendation_count_is_limited_by_unpurchased_items(
    spark, odd_data, tiny_limits
):
    train_baskets, _ = load_train_test_baskets(odd_data)
    items_by_customer = validate_recommendations(
        collect_tuples(recommendations.item_recommendations(spark, odd_data)),
        train_baskets,
    )
    assert {0, 5} <= {len(items) for items in items_by_customer.values()}


def load_daily_volumes(data_dir: str) -> Counter:
    volumes = Counter()
    for row in load_table(data_dir, "trades"):
        if None not in (row["symbol"], row["traded_at"]) and (row["shares"] or 0) > 0:
            volumes[row["symbol"], (row["traded_at"] - CUTOFF).days] += row["shares"]
    return volumes


def test_volume_forecast_beats_seasonal_naive_baseline(spark, medium_data, runs):
    forecast = collect_tuples(
        volume_forecast.forecast_volumes(
            read_table(spark, medium_data, "trades"), runs.path
        )
    )

    volumes = load_daily_volumes(medium_data)
    last_week = [
        volumes[symbol, (day - CUTOFF.date()).days % 7 - 7]
        for symbol, day, *_ in forecast
    ]
    *_, actual, predicted = zip(*forecast)
    rmsle, baseline_rmsle = (
        np.sqrt(np.mean((np.log1p(estimates) - np.log1p(actual)) ** 2))
        for estimates in (predicted, last_week)
    )
    assert (runs.report()["error"], runs.report()["baseline_error"]) == pytest.approx(
        (rmsle, baseline_rmsle)
    )
    assert rmsle < baseline_rmsle


def test_volume_forecast_trains_on_full_history(spark, runs):
    ages = [*range(1, 141), 7 * 5000]
    trades = [
        {"symbol": "A", "shares": 100, "traded_at": CUTOFF - timedelta(days=age)}
        for age in ages
    ]
    volume_forecast.forecast_volumes(make_dataframe(spark, "trades", trades), runs.path)

    assert runs.report()["training_rows"] == 140 + 7


def test_volume_forecast_on_edge_case_data(spark, odd_data):
    forecast = collect_tuples(volume_forecast.symbol_volume_forecast(spark, odd_data))

    volumes = load_daily_volumes(odd_data)
    train_symbols = sorted({symbol for symbol, day in volumes if day < 0})
    expected = [
        (symbol, CUTOFF.date() + timedelta(day), volumes[symbol, day])
        for symbol in train_symbols
        for day in range(14)
    ]
    assert [row[:3] for row in forecast] == expected
    assert all(0 <= row[3] < math.inf for row in forecast)


def test_departments_are_predicted_accurately(purchases, runs):
    predictions = collect_tuples(
        departments.train_department_rules(purchases, runs.path), "label", "predicted"
    )

    is_correct = [
        label == prediction for label, prediction in predictions if label is not None
    ]
    assert runs.report() == pytest.approx(
        {"labelled": len(is_correct), "accuracy": np.mean(is_correct)}
    )
    assert np.mean(is_correct) >= 0.95


def test_saved_department_rules_handle_unseen_items(spark, runs):
    examples = [("Dark Mocha", " Coffee", 4.0)] * 3 + [
        ("Pocket Radio", "ELECTRONICS", 90.0)
    ] * 4
    train_rows = [
        {"item_purchased": i, "department": d, "price": p, "purchase_date": at()}
        for i, d, p in examples
    ]
    departments.train_department_rules(
        make_dataframe(spark, "purchases", train_rows), runs.path
    )
    unseen_items = [
        ("iced MOCHA", None),
        ("Unheard of", 4.1),
        ("", math.nan),
        (None, 4.0),
    ]
    unseen_df = make_dataframe(
        spark,
        "purchases",
        [{"item_purchased": item, "price": price} for item, price in unseen_items],
    )

    predictions_df = departments.predict_departments(unseen_df, runs.path)

    assert collect_tuples(predictions_df, "seq", "predicted") == [
        (1, "coffee"),
        (2, "coffee"),
        (3, "electronics"),
    ]


def test_department_predictions_are_non_null_on_edge_case_data(spark, odd_data):
    predictions = collect_tuples(
        departments.department_prediction(spark, odd_data), "predicted"
    )
    assert predictions and (None,) not in predictions


def test_injected_fraud_outranks_high_volume_off_roster_shift(spark):
    def make_sales(employee_id: str, count: int, **overrides: object) -> list[dict]:
        # The card number is synthetic test data.
        defaults = {
            "store_id": "S",
            "item_purchased": "Kite",
            "credit_card_number": "0000-1111-2222-3333",
        }
        return [
            {
                **defaults,
                "employee_id": employee_id,
                "price": 10.0,
                "quantity": 1,
                "purchase_date": at(),
                **overrides,
            }
        ] * count

    normal_sales = [row for i in range(20) for row in make_sales(f"e{i}", 10)]
    anomalous_sales = (
        make_sales("E3", 8, price=1.0)
        + make_sales("e7", 4, quantity=-1)
        + make_sales("stranger", 150)
    )
    roster_df = make_dataframe(
        spark,
        "store_staff",
        [{"store_id": "S", "employee_id": f"E{i}"} for i in range(20)],
    )

    ranked_df = rank_employee_days(
        make_dataframe(spark, "purchases", normal_sales + anomalous_sales), roster_df
    )

    assert collect_tuples(ranked_df, "place", "employee_id", "main_reason")[:4] == [
        (1, "e3", "underpriced"),
        (2, "e7", "returns"),
        (3, "stranger", "off_roster"),
        (4, "e0", None),
    ]


def test_employee_days_are_ranked_by_score_on_edge_case_data(spark, odd_data):
    ranks, scores = zip(
        *collect_tuples(unusual_employee_sales(spark, odd_data), "place", "score")
    )
    assert list(ranks) == list(range(1, len(ranks) + 1)) and list(scores) == sorted(
        scores, reverse=True
    )


@pytest.mark.parametrize(
    "train",
    [
        propensity.train_cross_sell,
        retention.train_return_model,
        segments.segment_customers,
        recommendations.recommend_items,
        departments.train_department_rules,
        volume_forecast.forecast_volumes,
    ],
    ids=name_of,
)
def test_empty_input_returns_empty_result(spark, runs, train):
    table = "trades" if train is volume_forecast.forecast_volumes else "purchases"
    assert train(make_dataframe(spark, table, []), runs.path).isEmpty()


def test_scoring_requires_trained_model(purchases, runs):
    with pytest.raises(FileNotFoundError, match="nothing has been trained"):
        retention.score_returns(purchases, runs.path)
