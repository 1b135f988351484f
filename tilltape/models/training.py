"""Shared training utilities: run storage, clustering and calibrated binary classification."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, lit

from tilltape.sources.files import HadoopPath
from tilltape.sources.stores import BatchFolder

logger = logging.getLogger(__name__)

_NUM_SCORE_BINS = 10_000


class TrainingRuns(BatchFolder):
    """Storage for the numbered runs of a training job. Each holds a ``report.json`` and an optional ``model``."""

    def save(
        self, model: MLWritable | DataFrame | None, report: Mapping[str, Any]
    ) -> None:
        def write_artifacts(run_dir: str) -> None:
            if isinstance(model, DataFrame):
                model.write.parquet(f"{run_dir}/model")
            elif model is not None:
                model.save(f"{run_dir}/model")
            HadoopPath(self.spark, f"{run_dir}/report.json").write_json(report)

        self.commit(self.next_batch(), write_artifacts)
        logger.info("%s: %s", self.path, report)

    def model_path(self) -> str:
        """Return the path to the latest run's model."""
        return f"{self._newest_run()}/model"

    def report(self) -> dict[str, Any]:
        return HadoopPath(self.spark, f"{self._newest_run()}/report.json").read_json()

    def _newest_run(self) -> str:
        run_dir = self.newest_folder()
        if run_dir is None:
            raise FileNotFoundError(f"nothing has been trained under {self.path}")
        return run_dir


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a Spark ML feature vector."""
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def assign_clusters(
    df: DataFrame, kmeans: KMeans
) -> tuple[DataFrame, list[list[float]]]:
    """Fit k-means and return the rows with ``features`` replaced by a cluster ID, along with the centroids."""
    feature_array = vector_to_array(col("features"))
    min_point, max_point = df.agg(F.min(feature_array), F.max(feature_array)).first()
    if min_point == max_point:
        # Spark's k-means fails with fewer than two distinct points.
        return df.withColumn(kmeans.getPredictionCol(), lit(0)).drop("features"), [
            min_point
        ]
    model = kmeans.fit(df)
    return model.transform(df).drop("features"), [
        centroid.tolist() for centroid in model.clusterCenters()
    ]


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression.

    One example per class with all-zero features is added as a prior. This keeps the fit defined when
    the training data is empty or has only one class, and has a negligible effect otherwise.
    """
    observed = training_df.select(build_feature_vector(features), label.cast("double"))
    zero_vector = build_feature_vector([lit(0)] * len(features))
    prior = training_df.sparkSession.range(0, 2, numPartitions=1).select(
        zero_vector, col("id").cast("double")
    )
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    return estimator.fit(observed.union(prior).toDF("features", "label"))


def with_predicted_probability(
    df: DataFrame, features: Sequence[Column], model: LogisticRegressionModel
) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    scored = model.transform(df.withColumn("features", build_feature_vector(features)))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def compute_ranking_metrics(scored: DataFrame, label_col: str) -> dict[str, Any]:
    """Compute class counts and ROC AUC from a fixed-size histogram of ``score``."""
    by_score = scored.groupBy(floor(col("score") * _NUM_SCORE_BINS))
    histogram = sorted(
        by_score.agg(count_if(label_col), count_if(~col(label_col))).collect()
    )
    n_pos, n_neg, concordant_pairs = 0, 0, 0.0
    for _, bin_pos, bin_neg in histogram:
        concordant_pairs += bin_pos * (n_neg + bin_neg / 2)
        n_pos, n_neg = n_pos + bin_pos, n_neg + bin_neg
    return {
        "positives": n_pos,
        "negatives": n_neg,
        "area_under_roc": (
            concordant_pairs / (n_pos * n_neg) if n_pos and n_neg else None
        ),
    }
