"""Customer segmentation by purchase frequency, spend and department mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tilltape.functions import retail
from tilltape.models.training import TrainingRuns, assign_clusters, build_feature_vector
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize, generate_unique_path

# A standard deviation below this is treated as floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Compute each customer's purchase count, share of purchases in each routed department and mean amount."""
    department_shares = [
        (count_if(retail.route() == department) / count("*")).alias(
            f"{department}_share"
        )
        for department in retail.ROUTED_DEPARTMENTS
    ]
    return (
        purchases.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_count"),
            *department_shares,
            avg(retail.purchase_total()).alias("mean_amount"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "log_purchase_count": log("purchase_count"),
        "coffee_share": col("coffee_share"),
        "electronics_share": col("electronics_share"),
        "log_mean_amount": log1p(greatest("mean_amount", lit(0.0))),
    }


def segment_customers(purchases: DataFrame, runs: str, segments: int = 6) -> DataFrame:
    """Assign each customer profile to a ``segment`` using k-means on four standardised features.

    The scaling parameters and centroids fully define the model and are saved in the report under ``runs``.
    """
    profiles = materialize(build_customer_profiles(purchases))
    features = _feature_columns()
    stat_exprs = [
        struct(avg(c).alias("mean"), stddev_pop(c).alias("deviation"))
        for c in features.values()
    ]
    customer_count, *feature_stats = profiles.agg(count("*"), *stat_exprs).first()
    if not customer_count:
        return profiles.withColumn("segment", lit(0))
    standardised = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0)
        for feature, (mean, stddev) in zip(features.values(), feature_stats)
    ]
    features_df = profiles.withColumn("features", build_feature_vector(standardised))
    segmented, centroids = assign_clusters(
        features_df,
        KMeans(k=segments, predictionCol="segment", seed=1, tol=0.01, maxIter=50),
    )
    report = {
        "scaling": {
            name: stats.asDict() for name, stats in zip(features, feature_stats)
        },
        "centres": centroids,
    }
    TrainingRuns(purchases.sparkSession, runs).save(None, report)
    return segmented


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's profile, assigned to one of six segments."""
    return segment_customers(
        read_table(spark, data_dir, "purchases"),
        generate_unique_path(spark, "segments"),
    )
