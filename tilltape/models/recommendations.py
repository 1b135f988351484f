"""Item recommendations based on the purchases of similar customers.

Implicit-feedback ALS learns latent factors for each customer, and k-means groups them into a few taste
clusters. All items are ranked within each cluster, and customers are recommended their cluster's top
items that they have not bought. This avoids customer-item and customer-customer cross joins.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from tilltape.models.training import TrainingRuns, assign_clusters
from tilltape.operators.history import KeyedWindow, running_sum
from tilltape.operators.joins import LookupTable
from tilltape.operators.purchases import filter_attributable
from tilltape.operators.ranking import LEADERBOARD_SIZE
from tilltape.periods import CUTOFF
from tilltape.settings import shuffle_partitions
from tilltape.sources.stores import publish_table
from tilltape.sources.tables import create_empty_df, read_table
from tilltape.workspace import materialize, generate_unique_path, write_and_reload

# Pseudo-cluster containing all customers. Its ranking is the popularity baseline.
_GLOBAL_CLUSTER = -1

# Weight of an item's global popularity relative to its popularity in an average-sized cluster.
_POPULARITY_WEIGHT = 0.2

_ROWS_PER_BLOCK = 50_000


def recommend_items(
    purchases: DataFrame,
    table: str,
    cutoff: datetime = CUTOFF,
    size: int = LEADERBOARD_SIZE,
    tastes: int = 12,
) -> DataFrame:
    """Recommend the top ``size`` unpurchased items to each customer seen before ``cutoff``.

    The score estimates the fraction of customers in the same cluster who bought the item. Writes
    ``recommendations`` under ``table``. The report under ``runs`` records how many customers later
    bought a recommended item, along with the same count for the popularity baseline.
    """
    sales = (
        filter_attributable(purchases)
        .withColumnRenamed("item_purchased", "item")
        .where(col("item").isNotNull())
    )
    is_history = col("purchase_date") < cutoff
    history = write_and_reload(
        sales.where(is_history).select("customer_id", "item").distinct()
    )
    purchased, cluster_sizes = _assign_taste_clusters(history, tastes)
    rankings = LookupTable(
        _rank_items_by_cluster(purchased, cluster_sizes), ["taste", "item"]
    )

    purchased_ranks = rankings.attach(
        purchased.withColumn("taste", explode(array("taste", lit(_GLOBAL_CLUSTER))))
    )
    candidate_ranks = first_free_ranks(
        purchased_ranks, ["customer_id", "taste"], rankings.size // (tastes + 1), size
    )
    candidates = rankings.keyed_by(["taste", "rank"]).attach(
        write_and_reload(candidate_ranks)
    )
    personalised = candidates.where(col("taste") != _GLOBAL_CLUSTER).select(
        "customer_id", "place", "item", "score"
    )
    recommendations = publish_table(personalised, f"{table}/recommendations")
    TrainingRuns(purchases.sparkSession, f"{table}/runs").save(
        None, _count_hits(candidates, sales.where(~is_history))
    )
    return recommendations


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased items to each customer seen before the default cutoff."""
    return recommend_items(
        read_table(spark, data_dir, "purchases"),
        generate_unique_path(spark, "recommender"),
    )


def first_free_ranks(
    used_ranks: DataFrame, keys: list[str], max_rank: int, size: int
) -> DataFrame:
    """Return the ``size`` lowest unused ranks per key, up to ``max_rank``, numbered by ``place``.

    Ranks are derived from the gaps in ``used_ranks``, so the cost does not grow with ``max_rank``.
    """
    rank_window = Window.partitionBy(keys).orderBy("rank")
    row_number = F.row_number().over(rank_window)
    gaps = used_ranks.select(
        *keys,
        row_number.alias("nth"),
        (col("rank") - row_number).alias("free_before"),
        (lead("rank", default=max_rank + 1).over(rank_window) - row_number - 1).alias(
            "free_before_next"
        ),
    )
    gap_start = when(col("nth") == 1, 1).otherwise(col("free_before") + 1)
    gap_end = least("free_before_next", lit(size))
    positions = gaps.where(gap_start <= gap_end).withColumn(
        "place", explode(sequence(gap_start, gap_end))
    )
    rank_offset = when(col("place") > col("free_before"), col("nth")).otherwise(0)
    return positions.select(
        *keys, (col("place") + rank_offset).alias("rank"), col("place").cast("int")
    )


def _assign_taste_clusters(
    history: DataFrame, tastes: int
) -> tuple[DataFrame, list[int]]:
    """Return the history with each customer's ``taste`` cluster, and the size of each cluster."""
    spark = history.sparkSession
    # ALS requires 32-bit IDs. A hash collision only means that the customers share latent factors.
    ratings = history.withColumns(
        {"id": F.hash("customer_id"), "item_id": F.hash("item"), "rating": lit(1)}
    )
    num_blocks = min(
        math.ceil(history.count() / _ROWS_PER_BLOCK), shuffle_partitions(spark)
    )
    if not num_blocks:
        return (
            create_empty_df(spark, "customer_id string, item string, taste int"),
            [0] * tastes,
        )
    als = ALS(
        rank=16,
        maxIter=5,
        regParam=0.8,
        implicitPrefs=True,
        userCol="id",
        itemCol="item_id",
        seed=1,
    )
    user_factors = als.setNumBlocks(num_blocks).fit(ratings).userFactors
    vectors = user_factors.select(
        "id", array_to_vector(col("features")).alias("factors")
    )
    unit_vectors = Normalizer(inputCol="factors", outputCol="features").transform(
        vectors
    )
    clustered, _ = assign_clusters(
        unit_vectors, KMeans(k=tastes, predictionCol="taste", maxIter=10, seed=1)
    )
    cluster_lookup = LookupTable(clustered.select("id", "taste"), ["id"])
    cluster_sizes = dict(cluster_lookup.table.groupBy("taste").count().collect())
    purchased = cluster_lookup.attach(ratings).select("customer_id", "item", "taste")
    return purchased, [cluster_sizes.get(cluster, 0) for cluster in range(tastes)]


def _rank_items_by_cluster(purchased: DataFrame, cluster_sizes: list[int]) -> DataFrame:
    """Compute the ``score`` and ``rank`` of every ``item`` per ``taste`` cluster, breaking ties by name."""
    cluster_counts = [
        count_if(col("taste") == cluster) for cluster in range(len(cluster_sizes))
    ]
    counts = purchased.groupBy("item").agg(
        array(count("*"), *cluster_counts).alias("counts")
    )
    exploded = counts.select(
        "item",
        col("counts")[0].alias("all"),
        posexplode("counts").alias("index", "buyers"),
    )
    weight = _POPULARITY_WEIGHT / len(cluster_sizes)
    customer_count = lit([sum(cluster_sizes), *cluster_sizes])[col("index")]
    score = (col("buyers") + weight * col("all")) / (
        customer_count + weight * sum(cluster_sizes)
    )
    scored = materialize(
        exploded.select(
            (col("index") - 1).alias("taste"), "item", (-score).alias("negated")
        )
    )
    ranked = (
        KeyedWindow.of(scored, ["taste"], ["negated", "item"])
        .add(rank=running_sum(lit(1)))
        .rows
    )
    return ranked.select("taste", "item", "rank", (-col("negated")).alias("score"))


def _count_hits(recommendations: DataFrame, holdout: DataFrame) -> dict[str, int]:
    """Count customers who bought a recommended item in ``holdout``, for the model and the popularity baseline."""
    matched = recommendations.join(
        holdout.select("customer_id", "item").distinct(), ["customer_id", "item"]
    )
    hits = matched.select(
        "customer_id", (col("taste") == _GLOBAL_CLUSTER).alias("is_baseline")
    ).distinct()
    counts = count_if(~col("is_baseline")).alias("hits"), count_if("is_baseline").alias(
        "baseline_hits"
    )
    return hits.agg(*counts).first().asDict()
