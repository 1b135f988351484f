"""Jobs that rewrite the purchase history: bucket by customer, archive by day, and deduplicate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from tilltape.functions import retail
from tilltape.functions.times import is_on_utc_day, utc_day
from tilltape.operators.purchases import mask_cards
from tilltape.operators.routing import hash_bucket
from tilltape.sources import wire
from tilltape.sources.stores import ReplaceableTable, publish_table
from tilltape.sources.tables import SCHEMAS, read_table
from tilltape.workspace import generate_unique_path

_PAYLOAD_COLUMNS = [field.column for field in wire.PURCHASE_FIELDS]


def bucket_by_customer(
    purchases: DataFrame, table: str, buckets: int = 16
) -> DataFrame:
    """Write masked purchases partitioned by customer hash bucket, and return each customer's bucket.

    Each task writes its own rows without a shuffle, so a high-volume customer's bucket simply has more
    files. Rows retain ``seq`` so that each customer's arrival order can be restored.
    """
    bucketed_df = mask_cards(purchases).withColumn(
        "bucket", hash_bucket("customer_id", buckets)
    )
    return (
        publish_table(bucketed_df, table, partition_by=["bucket"])
        .groupBy("customer_id", "bucket")
        .agg(
            count("*").alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def partition_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all purchases to 16 buckets under the shared directory, and return each customer's bucket."""
    return bucket_by_customer(
        read_table(spark, data_dir, "purchases"), generate_unique_path(spark, "buckets")
    )


def archive_table(spark: SparkSession, table: str) -> ReplaceableTable:
    """Return the purchases table of the archive at ``table``."""
    return ReplaceableTable(
        spark,
        f"{table}/purchases",
        f"{SCHEMAS['purchases']}, purchase_day date, route string",
    )


def archive_quarantine_table(spark: SparkSession, table: str) -> ReplaceableTable:
    """Return the quarantine table for purchases rejected by the archive at ``table``."""
    return ReplaceableTable(
        spark, f"{table}/quarantine", "seq bigint, reason string, purchase_day date"
    )


def archive_purchases(
    purchases: DataFrame, table: str, day: date | None = None
) -> DataFrame:
    """Archive masked purchases partitioned by purchase day and route, and return the archive's contents.

    If ``day`` is given, only that day's partitions are overwritten. Purchases without a card are
    recorded by ``seq`` and reason in ``quarantine``, which is partitioned and overwritten by day too.
    """
    spark = purchases.sparkSession
    archive = archive_table(spark, table)
    quarantine = archive_quarantine_table(spark, table)
    source_df = (
        purchases
        if day is None
        else purchases.where(is_on_utc_day("purchase_date", day))
    )
    masked_df = mask_cards(source_df).withColumns(
        {"purchase_day": utc_day("purchase_date"), "route": retail.route()}
    )
    has_card = col("credit_card_number").isNotNull()
    rejected_df = masked_df.where(~has_card).select(
        "seq", lit("missing_card").alias("reason"), "purchase_day"
    )
    quarantine.replace_partitions(rejected_df, ["purchase_day"], only=day)
    archive.replace_partitions(
        masked_df.where(has_card), ["purchase_day", "route"], only=day
    )
    return archive.read().select("seq", "purchase_day", "route", *_PAYLOAD_COLUMNS)


def masked_purchase_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new archive under the shared directory, and return its rows."""
    return archive_purchases(
        read_table(spark, data_dir, "purchases"), generate_unique_path(spark, "archive")
    )


def remove_resends(purchases: DataFrame, table: str) -> DataFrame:
    """Deduplicate purchases by payload, keeping the first, and report the reward points earned by duplicates.

    The deduplicated purchases are written to ``table`` with masked cards. Duplicates are partially
    aggregated before the shuffle, so a frequently resent record does not cause skew.
    """
    deduplicated_df = purchases.groupBy(_PAYLOAD_COLUMNS).agg(
        F.min("seq").alias("seq"),
        min_by("arrived_at", "seq").alias("arrived_at"),
        F.max("seq").alias("last_seq"),
        count("*").alias("copies"),
    )
    excess_points = (retail.reward_points() * (col("copies") - 1)).alias(
        "excess_points"
    )
    published_df = publish_table(mask_cards(deduplicated_df), table)
    return published_df.select(
        "seq", "last_seq", "copies", "customer_id", "purchase_date", excess_points
    )


def resent_purchase_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated purchases under the shared directory, and return each one's occurrence count."""
    return remove_resends(
        read_table(spark, data_dir, "purchases"),
        generate_unique_path(spark, "kept-purchases"),
    )
