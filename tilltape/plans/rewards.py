"""Loyalty programme reports over the full purchase history. Members are keyed by name, not customer id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, when

from tilltape.functions import retail
from tilltape.functions.numbers import floor_div, zero_if_null
from tilltape.functions.times import DAY, to_micros, micros_between, utc_week_start
from tilltape.operators.balances import BalanceTable, with_running_total
from tilltape.operators.history import KeyedWindow, previous_row
from tilltape.operators.joins import LookupTable
from tilltape.operators.purchases import (
    filter_attributable,
    points_earned,
    to_earned_points,
)
from tilltape.operators.ranking import LEADERBOARD_SIZE, top_n
from tilltape.periods import CUTOFF
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize, generate_unique_path


def replay_reward_totals(
    purchases: DataFrame, by_customer_id: bool = False
) -> DataFrame:
    """Return each purchase's points and the member's running total in arrival order."""
    return with_running_total(to_earned_points(purchases, by_customer_id))


def running_reward_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the loyalty job's running totals over all typed purchases."""
    return replay_reward_totals(read_table(spark, data_dir, "purchases"))


def merge_reward_load(purchases: DataFrame, table: str, load: int) -> DataFrame:
    """Merge a load of purchases into the stored balances and return every balance before and after.

    Loads are numbered from 0. Each is committed atomically and at most once, so retries are idempotent,
    even after an interrupted run. Only the members in the load are rewritten.
    """
    balance_table = BalanceTable(purchases.sparkSession, table)
    if balance_table.is_new_load(load):
        balance_table.credit(to_earned_points(purchases), load)
    previous_balances = balance_table.read(before=load).select(
        "member",
        col("total_points").alias("previous_points"),
        col("purchase_count").alias("previous_count"),
    )
    action = (
        when(col("previous_count").isNull(), "inserted")
        .when(col("purchase_count") > col("previous_count"), "updated")
        .otherwise("kept")
    )
    joined = balance_table.read(before=load + 1).join(
        previous_balances, "member", "left"
    )
    return joined.select(
        "member",
        "previous_points",
        "total_points",
        "purchase_count",
        "last_seq",
        action.alias("action"),
    )


def reward_balance_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load the purchases that arrived before ``cutoff``, then merge the rest as one incremental load."""
    purchases = read_table(spark, data_dir, "purchases")
    table = generate_unique_path(spark, "balances")
    is_before_cutoff = col("arrived_at") < cutoff
    merge_reward_load(purchases.where(is_before_cutoff), table, load=0)
    return merge_reward_load(purchases.where(~is_before_cutoff), table, load=1)


def find_name_collisions(purchases: DataFrame) -> DataFrame:
    """Find balances shared by multiple customer ids with the same name, and the points each id contributed."""
    by_customer = purchases.groupBy(retail.member_name().alias("member"), "customer_id")
    customer_points = materialize(by_customer.agg(points_earned().alias("own_points")))
    member_totals = customer_points.groupBy("member").agg(
        count("customer_id").alias("customers"),
        F.sum("own_points").alias("member_points"),
    )
    collision_lookup = LookupTable(
        member_totals.where(col("customers") > 1), ["member"]
    )
    collisions = collision_lookup.attach(
        customer_points.where(col("customer_id").isNotNull()), "inner"
    )
    return collisions.select(
        "member", "customer_id", "customers", "own_points", "member_points"
    )


def reward_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who share a balance with another customer of the same name."""
    return find_name_collisions(read_table(spark, data_dir, "purchases"))


def rank_members(purchases: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` members by points at each store, with their balances across all stores."""
    member_purchases = purchases.withColumn("member", retail.member_name())
    by_store_member = member_purchases.where(col("store_id").isNotNull()).groupBy(
        "store_id", "member"
    )
    store_points = by_store_member.agg(points_earned().alias("store_points"))
    top_members = top_n(
        store_points, ["store_id"], [desc("store_points"), "member"], size
    )
    balances = member_purchases.groupBy("member").agg(
        points_earned().alias("total_points")
    )
    return top_members.join(balances, "member").select(
        "store_id", "place", "member", "store_points", "total_points"
    )


def top_members_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five members with the most points at each store."""
    return rank_members(read_table(spark, data_dir, "purchases"))


def measure_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Compute whole days since the member's previous purchase in date order, skipping null purchase dates."""
    dated_purchases = purchases.where(col("purchase_date").isNotNull())
    member_purchases = dated_purchases.select(
        "seq", retail.member_name().alias("member"), "purchase_date"
    )
    order_cols = ["purchase_date", "seq"]
    lagged = (
        KeyedWindow.of(member_purchases, ["member"], order_cols)
        .add(before=previous_row(*order_cols))
        .rows
    )
    gap_days = zero_if_null(
        floor_div(
            micros_between("before.purchase_date", "purchase_date"), to_micros(DAY)
        )
    )
    return lagged.select(
        "seq",
        "member",
        col("before.seq").alias("previous_seq"),
        gap_days.cast("int").alias("days_from_last_purchase"),
    )


def days_between_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``days_from_last_purchase`` for each reward record; the loyalty job leaves it at 0."""
    return measure_purchase_gaps(read_table(spark, data_dir, "purchases"))


def follow_cohorts(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention and points earned per cohort, where a cohort is the week of first purchase.

    Both windows run over weekly aggregates, so each partition has one row per week regardless of purchase volume.
    """
    by_week = filter_attributable(purchases).groupBy(
        "customer_id", utc_week_start("purchase_date").alias("week")
    )
    weekly_points = by_week.agg(points_earned().alias("points"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    return (
        weekly_points.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_customers"), F.sum("points").alias("points"))
        # Every customer is active in their first week, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_customers",
            "retention",
            "points",
        )
    )


def loyalty_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and points by week of first purchase."""
    return follow_cohorts(read_table(spark, data_dir, "purchases"))
