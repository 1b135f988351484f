"""Reward balances: running totals and the table that persists them between incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tilltape.functions.numbers import zero_if_null
from tilltape.operators.history import KeyedWindow, running_sum
from tilltape.sources.stores import KeyedTable


def with_running_total(earned_points: DataFrame) -> DataFrame:
    """Add ``total_points``, each member's cumulative points in arrival order, including the current purchase."""
    return (
        KeyedWindow.of(earned_points, ["member"])
        .add(total_points=running_sum("current_points"))
        .rows
    )


def continue_running_totals(earned_points: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute running totals for a batch of later purchases, starting from the previous ``balances``."""
    opening_balances = balances.select(
        "member",
        col("last_seq").alias("seq"),
        col("total_points").alias("current_points"),
        lit(True).alias("opening"),
    )
    totals = with_running_total(
        earned_points.unionByName(opening_balances, allowMissingColumns=True)
    )
    return totals.where(col("opening").isNull()).drop("opening")


class BalanceTable(KeyedTable):
    """Keyed table storing each member's ``total_points``, ``purchase_count`` and ``last_seq``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "member string, total_points bigint, purchase_count bigint, last_seq bigint"
        )
        super().__init__(spark, path, schema, ["member"])

    def credit(
        self,
        earned_points: DataFrame,
        batch_id: int,
        stored_balances: DataFrame | None = None,
    ) -> None:
        """Add a batch of earned points to the balances. Only members present in the batch are upserted."""
        batch_totals = earned_points.groupBy("member").agg(
            F.sum(zero_if_null("current_points")).alias("total_points"),
            count("*").alias("purchase_count"),
            F.max("seq").alias("last_seq"),
        )
        merge_funcs = {
            "total_points": F.sum,
            "purchase_count": F.sum,
            "last_seq": F.max,
        }
        self.accumulate(
            batch_totals,
            batch_id,
            {name: func(name) for name, func in merge_funcs.items()},
            stored_balances,
        )
