"""Link customers through shared cards.

The graph is bipartite, connecting customers to cards, so a card shared by many accounts needs
one edge per account instead of one per pair of accounts.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, substr

from tilltape.functions import retail
from tilltape.operators.graph.components import connected_components
from tilltape.operators.graph.distances import find_nearest_sources
from tilltape.operators.joins import LookupTable
from tilltape.sources.tables import read_table
from tilltape.workspace import materialize

# Identifies customer nodes. Card nodes are digests keyed with an ephemeral secret and never have this prefix.
_CUSTOMER_NODE_PREFIX = "@"


def _customer_node() -> Column:
    return concat(lit(_CUSTOMER_NODE_PREFIX), "customer_id")


def _customer_id(node_col: str) -> Column:
    return substr(node_col, lit(len(_CUSTOMER_NODE_PREFIX) + 1))


def build_shared_card_edges(purchases: DataFrame) -> DataFrame:
    """Build customer-to-card edges for well-formed cards used by more than one customer."""
    valid_df = purchases.where(
        col("customer_id").isNotNull() & retail.has_wellformed_card()
    )
    customer_cards_df = valid_df.select("customer_id", "credit_card_number").distinct()
    card_node = retail.card_digest(secrets.token_hex())
    edges_df = materialize(
        customer_cards_df.select(_customer_node().alias("src"), card_node.alias("dst"))
    )
    shared_cards_df = (
        edges_df.groupBy("dst").count().where(col("count") > 1).select("dst")
    )
    return (
        LookupTable(shared_cards_df, ["dst"])
        .attach(edges_df, "left_semi")
        .select("src", "dst")
    )


def group_households(purchases: DataFrame) -> DataFrame:
    """Group customers into households: shared-card connected components, identified by their minimum customer ID."""
    components_df = connected_components(build_shared_card_edges(purchases)).where(
        col("node").startswith(_CUSTOMER_NODE_PREFIX)
    )
    members_df = materialize(
        components_df.select(_customer_id("node").alias("customer_id"), "component")
    )
    households_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("first"), count("*").alias("size")
    )
    customers_df = purchases.select("customer_id").dropna().distinct()
    return customers_df.join(
        LookupTable(households_df, ["component"]).attach(members_df),
        "customer_id",
        "left",
    ).select(
        "customer_id",
        coalesce("first", "customer_id").alias("household_id"),
        coalesce("size", lit(1)).alias("household_size"),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's household, a more reliable key for rewards than the customer name."""
    return group_households(read_table(spark, data_dir, "purchases"))


def trace_exposure(
    purchases: DataFrame, employee_id: str = retail.AUDITED_EMPLOYEE
) -> DataFrame:
    """Find customers reachable from an employee's customers via shared cards, with the minimum hop count."""
    sales_df = purchases.where(
        retail.is_sold_by(employee_id) & col("customer_id").isNotNull()
    )
    reachable_df = find_nearest_sources(
        build_shared_card_edges(purchases),
        sales_df.select(_customer_node().alias("node")).distinct(),
    )
    return reachable_df.where(col("node").startswith(_CUSTOMER_NODE_PREFIX)).select(
        _customer_id("node").alias("customer_id"),
        # Each customer-to-customer hop spans two edges because it passes through a card node.
        (col("hops") / 2).cast("int").alias("hops"),
        _customer_id("source").alias("nearest_customer"),
    )


def audit_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers directly or indirectly linked to the audited employee, to scope an investigation."""
    return trace_exposure(read_table(spark, data_dir, "purchases"))
