"""Row-level transformations from the streaming jobs, applied individually to typed tables for backfills."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilltape.functions import retail
from tilltape.operators import purchases as steps
from tilltape.sources.tables import read_table


def mask_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases with their credit card numbers masked."""
    return steps.mask_cards(read_table(spark, data_dir, "purchases"))


def purchase_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zip code, item, date and amount of each purchase."""
    return steps.to_patterns(read_table(spark, data_dir, "purchases"))


def purchase_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reward record for each purchase, without accumulating points."""
    return steps.to_rewards(read_table(spark, data_dir, "purchases"))


def filter_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked purchases whose unit price exceeds the threshold."""
    return mask_credit_card(spark, data_dir).where(retail.is_priced_above())


def filter_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked purchases processed by the monitored employee."""
    return mask_credit_card(spark, data_dir).where(retail.is_sold_by())


def route_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked purchases from the routed departments, with a ``route`` column."""
    routed = mask_credit_card(spark, data_dir).withColumn("route", retail.route())
    return routed.where(col("route") != retail.OTHER_ROUTE)


def key_by_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked purchases keyed by purchase date in epoch milliseconds."""
    return steps.keyed_by_time(mask_credit_card(spark, data_dir))


def key_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked purchases keyed by customer id."""
    return steps.with_customer_key(mask_credit_card(spark, data_dir))


def named_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two customer-keyed inputs of the cross-sell join, labelling each row with its branch name."""
    branches = steps.split_by_department(
        key_by_customer(spark, data_dir), prefix="side-"
    )
    labelled_branches = [
        df.select(lit(name).alias("branch"), "seq", "msg_key")
        for name, df in branches.items()
    ]
    return reduce(DataFrame.union, labelled_branches)


def share_volume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trade columns needed for volume aggregation."""
    return read_table(spark, data_dir, "trades").select(
        "seq", "symbol", "shares", "industry"
    )
