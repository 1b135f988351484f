"""Schemas and readers for the input tables.

Every table except ``store_staff`` is an append-only log. ``seq`` is a record's offset in its log: unique,
never null, and the only source of arrival order. ``arrived_at`` is never null and usually increases
with ``seq``. Any other column may contain null or invalid values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_POSITION_SCHEMA = "seq bigint, arrived_at timestamp"

SCHEMAS = {
    "purchases": f"""{_POSITION_SCHEMA}, first_name string, last_name string, customer_id string,
        credit_card_number string, item_purchased string, department string, employee_id string,
        quantity int, price double, purchase_date timestamp, zip_code string, store_id string""",
    "trades": f"""{_POSITION_SCHEMA}, symbol string, sector string, industry string, shares int,
        share_price double, customer_id string, traded_at timestamp, is_purchase boolean""",
    "ticks": f"{_POSITION_SCHEMA}, symbol string, price double",
    "purchase_log": f"{_POSITION_SCHEMA}, payload string",
    "trade_log": f"{_POSITION_SCHEMA}, payload string",
    "tick_log": f"{_POSITION_SCHEMA}, feed string, msg_key string, payload string",
    "text_log": f"{_POSITION_SCHEMA}, msg_key string, body string",
    "account_holders": f"""{_POSITION_SCHEMA}, customer_id string, first_name string, last_name string,
        credit_card_number string""",
    "industry_news": f"{_POSITION_SCHEMA}, industry string, headline string",
    "companies": f"""{_POSITION_SCHEMA}, symbol string, company_name string, sector string, industry string,
        volatility double, last_sold double""",
    "store_staff": "store_id string, zip_code string, department string, employee_id string",
}

# The feeds of the quote log: one is read as a latest-value table, the other as a stream of events.
TABLE_FEED = "table"
STREAM_FEED = "stream"
QUOTE_FEEDS = (TABLE_FEED, STREAM_FEED)


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read any Parquet location with the schema of ``table``."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_path(spark, table_path(data_dir, table), table)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)
