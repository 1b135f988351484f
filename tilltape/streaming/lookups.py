"""Customer and company lookup feeds, customer name history, and trade enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions import retail
from tilltape.operators.changelog import latest_per_key, mark_latest
from tilltape.operators.history import KeyedWindow, next_row, previous_row, running_sum
from tilltape.operators.joins import LookupTable
from tilltape.operators.market import get_latest_listings, to_listings
from tilltape.sources.stores import KeyedTable
from tilltape.sources.tables import read_table
from tilltape.streaming.job import Flow, OrderingRequirement, StreamJob


def client_names(account_holders: DataFrame) -> DataFrame:
    """Return the display name for each account record that has a customer ID, omitting card details."""
    valid_df = account_holders.where(col("customer_id").isNotNull())
    return valid_df.select(
        "seq", "arrived_at", "customer_id", retail.display_name().alias("display_name")
    )


def publish_clients(job: StreamJob) -> list[StreamingQuery]:
    """Publish each account record to ``clients``, a changelog of display names keyed by customer ID."""

    def prepare(account_holders: DataFrame) -> DataFrame:
        return client_names(account_holders).withColumnRenamed("customer_id", "msg_key")

    return job.run("account_holders", job.copying("clients", prepare))


def client_lookup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client feed, with ``is_current`` flagging the latest record for each key."""
    job = StreamJob.over_table(spark, data_dir, "account_holders")
    publish_clients(job)
    return mark_latest(
        job.log("clients").read().drop("arrived_at"), ["msg_key"], "is_current"
    )


def publish_companies(job: StreamJob) -> list[StreamingQuery]:
    """Publish each listing to ``companies``, a changelog of names keyed by symbol. A null name is a tombstone."""

    def prepare(companies: DataFrame) -> DataFrame:
        return to_listings(companies).select(
            "seq", "arrived_at", col("symbol").alias("msg_key"), "company_name"
        )

    return job.run("companies", job.copying("companies", prepare))


def company_lookup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company feed, with ``is_current`` flagging each key's latest record unless it is a tombstone."""
    job = StreamJob.over_table(spark, data_dir, "companies")
    publish_companies(job)
    feed = mark_latest(
        job.log("companies").read().drop("arrived_at"), ["msg_key"], "is_current"
    )
    return feed.withColumn(
        "is_current", col("is_current") & col("company_name").isNotNull()
    )


def name_history_table(job: StreamJob) -> KeyedTable:
    """Return the table that stores the job's customer name versions."""
    schema = """customer_id string, version int, display_name string, first_seq bigint, valid_from timestamp,
        valid_to timestamp"""
    return KeyedTable(
        job.spark, job.path("name_history"), schema, ["customer_id", "version"]
    )


def track_name_history(job: StreamJob) -> list[StreamingQuery]:
    """Maintain ``name_history``, an SCD Type 2 table with a new version for each display name change.

    Each batch starts from its customers' open versions, closes those whose name has changed,
    and inserts the new versions.
    """
    history_table = name_history_table(job)

    def build_versions(records: DataFrame, existing_df: DataFrame) -> DataFrame:
        names = records.toDF(
            "first_seq", "valid_from", "customer_id", "display_name"
        ).withColumn("step", lit(1))
        # Seed the running sum with the open version's number so that numbering continues from it.
        open_versions = existing_df.where(col("valid_to").isNull()).withColumnRenamed(
            "version", "step"
        )
        versions = (
            KeyedWindow.of(
                names.unionByName(open_versions.drop("valid_to")),
                ["customer_id"],
                ["first_seq"],
            )
            .add(before=previous_row("display_name"))
            .where(~col("display_name").eqNullSafe(col("before.display_name")))
            .add(number=running_sum("step"), after=next_row("valid_from"))
            .rows.withColumns(
                {
                    "version": col("number").cast("int"),
                    "valid_to": col("after.valid_from"),
                }
            )
        )
        return versions.select(existing_df.columns)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with history_table.touched_by(records, batch_id) as existing_df:
            history_table.upsert(build_versions(records, existing_df), batch_id)

    return job.run(
        "account_holders",
        Flow(
            "name_history",
            client_names,
            process_batch,
            order=OrderingRequirement.STRICT,
        ),
    )


def client_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire account changelog and return the name history."""
    job = StreamJob.over_table(spark, data_dir, "account_holders")
    track_name_history(job)
    return name_history_table(job).read()


def enrich_trades(
    job: StreamJob, account_holders: DataFrame, companies: DataFrame
) -> list[StreamingQuery]:
    """Enrich each typed trade with the current customer and company names, and append it to ``enriched``.

    Both lookup tables are deduplicated to the latest record per key when the job starts.
    """
    latest_names = latest_per_key(
        client_names(account_holders).drop("arrived_at"), ["customer_id"]
    )
    client_lookup = LookupTable(latest_names.drop("seq"), ["customer_id"])
    company_lookup = LookupTable(
        get_latest_listings(companies, "company_name"), ["symbol"]
    )

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        enriched = company_lookup.attach(client_lookup.attach(trades))
        job.append(
            batch_id,
            {
                "enriched": enriched.select(
                    *trades.columns, "display_name", "company_name"
                )
            },
        )

    return job.run(
        "trades",
        Flow(
            "enrichment",
            lambda df: df,
            process_batch,
            shared=not client_lookup.is_small,
        ),
    )


def stream_trade_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return them enriched with customer and company names."""
    job = StreamJob.over_table(spark, data_dir, "trades")
    enrich_trades(
        job,
        read_table(spark, data_dir, "account_holders"),
        read_table(spark, data_dir, "companies"),
    )
    return (
        job.log("enriched")
        .read()
        .select(
            "seq", "symbol", "customer_id", "shares", "display_name", "company_name"
        )
    )
