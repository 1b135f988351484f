"""Streaming jobs that check typed purchases and append security findings to audit tables."""

from __future__ import annotations

import secrets
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions import retail
from tilltape.functions.text import lower
from tilltape.functions.times import MINUTE, within
from tilltape.operators.history import KeyedWindow, next_row, previous_row
from tilltape.operators.joins import LookupTable
from tilltape.operators.purchases import build_staff_roster, to_audit_records
from tilltape.sources.files import HadoopPath
from tilltape.sources.stores import KeyedTable
from tilltape.sources.tables import read_table
from tilltape.streaming.job import Flow, OrderingRequirement, StreamJob
from tilltape.workspace import cached


def audit_employee(
    job: StreamJob, employee_id: str = retail.AUDITED_EMPLOYEE
) -> list[StreamingQuery]:
    """Append the date and item of each sale by the audited employee to ``audit``."""
    return job.run(
        "purchases",
        job.copying(
            "audit", lambda purchases: to_audit_records(purchases, employee_id)
        ),
    )


def audit_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases and return the employee audit table."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    audit_employee(job)
    return job.log("audit").read()


def audit_roster(job: StreamJob, store_staff: DataFrame) -> list[StreamingQuery]:
    """Append sales by employees who are not on the store's roster to ``audit``.

    The reason is ``missing_id``, ``unknown_employee`` (not on any roster) or ``other_store``. Employee IDs
    are matched case-insensitively. The roster is read once, at job startup.
    """
    roster = build_staff_roster(store_staff)
    roster_lookup = LookupTable(roster, ["store_id", "employee"])
    employee_lookup = LookupTable(
        roster.select("employee").distinct().withColumn("is_staff", lit(True)),
        ["employee"],
    )
    passthrough_cols = ["store_id", "employee_id", "purchase_date", "item_purchased"]
    reason = (
        when(col("store_id").isNull() | col("employee_id").isNull(), "missing_id")
        .when(col("is_staff").isNull(), "unknown_employee")
        .otherwise("other_store")
    )

    def prepare(purchases: DataFrame) -> DataFrame:
        return purchases.select(
            "seq", *passthrough_cols, lower("employee_id").alias("employee")
        )

    def process_batch(purchases: DataFrame, batch_id: int) -> None:
        off_roster = employee_lookup.attach(
            roster_lookup.attach(purchases, "left_anti")
        )
        job.append(
            batch_id,
            {
                "audit": off_roster.select(
                    "seq", reason.alias("reason"), *passthrough_cols
                )
            },
        )

    return job.run("purchases", Flow("roster", prepare, process_batch, shared=False))


def off_roster_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all purchases against the staff roster and return the off-roster sales."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    audit_roster(job, read_table(spark, data_dir, "store_staff"))
    return job.log("audit").read()


def _get_or_create_secret(path: HadoopPath) -> str:
    if not path.exists():
        path.write_json(secrets.token_hex())
    return path.read_json()


def alert_on_card_travel(
    job: StreamJob, window: timedelta = 20 * MINUTE, secret_file: str | None = None
) -> list[StreamingQuery]:
    """Append to ``alerts`` when a card is used in a different zip code within ``window`` of its previous use.

    The previous use is determined by arrival order. Card numbers are masked in alerts. Each card's latest purchase
    is stored in the checkpoint directory under a digest keyed with the JSON string in ``secret_file``. If the file
    is missing, it is created with a random secret. By default it is also stored in the checkpoint directory; pass a
    path with stricter permissions to limit access.
    """
    schema = "card_digest string, seq bigint, zip_code string, purchase_date timestamp"
    last_use_table = KeyedTable(
        job.spark, f"{job.checkpoint}/last_use", schema, ["card_digest"]
    )
    secret_path = HadoopPath(
        job.spark, secret_file or f"{job.checkpoint}/card_secret.json"
    )

    def prepare(purchases: DataFrame) -> DataFrame:
        is_traceable = (
            retail.has_wellformed_card()
            & (col("zip_code") != "")
            & col("purchase_date").isNotNull()
        )
        card_cols = retail.card_digest(_get_or_create_secret(secret_path)).alias(
            "card_digest"
        ), retail.masked_card().alias("card")
        return purchases.where(is_traceable).select(
            "seq", "zip_code", "purchase_date", "customer_id", *card_cols
        )

    is_alert = (col("zip_code") != col("last.zip_code")) & within(
        "purchase_date", "last.purchase_date", window
    )
    is_latest = col("next").isNull()
    previous_seq, previous_zip_code = (
        col(f"last.{name}").alias(f"previous_{name}") for name in ("seq", "zip_code")
    )

    def get_alerts_and_latest_uses(
        card_uses: DataFrame, stored_uses: DataFrame
    ) -> DataFrame:
        # A stored row sorts first and is always followed by a new row, so it is neither an alert nor the latest use.
        history = KeyedWindow.of(
            card_uses.unionByName(stored_uses, allowMissingColumns=True),
            last_use_table.keys,
        )
        with_neighbors = history.add(
            last=previous_row("seq", "zip_code", "purchase_date"), next=next_row("seq")
        ).rows
        return with_neighbors.where(is_alert | is_latest)

    def process_batch(card_uses: DataFrame, batch_id: int) -> None:
        with last_use_table.touched_by(card_uses, batch_id) as stored_uses, cached(
            get_alerts_and_latest_uses(card_uses, stored_uses)
        ) as alerts_and_latest:
            alerts = alerts_and_latest.where(is_alert)
            job.append(
                batch_id,
                {
                    "alerts": alerts.select(
                        "seq",
                        previous_seq,
                        "card",
                        "customer_id",
                        "zip_code",
                        previous_zip_code,
                    )
                },
                lambda: last_use_table.upsert(
                    alerts_and_latest.where(is_latest).select(stored_uses.columns),
                    batch_id,
                ),
            )

    return job.run(
        "purchases",
        Flow("card_alerts", prepare, process_batch, order=OrderingRequirement.STRICT),
    )


def stream_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases and return the card alerts."""
    job = StreamJob.over_table(spark, data_dir, "purchases")
    alert_on_card_travel(job)
    return job.log("alerts").read()
