"""Running reward totals over the purchase stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tilltape.operators.balances import BalanceTable, continue_running_totals
from tilltape.operators.purchases import to_earned_points, to_patterns
from tilltape.sources import wire
from tilltape.streaming.ingest import decode_purchases
from tilltape.streaming.job import Flow, OrderingRequirement, StreamJob
from tilltape.workspace import cached


def track_rewards(job: StreamJob, by_customer_id: bool = False) -> list[StreamingQuery]:
    """Maintain each member's reward balance and emit the running total with every purchase.

    Writes ``rewards``, ``purchases`` (all purchases, masked), ``patterns`` and ``quarantine``, and maintains
    the ``balances`` table. Balances are stored in a table rather than in per-key streaming state so that
    a hot key, such as the walk-in account, can be aggregated by multiple tasks in parallel.

    Members are keyed by name, so customers with the same name share a balance unless ``by_customer_id`` is set.
    """
    balances = BalanceTable(job.spark, job.path("balances"))

    def prepare(log_df: DataFrame) -> DataFrame:
        return decode_purchases(log_df, required=["credit_card_number"])

    def process_batch(records: DataFrame, batch_id: int) -> None:
        purchases = wire.get_accepted_records(records)
        earned_points = to_earned_points(purchases, by_customer_id)
        with cached(records), balances.touched_by(
            earned_points, batch_id
        ) as opening_balances:
            # Hot key detection runs eagerly, which materializes the cache before the concurrent writes.
            totals = continue_running_totals(earned_points, opening_balances)
            outputs = {
                "rewards": totals.withColumn("days_from_last_purchase", lit(0)),
                "purchases": purchases,
                "patterns": to_patterns(purchases),
                "quarantine": wire.get_rejected_records(records),
            }
            job.append(
                batch_id,
                outputs,
                lambda: balances.credit(earned_points, batch_id, opening_balances),
            )

    return job.run(
        "purchase_log",
        Flow(
            "loyalty",
            prepare,
            process_batch,
            shared=False,
            order=OrderingRequirement.STRICT,
        ),
    )


def loyalty_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire purchase log and return the rewards log."""
    job = StreamJob.over_table(spark, data_dir, "purchase_log")
    track_rewards(job)
    return job.log("rewards").read()
