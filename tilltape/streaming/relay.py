"""Streaming jobs that relay a log, either uppercased or unchanged from a given starting offset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions.text import upper
from tilltape.streaming.job import StreamJob


def uppercase_bodies(messages: DataFrame) -> DataFrame:
    """Uppercase each message body, leaving the key unchanged."""
    return messages.withColumn("body", upper("body"))


def relay_uppercase(job: StreamJob) -> list[StreamingQuery]:
    """Relay the text log with uppercased message bodies.

    Writes valid records to ``messages`` and records with a null body to ``quarantine``.
    """

    def build_outputs(messages: DataFrame) -> dict[str, DataFrame]:
        has_body = col("body").isNotNull()
        return {
            "messages": messages.where(has_body),
            "quarantine": messages.where(~has_body).select(
                "seq", lit("null_body").alias("reason")
            ),
        }

    return job.run(
        "text_log", job.fanning_out("relay", uppercase_bodies, build_outputs)
    )


def uppercase_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the full text log and return the output messages."""
    job = StreamJob.over_table(spark, data_dir, "text_log")
    relay_uppercase(job)
    return job.log("messages").read().drop("arrived_at")


def consume_quotes(job: StreamJob, consumer: str) -> list[StreamingQuery]:
    """Deliver unconsumed quote log records, unchanged, to a named consumer.

    Each consumer has its own checkpoint and its own ``<consumer>/records`` log. The job's ``start``
    applies only to a consumer's first run; later runs resume from the checkpointed offset.
    """

    def prepare(log: DataFrame) -> DataFrame:
        return log.select(
            "seq", col("arrived_at").alias("record_time"), "feed", "msg_key", "payload"
        )

    consumer_job = replace(
        job, output=job.path(consumer), checkpoint=f"{job.checkpoint}/{consumer}"
    )
    return consumer_job.run("tick_log", consumer_job.copying("records", prepare))


def stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a new consumer receives when reading the quote log from the earliest offset."""
    job = StreamJob.over_table(spark, data_dir, "tick_log")
    consume_quotes(job, "scan")
    return job.log("scan/records").read()
