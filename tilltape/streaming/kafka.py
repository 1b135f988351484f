"""Transfer records between Kafka topics and the file logs that jobs read and write.

Requires Spark's Kafka connector, ``org.apache.spark:spark-sql-kafka-0-10_2.13``, on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lpad, unhex
from pyspark.sql.streaming import StreamingQuery

from tilltape.operators.ranking import with_global_rank
from tilltape.sources import wire
from tilltape.sources.stores import AppendLog
from tilltape.streaming.job import EARLIEST, Flow, StreamJob

CONNECTOR = "kafka"

# Number of ``seq`` values reserved for each micro-batch.
_POSITIONS_PER_BATCH = 2**38

_METADATA_COLUMNS = ("batch", "seq", "arrived_at", "feed")


def to_log_records(
    messages: DataFrame, batch_id: int, value_column: str, feed: str | None
) -> DataFrame:
    """Convert a micro-batch of Kafka messages to log records.

    Offsets are per partition, so they cannot be used as ``seq``. The generated ``seq`` increases across
    batches and preserves the order within each partition, and therefore within each key.
    """
    records = with_global_rank(messages, ["offset", "partition"]).select(
        (col("place") + batch_id * _POSITIONS_PER_BATCH).alias("seq"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias(value_column),
    )
    return records if feed is None else records.withColumn("feed", lit(feed))


class KafkaCluster:
    """Reads from and writes to a Kafka cluster. ``options`` are client settings such as ``security.protocol=SSL``."""

    def __init__(self, servers: str, options: Sequence[str] = ()):
        if not all("=" in option for option in options):
            raise ValueError("a client option must be written as name=value")
        settings = {"bootstrap.servers": servers} | dict(
            option.split("=", 1) for option in options
        )
        self.settings = {f"kafka.{name}": value for name, value in settings.items()}

    def open(self, job: StreamJob) -> DataFrame:
        """Open the topic named by ``job.source`` as a stream with a bounded batch size."""
        source_options = {
            "subscribe": job.source,
            "startingOffsets": job.start or EARLIEST,
        }
        reader = job.spark.readStream.format(CONNECTOR).options(
            **self.settings, **source_options
        )
        return reader.option("maxOffsetsPerTrigger", job.batch_rows).load()

    def send(self, messages: DataFrame) -> None:
        """Send each row's ``key`` and ``value`` to its ``topic``."""
        writer = messages.select("topic", "key", "value").write.format(CONNECTOR)
        writer.options(**self.settings).mode("append").save()


def import_topic(
    job: StreamJob,
    servers: str,
    value_column: str = "payload",
    feed: str | None = None,
    options: Sequence[str] = (),
) -> list[StreamingQuery]:
    """Ingest the job's source topic into the ``records`` log with exactly-once semantics.

    Text logs need ``body`` as the value column, and quote logs need a ``feed`` name. ``options`` are
    client settings in name=value form.
    """

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        job.append(
            batch_id,
            {"records": to_log_records(messages, batch_id, value_column, feed)},
        )

    return job.run_on(
        KafkaCluster(servers, options).open(job),
        Flow("import", lambda df: df, process_batch),
    )


def to_messages(
    records: DataFrame, key_column: str = "msg_key", value_column: str | None = None
) -> DataFrame:
    """Serialize output log records to Kafka ``key`` and ``value`` columns, keeping ``batch`` and ``seq`` if present.

    String keys are encoded as UTF-8 and bigint keys as 8 big-endian bytes. The value is ``value_column``
    if given, otherwise the record's non-key, non-metadata columns as a JSON object.
    """
    payload_df = records.drop(key_column, *_METADATA_COLUMNS)
    json_payload = wire.encode(
        wire.infer_fields(payload_df), wire.get_default_time_zone(records.sparkSession)
    )
    value = col(value_column) if value_column else json_payload
    key = col(key_column) if key_column in records.columns else lit(None)
    if (key_column, "bigint") in records.dtypes:
        key = unhex(lpad(F.hex(key), 16, "0"))
    sort_columns = [column for column in ("batch", "seq") if column in records.columns]
    return records.select(
        *sort_columns,
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def partition_and_sort_messages(messages: DataFrame) -> DataFrame:
    """Repartition messages by key and sort within partitions.

    Kafka only preserves a key's order if a single task sends it. Rows with a null key are distributed by value.
    """
    partition_key = coalesce("key", "value")
    sort_columns = messages.drop("key", "value").columns
    return (
        messages.repartition(partition_key)
        .sortWithinPartitions(*sort_columns)
        .select("key", "value")
    )


def export_log(
    job: StreamJob,
    servers: str,
    topic: str,
    key_column: str = "msg_key",
    value_column: str | None = None,
    options: Sequence[str] = (),
) -> list[StreamingQuery]:
    """Publish the output log at the job's source path to a topic with at-least-once delivery."""
    cluster = KafkaCluster(servers, options)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        cluster.send(
            partition_and_sort_messages(
                to_messages(records, key_column, value_column)
            ).withColumn("topic", lit(topic))
        )

    schema = AppendLog(job.spark, job.source).read_numbered().schema.toDDL()
    stream = job.open(schema, in_any_order=job.max_files_per_batch is not None)
    return job.run_on(
        stream, Flow("export", lambda df: df, process_batch, shared=False)
    )
