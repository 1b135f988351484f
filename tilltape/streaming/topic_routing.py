"""Route the purchase topic to the five downstream retail topics in a single job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, json_object_keys, lit, size
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions import retail
from tilltape.streaming.ingest import decode_purchases
from tilltape.streaming.job import Flow, OrderingRequirement, StreamJob
from tilltape.streaming.kafka import KafkaCluster, to_log_records, to_messages
from tilltape.streaming.retail_routing import routed_outputs
from tilltape.workspace import cached

TOPICS = (*retail.ROUTED_DEPARTMENTS, "purchases", "patterns", "rewards")


def route_to_topics(
    job: StreamJob,
    servers: str | None = None,
    topics: Sequence[str] = (),
    options: Sequence[str] = (),
    price_limit: float = retail.PRICE_LIMIT,
    employee_id: str = retail.AUDITED_EMPLOYEE,
) -> list[StreamingQuery]:
    """Decode the purchase topic, mask card numbers and publish JSON to the five retail topics at least once.

    The topics are ``coffee``, ``electronics``, ``purchases`` (priced above the limit, keyed by time), ``patterns``
    and ``rewards``. ``topics`` overrides their names, e.g. rewards=loyalty-points. ``options`` are Kafka client
    settings in name=value form. The ``audit`` and ``quarantine`` tables are written under the job's output path.

    Without ``servers``, the job uses files instead of Kafka: it reads a purchase log and writes each message,
    with its ``topic``, exactly once to the ``messages`` log.
    """
    topic_names = _resolve_topic_names(topics)
    cluster = KafkaCluster(servers, options) if servers else None

    def process_batch(records: DataFrame, batch_id: int) -> None:
        outputs = routed_outputs(
            records, retail.ROUTED_DEPARTMENTS, price_limit, employee_id
        )
        topic_messages = [
            to_messages(outputs.pop(output)).withColumn("topic", lit(topic))
            for output, topic in topic_names.items()
        ]
        messages = reduce(DataFrame.unionByName, topic_messages)
        if cluster:
            job.append(batch_id, outputs)
            cluster.send(messages)
        else:
            job.append(batch_id, {**outputs, "messages": messages})

    def process_kafka_batch(messages: DataFrame, batch_id: int) -> None:
        log = to_log_records(messages, batch_id, "payload", feed=None).drop("msg_key")
        with cached(decode_purchases(log)) as records:
            records.count()
            process_batch(records, batch_id)

    if cluster:
        return job.run_on(
            cluster.open(job),
            Flow("topics", lambda messages: messages, process_kafka_batch),
        )
    return job.run(
        "purchase_log",
        Flow(
            "topics", decode_purchases, process_batch, order=OrderingRequirement.ROUGH
        ),
    )


def _resolve_topic_names(overrides: Sequence[str]) -> Mapping[str, str]:
    topic_names = {topic: topic for topic in TOPICS} | dict(
        override.partition("=")[::2] for override in overrides
    )
    if len(topic_names) > len(TOPICS) or not all(topic_names.values()):
        raise ValueError(f"a topic is renamed as old=new, where old is one of {TOPICS}")
    return topic_names


def retail_topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the full purchase log and return the messages delivered to each topic."""
    job = StreamJob.over_table(spark, data_dir, "purchase_log")
    route_to_topics(job)
    key = F.hex("key").alias("key_hex")
    payload = col("value").cast("string").alias("payload")
    messages = job.log("messages").read().select("topic", "seq", key, payload)
    return messages.withColumn("field_count", size(json_object_keys("payload")))
