"""Test Kafka ingestion, serialization and publishing without a real broker."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import (
    NOON,
    append_interleaved,
    make_dataframe,
    load_table,
    power_cuts,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tilltape.operators.purchases import keyed_by_time, to_rewards
from tilltape.statements import load_statement
from tilltape.streaming.job import StreamJob
from tilltape.streaming.kafka import (
    export_log,
    import_topic,
    partition_and_sort_messages,
    to_log_records,
    to_messages,
)
from tilltape.streaming.relay import relay_uppercase
from tilltape.streaming.topic_routing import retail_topic_routing, route_to_topics

MESSAGE_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def test_sequence_numbers_are_unique_and_preserve_partition_and_batch_order(spark):
    def import_batch(
        batch_id: int, partition_offsets: list[tuple[int, int]]
    ) -> list[tuple]:
        messages = [
            (None, f"{partition}/{offset} é".encode(), partition, offset, NOON)
            for partition, offset in partition_offsets
        ]
        log_df = to_log_records(
            spark.createDataFrame(messages, MESSAGE_SCHEMA),
            batch_id,
            "payload",
            feed="table",
        )
        return collect_tuples(log_df, "seq", "payload", "feed")

    records = import_batch(0, [(1, 901), (0, 8), (1, 900), (0, 7)]) + import_batch(
        1, [(0, 9)]
    )

    assert [seq for seq, *_ in records] == sorted({seq for seq, *_ in records})
    assert [payload for _, payload, _ in records] == [
        "0/7 é",
        "0/8 é",
        "1/900 é",
        "1/901 é",
        "0/9 é",
    ]


def test_serializes_time_key_as_eight_bytes_and_value_with_wire_field_names(spark):
    purchases_df = make_dataframe(
        spark,
        "purchases",
        [{"last_name": "Doe", "price": 2.5, "quantity": 3, "purchase_date": NOON}],
    )

    (purchase,), (reward,) = (
        collect_dicts(to_messages(transform(purchases_df)))
        for transform in (keyed_by_time, to_rewards)
    )

    assert purchase["key"] == (int(NOON.timestamp()) * 1000).to_bytes(8, "big")
    assert json.loads(purchase["value"])["purchaseDate"] == "Mar 4, 2024, 12:00:00 PM"
    assert reward["key"] is None
    assert json.loads(reward["value"]) == {
        "customerId": "Doe,null",
        "purchaseTotal": 7.5,
        "totalRewardPoints": 7,
        "currentRewardPoints": 7,
        "daysFromLastPurchase": 0,
    }


def test_messages_are_partitioned_by_key_and_sorted_by_seq(spark):
    reversed_rows = [
        {"seq": seq, "msg_key": "ab"[seq % 2], "body": str(seq)}
        for seq in range(9, 0, -1)
    ]
    log_df = make_dataframe(spark, "text_log", reversed_rows)

    messages = collect_dicts(
        partition_and_sort_messages(
            to_messages(log_df, value_column="body")
        ).withColumn("task", spark_partition_id())
    )

    assert [row["value"] for row in messages if row["key"] == b"a"] == [
        b"2",
        b"4",
        b"6",
        b"8",
    ]
    assert len({(row["key"], row["task"]) for row in messages}) == 2


@pytest.fixture
def broker(spark, monkeypatch, tmp_path) -> Path:
    """Replace the Kafka connector with a file-backed fake and return its directory.

    Each input topic is a file with one message per line. Produced messages are written to ``sent-*`` files.
    """

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options: dict):
            broker_dir = Path(options["kafka.bootstrap.servers"])
            (broker_dir / "options.json").write_text(json.dumps(dict(options)))
            payloads = (broker_dir / options["subscribe"]).read_bytes().splitlines()
            self.messages = [
                (b"desk", payload, 0, offset, NOON)
                for offset, payload in enumerate(payloads)
            ]

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(self.messages[start["offset"] :]), {
                "offset": len(self.messages)
            }

        def readBetweenOffsets(self, start, end):
            return iter(self.messages[start["offset"] : end["offset"]])

    class Writer(DataSourceWriter):
        def __init__(self, folder: str):
            self.folder = folder

        def write(self, messages):
            records = [
                (
                    message.topic,
                    message.key and message.key.hex(),
                    message.value.decode(),
                )
                for message in messages
            ]
            Path(self.folder, f"sent-{uuid.uuid4().hex}").write_text(
                json.dumps(records)
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return MESSAGE_SCHEMA

        def simpleStreamReader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options["kafka.bootstrap.servers"])

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "tilltape.streaming.kafka.CONNECTOR", FakeKafkaDataSource.name()
    )
    return tmp_path


def get_sent_messages(broker: Path) -> list[list]:
    """Return the topic, hex-encoded key and value of every message sent."""
    return [
        message
        for path in broker.glob("sent-*")
        for message in json.loads(path.read_text())
    ]


def test_relays_between_topics_via_import_and_export(spark, broker):
    def make_job(name: str, source: str) -> StreamJob:
        return StreamJob(
            spark, source, f"{broker}/{name}/output", f"{broker}/{name}/checkpoint"
        )

    (broker / "quiet").write_text("first\ngrößer", encoding="utf-8")
    import_job = make_job("import", "quiet")
    relay_job = make_job("relay", import_job.path("records"))
    for _ in range(2):
        import_topic(import_job, str(broker), value_column="body")
        relay_uppercase(relay_job)
        export_log(
            make_job("export", relay_job.path("messages")),
            str(broker),
            "loud",
            value_column="body",
        )

    assert get_sent_messages(broker) == [
        ["loud", b"desk".hex(), text] for text in ("FIRST", "GRÖSSER")
    ]


def test_single_job_routes_purchases_to_all_output_topics(spark, broker):
    # The purchase and card number are synthetic test data.
    sale = {
        "creditCardNumber": "0000-1111-2222-3333",
        "department": "COFFEE",
        "employeeId": "48971",
        "price": 5.5,
    }
    sale |= {"quantity": 2, "purchaseDate": "Mar 4, 2024, 12:00:00 PM"}
    (broker / "sales").write_text(f"{json.dumps(sale)}\nping")
    job = StreamJob(
        spark,
        "sales",
        f"{broker}/output",
        f"{broker}/checkpoint",
        max_rows_per_batch=500,
    )
    route = partial(
        route_to_topics,
        servers=str(broker),
        topics=["rewards=points"],
        options=["client.id=a=b"],
    )

    with pytest.raises(StreamingQueryException, match="first seq 2 as bad_json"):
        route(replace(job, strict=True))
    assert not get_sent_messages(broker)
    route(job)

    sent_by_topic = {
        topic: (key, json.loads(value))
        for topic, key, value in get_sent_messages(broker)
    }
    masked_sale = sale | {"creditCardNumber": "xxxx-xxxx-xxxx-3333"}
    assert len(get_sent_messages(broker)) == 4 and sent_by_topic["coffee"] == (
        None,
        masked_sale,
    )
    assert sent_by_topic["purchases"] == (
        f"{int(NOON.timestamp()) * 1000:016x}",
        masked_sale,
    )
    assert sent_by_topic["patterns"] == (
        None,
        {"date": sale["purchaseDate"], "amount": 11.0},
    )
    assert sent_by_topic["points"][1]["totalRewardPoints"] == 11
    assert (
        collect_tuples(job.log("audit").read(), "seq"),
        collect_tuples(job.log("quarantine").read()),
    ) == ([(1,)], [(2, "bad_json")])
    options = json.loads((broker / "options.json").read_text())
    assert (options["kafka.client.id"], options["maxoffsetspertrigger"]) == (
        "a=b",
        "500",
    )
    with pytest.raises(ValueError, match="renamed as old=new"):
        route(job, topics=["toys=games"])


def test_file_backed_routing_recovers_from_crash_without_data_loss(
    spark, job, odd_data
):
    append_interleaved(job.source, "purchase_log", load_table(odd_data, "purchase_log"))
    job = replace(job, max_rows_per_batch=400)
    with power_cuts(from_batch=1) as failing_outputs, pytest.raises(
        StreamingQueryException, match="pulled the plug"
    ):
        failing_outputs.add(job.output)
        route_to_topics(job)
    with mock.patch.object(StreamJob, "over_table", return_value=job):
        actual_rows = collect_dicts(retail_topic_routing(spark, odd_data))

    expected_rows = [
        row
        for row in run_sql(load_statement("retail_routing"), odd_data)
        if row["sink"] != "audit"
    ]
    assert len(actual_rows) == len(expected_rows)
    messages = {(row["topic"], row["seq"]): row for row in actual_rows}
    for expected in expected_rows:
        message = messages[expected["sink"], expected["seq"]]
        value = json.loads(message["payload"])
        assert message["key_hex"] == (
            expected["time_key"] and f"{expected['time_key']:016X}"
        )
        assert message["field_count"] == len(value) and None not in value.values()
        assert value.get("creditCardNumber") == expected["card"]
        assert value.get("currentRewardPoints") == expected["points"]
        assert value.get("amount", value.get("purchaseTotal")) == expected["amount"]
