"""Tests for the JSON wire format. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    configured,
    make_dataframe,
    load_table,
    collect_dicts,
    collect_tuples,
)
from tilltape.sources import wire
from tilltape.streaming import ingest, publish, ticker
from tilltape.streaming.job import StreamJob


def decode_column(spark, payloads, column, required=()):
    log_df = make_dataframe(
        spark, "trade_log", [{"payload": payload} for payload in payloads]
    )
    return [
        value
        for _, value in collect_tuples(
            wire.decode(log_df, wire.TRADE_FIELDS, required), "seq", column
        )
    ]


def test_decode_assigns_first_matching_status(spark):
    payloads = {
        "empty": [None, "", " \t\n", "null", " null\n"],
        "bad_json": [
            "ping",
            "7",
            '"text"',
            "NULL",
            "[]",
            '[{"symbol":"A"}]',
            '{"symbol":"A"',
            '{"symbol":"A","more":{}',
            '{"symbol":"A}',
            '{"symbol":"A"} x',
            '{"symbol":"A"}{}',
            '{"symbol":"A"},{}',
            '{"symbol":"A"}] junk {}',
            '{"symbol":"A"},{"symbol":"B"}] junk {}',
            '{"symbol":01.5}',
            '{"symbol":"A",}',
            "{'symbol':'A'}",
            '{"symbol":"A","sharePrice":NaN}',
        ],
        "bad_value": [
            '{"shares":2.5}',
            '{"shares":2.0000000000000001}',
            '{"shares":1e-400}',
            '{"shares":1e400}',
            '{"shares":2147483648}',
            '{"shares":"several"}',
            '{"shares":""}',
            '{"shares":true}',
            '{"shares":[1]}',
            '{"sharePrice":"4,5"}',
            '{"sharePrice":"4.5d"}',
            '{"sharePrice":"Infinity"}',
            '{"sharePrice":1e999}',
            '{"purchase":1}',
            '{"transactionTimestamp":"Feb 30, 2024, 1:02:03 PM"}',
            '{"transactionTimestamp":"2024-03-04T13:02:03"}',
            '{"transactionTimestamp":1709557323000}',
        ],
        "missing_field": [
            "{}",
            '{"symbol":null}',
            '{"Symbol":"A"}',
            '{"more":{"symbol":"A"}}',
        ],
        "ok": [
            '{"symbol":""}',
            ' {"symbol" : "A", "more": [{}]}\n',
            '{"symbol":"A","shares":-2147483648}',
        ],
    }
    expected = {
        payload: status for status, group in payloads.items() for payload in group
    }
    assert (
        dict(
            zip(expected, decode_column(spark, expected, "status", required=["symbol"]))
        )
        == expected
    )


def test_numbers_may_be_quoted_or_missing(spark):
    assert decode_column(
        spark, ['{"shares":3}', '{"shares":"3"}', '{"shares":null}', "{}"], "shares"
    ) == [3, 3, 0, 0]
    assert decode_column(
        spark, ['{"sharePrice":"4.5"}', '{"sharePrice":45e-1}', "{}"], "share_price"
    ) == [4.5, 4.5, 0.0]
    assert decode_column(spark, ['{"purchase":true}', "{}"], "is_purchase") == [
        True,
        False,
    ]


def test_decode_preserves_numeric_precision(spark):
    integer_payloads = [
        f'{{"shares":{text}}}'
        for text in ("2.0", "2e3", "-250e-1", "0.0e-400", '"1.5e1"')
    ]
    assert decode_column(spark, integer_payloads, "shares") == [2, 2000, -25, 0, 15]
    literals = [
        "1.50",
        "1E3",
        "-0",
        "0.10000000000000000001",
        "123456789012345678901234567890",
    ]
    assert (
        decode_column(spark, [f'{{"symbol" : {text} }}' for text in literals], "symbol")
        == literals
    )
    json_fragments = [": 1.50, a", 'a": 1.50}', "a\\"]
    assert (
        decode_column(
            spark,
            [json.dumps({"symbol": text, "x": 1.5}) for text in json_fragments],
            "symbol",
        )
        == json_fragments
    )


def test_decode_preserves_strings_and_uses_last_duplicate_key(spark):
    payloads = [
        '{"symbol":" a\\u00e9\\n"}',
        '{"symbol":48971}',
        '{"symbol":"A","symbol":"B"}',
        '{"\\u0073ymbol":"C"}',
    ]
    assert decode_column(spark, payloads, "symbol") == [" aé\n", "48971", "B", "C"]


def test_all_timestamp_formats_parse_to_same_instant(spark):
    # This hour falls in a daylight saving gap in the session time zone.
    timestamps = [
        "Mar 10, 2024, 2:02:03 AM",
        "Mar 10, 2024 2:02:03 AM",
        "Mar 10, 2024, 2:02:03\u202fAM",
        "2024-03-10T02:02:03Z",
        "2024-03-10T02:02:03.000Z",
        "2024-03-09T20:32:03-05:30",
    ]
    payloads = [
        json.dumps({"transactionTimestamp": timestamp}) for timestamp in timestamps
    ]
    assert set(decode_column(spark, payloads, "traded_at")) == {
        datetime(2024, 3, 10, 2, 2, 3, tzinfo=UTC)
    }


def test_naive_timestamps_use_producer_time_zone(spark):
    timestamps = ["Mar 4, 2024, 9:00:00 PM", "2024-03-04T12:00:00Z"]
    with configured(spark, {wire.TIME_ZONE_SETTING: "Asia/Seoul"}):
        decoded = decode_column(
            spark,
            [json.dumps({"transactionTimestamp": text}) for text in timestamps],
            "traded_at",
        )
        encoded_df = make_dataframe(spark, "trades", [{"traded_at": NOON}]).select(
            wire.encode(wire.TRADE_FIELDS, wire.get_default_time_zone(spark))
        )

    assert decoded == [NOON, NOON]
    assert json.loads(encoded_df.first()[0]) == {"transactionTimestamp": timestamps[0]}


def test_rejected_record_has_null_fields(spark):
    assert decode_column(spark, ['{"symbol":"A","shares":"several"}'], "symbol") == [
        None
    ]


def format_wire_timestamp(value):
    return (
        f"{value:%b} {value.day}, {value:%Y}, {value.hour % 12 or 12}:{value:%M:%S %p}"
    )


@pytest.mark.parametrize(
    ("query", "table", "fields", "price"),
    [
        (publish.purchase_publish, "purchases", wire.PURCHASE_FIELDS, "price"),
        (publish.trade_publish, "trades", wire.TRADE_FIELDS, "share_price"),
    ],
    ids=["purchases", "trades"],
)
def test_published_payloads_round_trip(spark, odd_data, query, table, fields, price):
    (date_field,) = (field for field in fields if field.type == "timestamp")
    expected = {}
    for row in load_table(odd_data, table):
        if row[price] is None or math.isfinite(row[price]):
            row[date_field.column] = row[date_field.column] and format_wire_timestamp(
                row[date_field.column]
            )
            expected[row["seq"]] = {
                field.name: row[field.column]
                for field in fields
                if row[field.column] is not None
            }

    published = collect_dicts(query(spark, odd_data))

    assert len(published) == len(expected)
    for row in published:
        content = expected[row["seq"]]
        assert json.loads(row["payload"]) == content
        assert (row["msg_key"], row["field_count"], row["date_text"]) == (
            None,
            len(content),
            content.get(date_field.name),
        )


def test_both_feeds_receive_all_quotes_rounded_to_cents(spark, odd_data):
    expected = []
    for tick in load_table(odd_data, "ticks"):
        if tick["symbol"] is not None and math.isfinite(tick["price"] or 0):
            price = tick["price"] and float(
                Decimal(tick["price"]).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
            )
            quote = {
                "seq": tick["seq"],
                "msg_key": tick["symbol"].upper(),
                "price": price,
            }
            expected += [{"feed": "table", **quote}, {"feed": "stream", **quote}]

    feeds_df = publish.quote_feed(spark, odd_data)

    assert_same_rows(feeds_df.drop("payload"), expected)
    for key, price, payload in collect_tuples(feeds_df, "msg_key", "price", "payload"):
        assert (
            payload is None
            if price is None
            else json.loads(payload) == {"price": price, "symbol": key}
        )


def test_published_log_can_be_ingested(spark, odd_data, tmp_path):
    publisher = StreamJob.over_table(spark, odd_data, "trades")
    publish.publish_trades(publisher)
    publish.publish_trades(publisher)
    consumer = StreamJob(
        spark,
        publisher.path("records"),
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        strict=True,
    )
    ingest.ingest_trades(consumer)

    trades = load_table(odd_data, "trades")
    rejected_seqs = {
        trade["seq"] for trade in trades if not math.isfinite(trade["share_price"] or 0)
    }
    assert collect_tuples(publisher.log("rejects").read()) == [
        (seq, "non_finite_price") for seq in sorted(rejected_seqs)
    ]
    assert collect_tuples(
        consumer.log("accepted").read(), "seq", "symbol", "traded_at"
    ) == [
        (
            trade["seq"],
            trade["symbol"],
            trade["traded_at"] and trade["traded_at"].replace(microsecond=0),
        )
        for trade in trades
        if trade["seq"] not in rejected_seqs
    ]


def test_published_feeds_can_be_read_as_quote_log(spark, odd_data, tmp_path):
    publisher = StreamJob.over_table(spark, odd_data, "ticks")
    publish.publish_quotes(publisher)
    consumer = StreamJob(
        spark, publisher.output, f"{tmp_path}/output", f"{tmp_path}/checkpoint"
    )
    ticker.show_ticker(consumer)

    assert consumer.log("quarantine").read().isEmpty()
    assert collect_tuples(consumer.log("ticks").read(), "seq") == collect_tuples(
        publisher.log("stream").read(), "seq"
    )
