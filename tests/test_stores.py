"""Test that sinks commit batches atomically and idempotently, and never delete data written by an earlier run."""

from __future__ import annotations

import os
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col

from tests.support import (
    at,
    configured,
    make_dataframe,
    load_table,
    physical_plan,
    collect_tuples,
)
from tilltape.plans import layouts
from tilltape.plans.quotes import merge_price_load
from tilltape.plans.rewards import merge_reward_load
from tilltape.sources.stores import (
    KeyedTable,
    AppendLog,
    ReplaceableTable,
    SnapshotTable,
    publish_table,
)
from tilltape.sources.tables import read_path

SCHEMA = "key string, value int"


def count_scanned_rows(df: DataFrame) -> int:
    """Return the row count of the plan's first scan. The query must already have run with AQE disabled."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_batch_append_is_idempotent(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path))
    for batch_id, df in [
        (0, spark.range(2)),
        (0, spark.range(9)),
        (1, spark.range(2, 3)),
    ]:
        log.append(df, batch_id)

    assert collect_tuples(log.read()) == [(0,), (1,), (2,)]
    assert collect_tuples(log.read(before=1)) == [(0,), (1,)]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(8, numPartitions=4).where(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        AppendLog(spark, str(tmp_path)).append(failing_df, 0)

    assert not os.listdir(tmp_path)


def test_snapshot_cleanup_preserves_snapshots_from_earlier_runs(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), 0)
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 6):
        table.replace(spark.range(batch_id, batch_id + 1), batch_id)

    assert table.batches() == [0, 3, 4, 5]
    assert (collect_tuples(table.read()), collect_tuples(table.read(before=5))) == (
        [(5,)],
        [(4,)],
    )


def test_republishing_replaces_table_and_archives_old_rows(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path))
    with mock.patch.object(
        ReplaceableTable, "_swap_in", side_effect=[None, OSError]
    ), pytest.raises(OSError):
        publish_table(spark.range(3), str(tmp_path))
    assert collect_tuples(spark.read.parquet(str(tmp_path)), "id") == [(0,), (1,)]

    assert collect_tuples(publish_table(spark.range(7, 8), str(tmp_path))) == [(7,)]
    assert collect_tuples(spark.read.parquet(str(tmp_path)), "id") == [(7,)]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("_replaced/**/*.parquet")
        )
        == 2 + 3
    )


def test_keyed_table_lookup_skips_pages_with_predicate_pushdown(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "string(id) AS key", "int(id) AS value"
    )
    table.upsert(df, 0)

    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = table.read(keys_of=df.where("value < 12"))
        assert sorted(result_df.collect()) == sorted(
            (str(number), number) for number in range(12)
        )

    assert "PushedFilters: [Or(Or(" in physical_plan(result_df)
    assert 12 <= count_scanned_rows(result_df) < 400_000 / 10


def test_keyed_table_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLD", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    # Streams skip the IDs of empty batches. The two IDs skipped here would have triggered compaction.
    for batch_id in (0, 1, 2, 4, 6, 7, 8, 9):
        previous_state = dict(expected)
        changes = {None: batch_id, f"k{batch_id % 5}": batch_id}
        table.upsert(spark.createDataFrame(list(changes.items()), SCHEMA), batch_id)
        expected |= changes

        assert dict(collect_tuples(table.read())) == expected
        assert (
            dict(collect_tuples(table.read(before=batch_id))) == previous_state
        ), "a repeated batch needs the state before it"
    assert table.batches() == [7, 8, 9]


def test_reward_merge_is_idempotent_and_requires_sequential_load_ids(spark, tmp_path):
    def merge(load_id, **points):
        purchases = [
            {"last_name": name, "price": float(price), "quantity": 1}
            for name, price in points.items()
        ]
        merged_df = merge_reward_load(
            make_dataframe(spark, "purchases", purchases), str(tmp_path), load_id
        )
        return collect_tuples(
            merged_df, "member", "previous_points", "total_points", "action"
        )

    merge(0, Doe=10, Roe=5)
    expected = [
        ("Doe,null", 10, 11, "updated"),
        ("Poe,null", None, 2, "inserted"),
        ("Roe,null", 5, 5, "kept"),
    ]

    assert merge(1, Doe=1, Poe=2) == expected
    assert merge(1, Doe=1, Poe=2) == expected
    with pytest.raises(ValueError, match="expects load 2"):
        merge(3, Doe=1)


def test_replayed_ticks_do_not_restore_deleted_symbols_or_stale_prices(spark, tmp_path):
    old_df = make_dataframe(
        spark, "ticks", [{"symbol": "A", "price": 1.0}, {"symbol": "B", "price": 2.0}]
    )
    new_df = make_dataframe(
        spark,
        "ticks",
        [{"seq": 3, "symbol": "A"}, {"seq": 4, "symbol": "B", "price": 3.0}],
    )
    merge_price_load(old_df, str(tmp_path), 0)

    assert collect_tuples(
        merge_price_load(new_df, str(tmp_path), 1), "symbol", "action"
    ) == [("A", "deleted"), ("B", "updated")]
    assert collect_tuples(merge_price_load(old_df, str(tmp_path), 2)) == [
        ("B", "kept", 3.0, 3.0, 4)
    ]


def test_rearchiving_day_overwrites_only_that_partition(spark, tmp_path):
    def make_purchase(day, card, department):
        return {
            "purchase_date": day and at(days=day - 4),
            "credit_card_number": card,
            "department": department,
        }

    initial = [
        make_purchase(4, "1", "Coffee"),
        make_purchase(5, "1", "Coffee"),
        make_purchase(5, None, ""),
        make_purchase(None, "1", ""),
    ]
    corrected = [
        make_purchase(4, "1", "Toys"),
        make_purchase(5, "1", "Toys"),
        make_purchase(5, "1", "Electronics"),
    ]
    layouts.archive_purchases(
        make_dataframe(spark, "purchases", initial), str(tmp_path)
    )
    assert collect_tuples(
        layouts.archive_quarantine_table(spark, str(tmp_path)).read()
    ) == [(3, "missing_card", date(2024, 3, 5))]

    archive_df = layouts.archive_purchases(
        make_dataframe(spark, "purchases", corrected),
        str(tmp_path),
        day=date(2024, 3, 5),
    )

    assert collect_tuples(archive_df, "seq", "route") == [
        (1, "coffee"),
        (2, "other"),
        (3, "electronics"),
        (4, "other"),
    ]
    assert layouts.archive_quarantine_table(spark, str(tmp_path)).read().isEmpty()
    assert list(
        tmp_path.glob("purchases/purchase_day=2024-03-05/route=electronics/*.parquet")
    )
    for df in (
        spark.read.parquet(f"{tmp_path}/purchases"),
        read_path(spark, f"{tmp_path}/purchases", "purchases"),
    ):
        assert collect_tuples(df, "seq") == [(1,), (2,), (3,), (4,)]


def test_customer_maps_to_one_stable_bucket_across_loads(spark, odd_data, tmp_path):
    purchases = load_table(odd_data, "purchases")
    customer_seqs = {}
    for purchase in purchases:
        customer_seqs.setdefault(purchase["customer_id"], []).append(purchase["seq"])

    assignments = collect_tuples(layouts.partition_by_customer(spark, odd_data))
    second_load_df = layouts.bucket_by_customer(
        make_dataframe(spark, "purchases", purchases[-100:]), str(tmp_path)
    )

    assert len(assignments) == len(customer_seqs)
    for customer, bucket, *stats in assignments:
        assert 0 <= bucket < 16
        assert stats == [
            len(customer_seqs[customer]),
            customer_seqs[customer][0],
            customer_seqs[customer][-1],
        ]
    assert set(collect_tuples(second_load_df, "customer_id", "bucket")) <= {
        row[:2] for row in assignments
    }
    assert (
        spark.read.parquet(str(tmp_path))
        .where(~col("credit_card_number").startswith("xxxx"))
        .isEmpty()
    )
