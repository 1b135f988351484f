"""Tests for shard lookup tables: load balance, stability under resharding and row assignment."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_dicts, collect_tuples
from tilltape.llm.queries import NUM_SHARDS, document_shards
from tilltape.llm.sharding import TABLE_SIZE, ShardTable


def test_slot_counts_are_proportional_to_weights_within_one_slot():
    assert set(Counter(ShardTable(100).owners).values()) == {
        TABLE_SIZE // 100,
        TABLE_SIZE // 100 + 1,
    }
    assert Counter(ShardTable({4: 1, 7: 2, 9: 0.5}, 701).owners) == pytest.approx(
        {4: 200.3, 7: 400.6, 9: 100.1}, abs=1
    )


def test_removing_a_shard_reassigns_few_slots():
    before = ShardTable(50)
    after = ShardTable({shard: 1 for shard in range(50) if shard != 17})
    assert (
        sum(old != new for old, new in zip(before.owners, after.owners) if old != 17)
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1), ({1: 0}, 7)]
)
def test_rejects_invalid_table_parameters(shards, size):
    with pytest.raises(ValueError):
        ShardTable(shards, size)


@pytest.mark.parametrize("key", ["doc_id", "text", "shard"])
def test_assigns_rows_to_shards_by_hash_slot(spark, key):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, None)]
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "shard", "shard_slot"
    ).withColumn("hash", xxhash64(key))
    shard_table = ShardTable(5, 101)
    sharded = collect_dicts(shard_table.place(documents, key))
    assert Counter((row["doc_id"], row["text"]) for row in sharded) == Counter(rows)
    assert all(
        (row["shard"], row["shard_slot"])
        == (shard_table.owners[row["hash"] % 101], "shard_slot")
        for row in sharded
    )
    assert shard_table.place(documents.limit(0), key).isEmpty()


def test_resharding_moves_migrate_written_shards_to_new_assignments(spark, tmp_path):
    df = spark.range(2000).toDF("doc_id")
    old_table = ShardTable(4, 1009)
    new_table = ShardTable(5, 1009)
    old_table.write(df, str(tmp_path / "shards"))
    assignments = dict(collect_tuples(spark.read.parquet(str(tmp_path / "shards"))))
    moves = collect_tuples(old_table.moves_to(new_table, df))
    assert 300 < len(moves) < 520 and all(
        assignments[doc_id] == shard for doc_id, shard, _ in moves
    )
    assert assignments | {doc_id: shard for doc_id, _, shard in moves} == dict(
        collect_tuples(new_table.place(df))
    )


def test_query_broadcasts_lookup_table_without_shuffle(spark, small_data):
    sharded = document_shards(spark, small_data)
    plan = physical_plan(sharded)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    assert sharded.where(col("shard").between(0, NUM_SHARDS - 1)).count() == 200


def test_int_and_long_ids_map_to_same_shards(spark):
    shard_table = ShardTable(7, size=101)
    ids = spark.range(-100, 100)
    int_df, long_df = (
        shard_table.place(ids.selectExpr(f"CAST(id AS {dtype}) AS doc_id"))
        for dtype in ("int", "long")
    )
    assert collect_tuples(int_df) == collect_tuples(long_df)
