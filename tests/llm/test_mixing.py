"""Tests for source mixing: per-source targets and consistency between blocks, usage counts and documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, collect_dicts, collect_tuples
from tilltape.llm.mixing import CorpusMix, permute_index, weights_by_name
from tilltape.llm.queries import source_mix

WEIGHTS = {"hot": 2, "mid": 3, "tiny": 3, None: 1, "blank": 2}
BLOCK, SHARD = 16, 20


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets by iteratively capping at three epochs and redistributing the excess."""
    targets, remaining_sources = {}, {source for source in sizes if weights.get(source)}
    while remaining_sources:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining_sources)
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining_sources
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: scale * weights[source] for source in remaining_sources
        }
        remaining_sources -= targets.keys()
    return {source: targets.get(source, 0) for source in sizes}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate documents in which each word encodes its document id and position."""
    rng = random.Random(3)
    source_specs = [
        ("hot", 60, 90),
        ("mid", 20, 60),
        ("tiny", 2, 9),
        (None, 12, 50),
        ("unnamed", 5, 30),
        ("hot", 1, 900),
    ]
    sizes = [
        (source, rng.randint(max_words // 3, max_words))
        for source, count, max_words in source_specs
        for _ in range(count)
    ]
    generated = [
        (
            doc_id,
            " " + "\n ".join(f"{doc_id}:{position}" for position in range(size)),
            "en",
            source,
        )
        for doc_id, (source, size) in enumerate(sizes)
    ]
    edge_cases = [
        (None, "None:0 None:1", None, "tiny"),
        (500, None, None, "blank"),
        (501, " \t", None, "mid"),
    ]
    return [*generated, generated[70], *edge_cases]


def make_mix(documents) -> CorpusMix:
    return CorpusMix(
        documents, weights_by_name(WEIGHTS), block_words=BLOCK, shard_blocks=SHARD
    )


@pytest.fixture(scope="module")
def documents(spark, rows):
    return with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows),
        "row",
        "size",
        "words",
        "spans",
        "pool",
        "taken",
    )


@pytest.fixture(scope="module")
def mix(documents) -> CorpusMix:
    return make_mix(documents)


@pytest.fixture(scope="module")
def usage(mix) -> list[dict]:
    return collect_dicts(mix.usage())


def test_permute_index_is_a_keyed_permutation_for_any_size(spark):
    cases = spark.range(1, 40).select(
        col("id").alias("size"), explode(sequence(lit(0), col("id") - 1))
    )
    permuted = collect_tuples(
        cases.select(
            "size",
            "col",
            *(permute_index(col("col"), col("size"), lit(key)) for key in (1, 2)),
        )
    )
    assert sorted((size, first) for size, _, first, _ in permuted) == [
        (size, index) for size, index, _, _ in permuted
    ]
    assert (
        sum(index == first or first == second for _, index, first, second in permuted)
        < len(permuted) / 5
    )


def test_sources_meet_targets_with_at_most_three_epochs_per_document(rows, usage):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes, WEIGHTS)
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in usage:
        sampled_counts[row["source"]] += row["taken"]
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        epochs = int(row["target"] // max(row["source_size"], 1))
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
    assert sampled_counts == pytest.approx(targets, abs=0.5)
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["hot"] < sizes["hot"]


def test_blocks_and_documents_match_usage_counts(documents, rows, mix, usage):
    blocks = collect_dicts(mix.blocks())
    mixed = collect_dicts(mix.documents())
    assert sorted((block["shard"], block["slot"]) for block in blocks) == [
        divmod(n, SHARD) for n in range(len(blocks))
    ]
    partial_block_counts = Counter(
        block["source"] for block in blocks if len(block["words"]) != BLOCK
    )
    assert max(partial_block_counts.values()) <= 3 and all(
        0 < len(block["words"]) <= BLOCK for block in blocks
    )

    word_counts = Counter(word for block in blocks for word in block["words"])
    assert word_counts == Counter(
        word for row in mixed for word in split_words(row["text"])
    )
    words_per_document = Counter(word.split(":")[0] for word in word_counts.elements())
    assert words_per_document == Counter(
        str(row["doc_id"]) for row in usage for _ in range(row["taken"])
    )
    assert list(mixed[0]) == documents.columns and {row["words"] for row in mixed} == {
        "words"
    }
    text_counts = Counter(row["text"] for row in mixed if row["source"] == "tiny")
    assert text_counts == {text: 3 for _, text, _, source in rows if source == "tiny"}


def test_shards_interleave_sources_and_preserve_epoch_order(mix):
    slots = collect_tuples(
        mix.spans().select("shard", "epoch", "slot", "source").distinct()
    )
    mid_blocks = [
        (shard, epoch) for shard, epoch, _, source in slots if source == "mid"
    ]
    assert [epoch for _, epoch in mid_blocks] == sorted(
        epoch for _, epoch in mid_blocks
    )
    blocks_per_shard = Counter(shard for shard, _ in mid_blocks)
    assert len(set(blocks_per_shard.values())) > 2
    assert (
        len(blocks_per_shard) >= len(slots) // SHARD
        and max(blocks_per_shard.values()) < SHARD
    )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(documents, mix):
    repartitioned_spans = make_mix(documents.repartition(5, "text")).spans()
    assert collect_tuples(repartitioned_spans) == collect_tuples(mix.spans())
    assert "Python" not in physical_plan(repartitioned_spans)


def test_empty_input_produces_empty_mix(spark):
    assert make_mix(table(spark, DOCUMENT_SCHEMA, [])).usage().isEmpty()


def test_query_assigns_round_robin_weights_by_source_name(spark, small_data):
    sources = collect_tuples(
        source_mix(spark, small_data)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    weights = {source: 1 + i % 3 for i, (source, *_) in enumerate(sources)}
    targets = reference_targets({source: size for source, size, *_ in sources}, weights)
    assert {source: target for source, _, target, _ in sources} == pytest.approx(
        targets
    )
    assert {
        source: sampled_count for source, *_, sampled_count in sources
    } == pytest.approx(targets, abs=0.5)
