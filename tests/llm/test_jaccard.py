"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    configured,
    physical_plan,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tilltape.llm.frames import stored
from tilltape.llm.jaccard import JaccardJoin, verify_similarity
from tilltape.llm.queries import near_duplicate_groups
from tilltape.llm.shingles import (
    _count_exclusive_shingles,
    prefix_length,
    order_by_frequency,
    shingle_sets,
)
from tilltape.statements import load_statement


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by chained edits, so similarities fall on both sides of any threshold and groups need transitive matches."""
    rng, texts = random.Random(seed), []
    for length in (3, 8, 20, 45, 90, 200):
        variants = [generate_text(rng, length).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
            variants.append(words)
        texts += [
            rng.choice([str.upper, str])(rng.choice([" ", "\n "]).join(words))
            for words in variants
        ]
    return texts


@given(
    st.lists(st.none() | st.text("abAÄä \n\x00\u00a0", max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_shingle_overlaps_match_reference(texts, width):
    actual = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    expected = [reference_shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(
    *[st.sets(st.integers(0, 40), min_size=1)] * 2,
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_suffix_filter_has_no_false_negatives(left, right, threshold):
    token_arrays = [np.array(sorted(tokens)) for tokens in (left, right)]
    similarity = Fraction(len(left & right), len(left | right))
    actual = verify_similarity(
        token_arrays[0], len(left), token_arrays[1], len(right), threshold
    )
    assert actual == (float(similarity) if similarity >= threshold else None)
    if similarity >= threshold:
        assert np.intersect1d(
            *(
                tokens[: prefix_length(len(tokens), threshold)]
                for tokens in token_arrays
            )
        ).size


@pytest.mark.parametrize("lot_rows", [1, 7, 1000])
def test_exclusive_shingle_counts_are_independent_of_batch_size(spark, lot_rows):
    edge_cases = [
        (None, "no id"),
        (None, "nor here"),
        (500, "one id"),
        (500, "two texts"),
        (501, "twice"),
        (501, "twice"),
    ]
    rows = [
        *enumerate(generate_near_duplicates(2) + EDGE_CASE_TEXTS),
        *edge_cases,
        (-1, "below zero"),
        (2**62, "far above no id"),
    ]
    doc_freq = Counter(
        shingle for _, text in rows for shingle in reference_shingles(text, 2)
    )
    exclusive_counts = [
        (doc_id, sum(doc_freq[shingle] == 1 for shingle in reference_shingles(text, 2)))
        for doc_id, text in rows
    ]

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": lot_rows}):
        actual = collect_tuples(
            _count_exclusive_shingles(table(spark, DOCUMENT_SCHEMA, rows), 2)
        )
    assert actual == sorted(
        (doc_id, count)
        for doc_id, count in exclusive_counts
        if count and doc_id not in (None, 500)
    )


def test_shuffles_under_seven_bytes_per_shingle_even_with_one_shingle_per_document(
    spark, monkeypatch
):
    documents = table(spark, DOCUMENT_SCHEMA, [(i << 40, f"w{i}") for i in range(3000)])
    original_group_by = type(documents).groupBy
    shuffle_bytes = []

    def group_by_spy(df, *keys):
        if keys == ("bucket",):
            shuffle_bytes.append(df.drop("ids").toArrow().nbytes)
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(documents), "groupBy", group_by_spy)
    assert _count_exclusive_shingles(documents, 1).count() == 3000
    assert max(shuffle_bytes) < 7 * 3000


def capture_ordering_plans(spark) -> str:
    """Check the output of ``order_by_frequency`` and return the physical plans of its materialized steps.

    Each set has one shingle shared by all sets, one shared by two, and one unique to it. The input also includes
    a duplicate row and an empty set.
    """
    rows = [(bytes([i]), [0, (1 + i // 2) << 8, (100 + i) << 8]) for i in range(40)]
    with mock.patch("tilltape.llm.shingles.stored", wraps=stored) as stored_spy:
        set_ids, sets = order_by_frequency(
            table(
                spark,
                "digest binary, shingles array<long>",
                [*rows, rows[0], (None, [])],
            )
        )

    expected = [(bytes([i]), 3, [(3 << 56) + 1 + i // 2, 15 << 56]) for i in range(40)]
    assert (
        collect_tuples(set_ids.join(sets, "set_id"), "digest", "size", "tokens")
        == expected
    )
    return "".join(physical_plan(call.args[0]) for call in stored_spy.call_args_list)


def test_frequency_ordering_shuffles_by_shingle_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert capture_ordering_plans(spark).count("hashpartitioning(shingle#") == 1


def test_frequency_ordering_salts_skewed_shingles(spark, tiny_limits):
    assert re.search(
        r"hashpartitioning\(shingle#\w+, _slice", capture_ordering_plans(spark)
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.5)])
def test_groups_and_links_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicates(width) + EDGE_CASE_TEXTS * 2
    sets = [reference_shingles(text, width) for text in texts]
    all_pairs = combinations(range(len(sets)), 2)
    scores = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in all_pairs
        if sets[a]
    }
    links = {pair: score for pair, score in scores.items() if score >= threshold}
    component_ids = list(range(len(sets)))
    for a, b in links:
        min_label, max_label = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]

    join = JaccardJoin(
        table(spark, DOCUMENT_SCHEMA, enumerate(texts)), width, threshold
    )
    assert collect_tuples(join.groups()) == list(
        zip(range(len(sets)), map(len, sets), component_ids)
    )
    pairs, members = join.links()
    assert collect_tuples(members) == list(enumerate(canonical_ids))
    assert collect_tuples(pairs) == sorted(
        (*pair, score)
        for pair, score in links.items()
        if set(pair) <= set(canonical_ids)
    )


def test_handles_null_and_duplicate_ids_ties_and_conflicting_columns(spark):
    four_words, five_words = "a b c d", "a b c d e"
    rows = [
        (7, five_words),
        (7, five_words),
        (3, four_words),
        (None, five_words),
        (None, "x"),
        (7, "y z"),
        (8, "Y Z"),
        (9, None),
        (10, None),
    ]
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows),
        "row",
        "ROW_",
        "digest",
        "private",
        "component_id",
    )
    join = JaccardJoin(documents, width=1, threshold=0.8)
    assert collect_tuples(join.groups()) == [
        *[(None, 1, None), (None, 5, 3), (3, 4, 3), (7, 2, 7), (7, 5, 3)],
        *[(7, 5, 3), (8, 2, 7), (9, 0, 9), (10, 0, 10)],
    ]
    deduplicated = join.without_duplicates()
    assert deduplicated.columns == documents.columns
    assert collect_tuples(deduplicated, "doc_id", "text") == [
        (None, "x"),
        (3, four_words),
        (7, "y z"),
        (9, None),
        (10, None),
    ]


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    original_verify = JaccardJoin._verify
    compared_pairs = []

    def verify_spy(join, pairs):
        compared_pairs.extend(collect_tuples(pairs))
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    base_text = generate_text(random.Random(1), 80)
    groups = JaccardJoin(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, f"{base_text} n{doc_id}") for doc_id in range(600)],
        )
    ).groups()
    assert {row["component_id"] for row in collect_dicts(groups)} == {0}
    assert len(set(compared_pairs)) == len(compared_pairs) < 2 * 600


def test_later_passes_prune_resolved_sets(spark, monkeypatch):
    original_verify = JaccardJoin._verify
    set_counts = []

    def verify_spy(join, pairs):
        set_counts.append(join._sets.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    near_duplicates = [
        (doc_id, " ".join(f"t{doc_id // 2}w{i}" for i in range(9 + doc_id % 2)))
        for doc_id in range(60)
    ]
    # Every pair of these is below the similarity threshold, but only verification can rule them out.
    false_positives = [
        (100 + i, " ".join(words)) for i, words in enumerate(combinations("abcdefg", 5))
    ]
    edge_cases = [
        near_duplicates[0],
        (None, near_duplicates[2][1]),
        (200, None),
        (201, ""),
    ]
    groups = JaccardJoin(
        table(spark, DOCUMENT_SCHEMA, near_duplicates + false_positives + edge_cases),
        width=1,
        threshold=0.8,
    ).groups()

    assert collect_tuples(groups, "doc_id", "component_id") == [
        *[(None, 2), (0, 0)],
        *[(doc_id, doc_id - doc_id % 2) for doc_id, _ in near_duplicates],
        *[(doc_id, doc_id) for doc_id, _ in false_positives + edge_cases[2:]],
    ]
    assert set_counts[0] == len(near_duplicates + false_positives) and max(
        set_counts[1:]
    ) <= len(false_positives)


def test_empty_input_produces_no_groups(spark):
    assert JaccardJoin(table(spark, DOCUMENT_SCHEMA, [])).groups().isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    assert_same_rows(
        near_duplicate_groups(spark, small_data),
        run_sql(load_statement("near_duplicate_groups"), small_data),
    )
