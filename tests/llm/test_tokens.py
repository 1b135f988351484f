"""Tests for token counting, encoding and decoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import hashlib
import json
import random
import struct
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_tuples
from tilltape.llm.bpe import BpeCodec, Decoder, Encoder
from tilltape.llm.queries import TOKENIZER, document_token_counts, token_digests
from tilltape.llm.ragged import Ragged
from tilltape.llm.tasks import SLICE_ROWS, iter_slices
from tilltape.llm.token_counts import TokenCounter, count_tokens
from tilltape.llm.vocabulary import read_tokenizer

LOSSLESS_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = st.sampled_from(
    [
        *"aAsté' \n\t1.\u00a0\u2003\u0301Σ",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ]
)


def make_tokenizer_components(config: dict) -> SimpleNamespace:
    components = {
        "encoder": Encoder(config),
        "decoder": Decoder(config),
        "counter": TokenCounter(config),
    }
    return SimpleNamespace(library=Tokenizer.from_str(json.dumps(config)), **components)


@pytest.fixture(scope="module", params=[TOKENIZER, LOSSLESS_TOKENIZER])
def tools(request) -> SimpleNamespace:
    return make_tokenizer_components(read_tokenizer(request.param))


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_reference(
    components: SimpleNamespace, texts: list[str | None]
) -> None:
    expected = reference_token_ids(components.library, texts)
    text_array = pa.array(texts, pa.string())
    ids = components.encoder.encode(text_array)
    assert ids.to_lists().to_pylist() == expected
    assert components.counter.count(text_array).to_pylist() == list(map(len, expected))
    assert components.decoder.decode(ids).to_pylist() == [
        components.library.decode(row, False) for row in expected
    ]


def test_edge_case_texts_match_reference(tools):
    assert_matches_reference(tools, EDGE_CASE_TEXTS)
    for text in EDGE_CASE_TEXTS[:4]:
        assert_matches_reference(tools, [text])


def test_latin_and_sampled_unicode_characters_match_reference_in_each_position(tools):
    code_points = [
        *range(0x400),
        *range(0x2000, 0x2070),
        *range(0x400, 0xD800, 53),
        *range(0xE000, 0x20000, 211),
    ]
    assert_matches_reference(
        tools,
        [
            "{0} a{0}b 1{0}{0}2 .{0}! '{0}  {0}  x{0}".format(chr(code_point))
            for code_point in code_points
        ],
    )


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_texts_match_reference(tools, texts):
    assert_matches_reference(tools, texts)


def test_words_with_overlapping_merges(tools):
    rng = random.Random(0)
    alphabets = ("a", "ab", "aeh", "!.-", "etaoinshr") * 4
    assert_matches_reference(
        tools,
        [
            "".join(rng.choices(letters, k=size))
            for letters in alphabets
            for size in range(90)
        ],
    )


def test_pair_compatibility_accepts_exactly_the_correct_tokenizations(tools):
    rng = random.Random(1)
    vocabulary = tools.encoder.vocabulary
    words = vocabulary.symbols(
        pa.array(
            [bytes(rng.choices(b"aaehlnst", k=rng.randint(1, 9))) for _ in range(1500)]
        )
    )
    results = [
        (
            tools.encoder.are_compatible(candidate[:-1], candidate[1:]).all(),
            np.array_equal(candidate, merged),
        )
        for candidate, merged in zip(
            tools.encoder.propose(words), vocabulary.merge(words)
        )
    ]
    assert set(results) == {(True, True), (False, False)}


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    # Synthetic vocabulary: "b c" merges first, so "abc" is never produced.
    config = read_tokenizer(LOSSLESS_TOKENIZER) | {"added_tokens": []}
    tokens = [*list(config["model"]["vocab"])[:256], "bc", "ab", "abc"]
    config["model"] |= {
        "vocab": dict(zip(tokens, range(259))),
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    components = make_tokenizer_components(config)
    assert components.counter.whole_tokens.to_pylist()[256:] == [b"bc", b"ab"]
    assert_matches_reference(components, ["abc", "ab", "abcab"])


def test_decoding_arbitrary_ids_matches_reference(tools):
    ids = Ragged.of_lengths(
        np.random.default_rng(0).choice([*range(512), 49406, 50256, 77777], 900),
        np.full(300, 3),
    )
    assert tools.decoder.decode(ids).to_pylist() == [
        tools.library.decode(row.tolist(), False) for row in ids
    ]


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_tokenizer(change):
    with pytest.raises(ValueError, match="not supported"):
        Encoder(read_tokenizer(TOKENIZER) | change)


def test_slices_respect_size_limits_without_splitting_texts():
    texts = pa.array([None] * 9000 + ["x" * 70_000] + ["abc" * 100] * 900)
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 1 << 15)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(
        len(batch) <= SLICE_ROWS
        and sum(len(text or "") for text in batch[1:]) <= 1 << 15
        for batch in batches
    )


def test_round_trip_on_spark_preserves_texts(spark):
    codec = BpeCodec(spark, read_tokenizer(LOSSLESS_TOKENIZER))
    documents = table(spark, DOCUMENT_SCHEMA, enumerate(EDGE_CASE_TEXTS * 2))
    decoded = documents.withColumn("ids", codec.encode("text")).select(
        "doc_id", codec.decode("ids")
    )
    assert collect_tuples(decoded) == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    edge_case_ids = table(
        spark, "ids array<int>", [(None,), ([],), ([64, None, -1, 99_999, 65],)]
    )
    assert collect_tuples(edge_case_ids.select(codec.decode("ids"))) == [
        ("",),
        ("",),
        ("ab",),
    ]
    assert documents.where("doc_id < 0").select(codec.round_trip("text")).isEmpty()


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The malformed text is synthetic.
    texts = table(
        spark, "raw binary", [(b"a\xffb",), ("a\ufffdb".encode(),)]
    ).selectExpr("string(raw) AS text")
    assert (
        len(
            set(
                collect_tuples(
                    count_tokens(texts, read_tokenizer(TOKENIZER)), "n_tokens"
                )
            )
        )
        == 1
    )


def test_count_tokens_handles_limit_boundary_and_conflicting_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a b é"), (None, None)]
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "n_tokens", "over_limit", "other"
    )
    token_counts = count_tokens(documents, read_tokenizer(TOKENIZER), limit=2)
    expected = [
        (None, 0, 0, False),
        (1, 3, 2, False),
        (1, 3, 2, False),
        (2, 6, 3, True),
    ]
    assert (
        collect_tuples(token_counts, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )
    assert (
        "other" in token_counts.columns
        and physical_plan(token_counts.where("over_limit")).count("ArrowEvalPython")
        == 1
    )
    assert count_tokens(documents.limit(0), read_tokenizer(TOKENIZER)).isEmpty()


def test_queries_match_reference(spark, small_data):
    tokenizer = Tokenizer.from_str(json.dumps(read_tokenizer(TOKENIZER)))
    documents = (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected_counts, expected_digests = [], []
    for doc_id, text, ids in zip(
        documents["doc_id"],
        documents["text"],
        reference_token_ids(tokenizer, documents["text"]),
    ):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_tuples(document_token_counts(spark, small_data)) == expected_counts
    assert collect_tuples(token_digests(spark, small_data)) == expected_digests
