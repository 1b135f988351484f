"""Speculative byte-pair encoding (BPE) and the matching decoder.

A token sequence is a word's encoding if and only if each token encodes as itself and each adjacent pair encodes as
that pair (Berglund and van der Merwe, NCMA 2023). The encoder therefore proposes greedy longest matches, validates all
adjacent pairs at once, and falls back to iterative merging only for words with an invalid pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tilltape.llm.pretokens import SLICE_BYTES, PreTokenizer
from tilltape.llm.ragged import Ragged
from tilltape.llm.tasks import broadcast_model, sliced_udf, text_udf
from tilltape.llm.vocabulary import NO_MERGE, Vocabulary, raw_bytes

_NUM_SYMBOLS = 512


class Encoder:
    """Encodes a batch of texts into token IDs."""

    def __init__(self, tokenizer: dict):
        self._splitter = PreTokenizer(tokenizer)
        self.vocabulary = Vocabulary(tokenizer)
        # Build a trie of the tokens that encode as themselves. Edge n, keyed by (node, symbol), leads to node n + 1.
        token_symbols = self.vocabulary.spellings()
        tokens = np.flatnonzero(self.vocabulary.stands_alone)
        nodes, edges = np.zeros(len(tokens), np.int64), []
        for depth in range(token_symbols.lengths.max()):
            active = token_symbols.lengths[tokens] > depth
            symbols = token_symbols.values[token_symbols.starts[tokens[active]] + depth]
            edge_indices, new_edges = pd.factorize(
                nodes[active] * _NUM_SYMBOLS + symbols
            )
            nodes[active] = 1 + sum(map(len, edges)) + edge_indices
            edges.append(new_edges)
        self._edges = pd.Index(np.concatenate(edges))
        self._token_at = np.full(len(self._edges) + 1, -1)
        self._token_at[nodes] = tokens
        self._token_lengths = token_symbols.lengths

    def encode(self, texts: pa.Array) -> Ragged:
        text_chunks, chunk_words, words = self._splitter.split(texts)
        special_tokens = Ragged.of_lengths(
            self._splitter.special_ids, np.ones_like(self._splitter.special_ids)
        )
        word_tokens = special_tokens.followed_by(
            self.encode_words(self.vocabulary.symbols(words))
        )
        return text_chunks.expand(
            chunk_words.expand(word_tokens.holding(word_tokens.values.astype("<i4")))
        )

    def encode_words(self, words: Ragged) -> Ragged:
        proposed = self.propose(words)
        pair_starts = np.flatnonzero(proposed.remaining() > 1)
        conflicts = pair_starts[
            ~self.are_compatible(
                proposed.values[pair_starts], proposed.values[pair_starts + 1]
            )
        ]
        needs_fallback = (
            np.bincount(proposed.row_numbers()[conflicts], minlength=len(words)) > 0
        )
        merged = self.vocabulary.merge(words.take(np.flatnonzero(needs_fallback)))
        return (
            proposed.take(np.flatnonzero(~needs_fallback))
            .followed_by(merged)
            .unsorted(needs_fallback)
        )

    def propose(self, words: Ragged) -> Ragged:
        """Tokenize each word by greedy longest-prefix matching."""
        remaining = words.remaining()
        longest_match = np.empty_like(words.values)
        starts = np.arange(len(remaining))
        nodes = np.zeros_like(words.values)
        depth = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(
                    nodes * _NUM_SYMBOLS + words.values[starts + depth]
                )
                + 1
            )
            tokens = self._token_at[nodes]
            longest_match[starts[tokens >= 0]] = tokens[tokens >= 0]
            depth += 1
            active = (nodes > 0) & (remaining[starts] > depth)
            starts, nodes = starts[active], nodes[active]

        is_start = np.zeros(len(longest_match), bool)
        starts = words.starts
        while len(starts):
            is_start[starts] = True
            lengths = self._token_lengths[longest_match[starts]]
            starts = (starts + lengths)[lengths < remaining[starts]]
        return words.holding(longest_match).where(is_start)

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair, when concatenated, encodes as the same pair.

        Merges are undone in reverse order. A pair is incompatible if, at any step, the two tokens at the boundary have
        a merge with higher priority than the one just undone. Ties in rank go to the leftmost merge.
        """
        vocabulary = self.vocabulary
        compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        min_rank = np.full(len(left), NO_MERGE)
        while len(pairs):
            compatible[pairs] = vocabulary.ranks(left, right) >= min_rank
            left_rank = vocabulary.born[left]
            right_rank = vocabulary.born[right]
            undo_left = left_rank > right_rank
            active = compatible[pairs] & (undo_left | (right_rank >= 0))
            pairs = pairs[active]
            min_rank = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, vocabulary.right[left], left)[active]
            right = np.where(undo_left, right, vocabulary.left[right])[active]
        return compatible


class Decoder:
    """Decodes a batch of token IDs by concatenating token bytes, or joining tokens with spaces if no decoder is set."""

    def __init__(self, tokenizer: dict):
        self._gives_bytes = tokenizer["decoder"] is not None
        if self._gives_bytes and tokenizer["decoder"]["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder is supported")
        to_bytes = raw_bytes if self._gives_bytes else str.encode
        pieces = {
            token_id: to_bytes(token)
            for token, token_id in tokenizer["model"]["vocab"].items()
        }
        pieces |= {
            token["id"]: token["content"].encode()
            for token in tokenizer["added_tokens"]
        }
        self._pieces = pa.array(
            [pieces[token_id] for token_id in range(len(pieces))], pa.binary()
        )

    def decode(self, ids: Ragged) -> pa.Array:
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self._pieces)))
        pieces = valid_ids.holding(
            self._pieces.take(valid_ids.values.astype(np.int32))
        ).to_lists()
        if not self._gives_bytes:
            return pc.binary_join(pieces, b" ").cast(pa.string())
        texts = pc.binary_join(pieces, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class BpeCodec:
    """BPE column functions that match the ``tokenizers`` library, using a broadcast vocabulary and no shuffle.

    Encoding adds no extra tokens, never truncates, and maps special-token strings to their IDs. Null is treated as
    empty. Rows are processed independently, so duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(self, spark: SparkSession, tokenizer: dict):
        self._encoder = broadcast_model(spark, Encoder(tokenizer))
        self._decoder = broadcast_model(spark, Decoder(tokenizer))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs."""
        return text_udf(
            lambda texts: self._encoder.value.encode(texts).to_lists(),
            text,
            "array<int>",
            SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        return sliced_udf(
            lambda id_lists: self._decoder.value.decode(Ragged.of_lists(id_lists)),
            ids,
            "string",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning ``ids`` (packed little-endian int32) and the ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encoder.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids.to_binary(), self._decoder.value.decode(ids)], ["ids", "decoded"]
            )

        return text_udf(
            encode_and_decode, text, "struct<ids: binary, decoded: string>", SLICE_BYTES
        )
