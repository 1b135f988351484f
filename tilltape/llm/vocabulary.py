"""An array-backed byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file, with exact BPE merging."""

from __future__ import annotations

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tilltape.llm.ragged import Ragged

NO_MERGE = (1 << 31) - 1

# Words up to this many bytes use the vectorized merge, whose cost is quadratic in word length.
_SHORT_WORD_LIMIT = 64

_MERGED_SENTINEL = -1

# Tokenizer files encode printable Latin-1 bytes as themselves, and the rest, in order, as characters from U+0100 on.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
]
_PLACEHOLDER_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)


def read_tokenizer(filename: str, directory: str | None = None) -> dict:
    """Load a tokenizer JSON file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return json.loads(
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )


def raw_bytes(written: str) -> bytes:
    """Decode a token from a byte-level tokenizer file to its raw bytes."""
    return written.translate(_PLACEHOLDER_TO_BYTE).encode("latin-1")


class Vocabulary:
    """BPE tokens indexed by id, and merges indexed by rank.

    A symbol is a byte value, plus 256 if it ends a word and the vocabulary has an end-of-word suffix. For each token,
    ``born`` is the rank of the merge that creates it from ``left`` and ``right``, or -1 for a single symbol.
    """

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-level BPE models are supported")
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        tokens = sorted(ids, key=ids.get)
        if [ids[token] for token in tokens] != list(range(len(ids))):
            raise ValueError("the vocabulary must be numbered from 0 without gaps")
        self._end_mark = 256 if suffix else 0
        self.texts = pa.array(
            [raw_bytes(token.removesuffix(suffix)) for token in tokens], pa.binary()
        )
        self.can_end_word = np.array([token.endswith(suffix) for token in tokens])

        token_symbols = self.spellings()
        base_tokens = np.flatnonzero(token_symbols.lengths == 1)
        if len(base_tokens) != 256 + self._end_mark:
            raise ValueError("the vocabulary must have a token for every byte")
        self._of_symbol = base_tokens[
            np.argsort(token_symbols.values[token_symbols.starts[base_tokens]])
        ]

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        left, right, self._merged = merges.T.copy()
        self._pairs = pd.Index(left << 32 | right)
        self.born, self.left, self.right = np.full((3, len(ids)), -1)
        ranks = np.arange(len(merges))
        self.born[self._merged], self.left[self._merged], self.right[self._merged] = (
            ranks,
            left,
            right,
        )
        if (self.born[self._merged] != ranks).any() or (
            np.maximum(self.born[left], self.born[right]) >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, which follows those of its parts"
            )

        # A vocabulary entry may not encode to one token, as an earlier merge can preempt it. Run the merges to check.
        self.stands_alone = self.merge(token_symbols).lengths == 1

    def spellings(self) -> Ragged:
        """Return the symbol sequence of every token."""
        return self.symbols(self.texts, self.can_end_word)

    def symbols(self, words: pa.Array, ends_word: np.ndarray | bool = True) -> Ragged:
        """Convert byte strings, which must be non-empty, to symbol sequences."""
        word_bytes = Ragged.of_texts(words)
        symbols = word_bytes.values.astype(np.int64)
        symbols[word_bytes.ends - 1] += self._end_mark * ends_word
        return word_bytes.holding(symbols)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if it has none."""
        return self._pairs.get_indexer(left << 32 | right) & NO_MERGE

    def merge(self, words: Ragged) -> Ragged:
        """Encode symbol sequences as token ids by merging the lowest-rank pair, leftmost first, until none remains."""
        tokens = self._of_symbol[words.values]
        is_short = words.lengths <= _SHORT_WORD_LIMIT
        self._merge_side_by_side(
            tokens, words.holding(np.arange(len(tokens))).take(np.flatnonzero(is_short))
        )
        for start, end in zip(words.starts[~is_short], words.ends[~is_short]):
            tokens[start:end] = self._merge_with_heap(tokens[start:end])
        return words.holding(tokens).where(tokens != _MERGED_SENTINEL)

    def _merge_side_by_side(self, tokens: np.ndarray, positions: Ragged) -> None:
        """Merge in place, one pair per unfinished word per iteration. ``positions`` indexes the remaining tokens."""
        while len(positions):
            current = tokens[positions.values]
            ranks = self.ranks(current, np.roll(current, -1))
            ranks[positions.ends - 1] = NO_MERGE
            rank, idx = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), positions.starts
                ),
                1 << 32,
            )
            active = rank != NO_MERGE
            idx = idx[active]
            tokens[positions.values[idx]], tokens[positions.values[idx + 1]] = (
                self._merged[rank[active]],
                _MERGED_SENTINEL,
            )
            keep_mask = positions.spread(active)
            keep_mask[idx + 1] = False
            positions = Ragged.of_lengths(
                positions.values[keep_mask], positions.lengths[active] - 1
            )

    def _merge_with_heap(self, word: np.ndarray) -> list[int]:
        tokens, size = word.tolist(), len(word)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        ranks = self.ranks(word[:-1], word[1:]).tolist()
        heap = sorted(
            (rank, idx, tokens[idx], tokens[idx + 1])
            for idx, rank in enumerate(ranks)
            if rank != NO_MERGE
        )
        while heap:
            rank, idx, left, right = heapq.heappop(heap)
            if (
                tokens[idx] != left
                or next_idx[idx] == size
                or tokens[next_idx[idx]] != right
            ):
                continue
            tokens[idx], tokens[next_idx[idx]] = (
                int(self._merged[rank]),
                _MERGED_SENTINEL,
            )
            next_idx[idx] = next_idx[next_idx[idx]]
            prev_idx[next_idx[idx]] = idx
            for i, j in ((prev_idx[idx], idx), (idx, next_idx[idx])):
                if (
                    i >= 0
                    and j < size
                    and (pair := tokens[i] << 32 | tokens[j]) in self._pairs
                ):
                    heapq.heappush(
                        heap, (self._pairs.get_loc(pair), i, tokens[i], tokens[j])
                    )
        return tokens
