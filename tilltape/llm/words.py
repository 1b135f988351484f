"""Vectorized word splitting and n-gram hashing for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilltape.llm.ragged import Ragged, concat_ranges

_SPACE = ord(" ")

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_KEEP_LETTERS = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == _SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def normalize_letters(texts: pa.Array) -> Ragged:
    """Return each text as lowercase bytes, with spaces replacing all but letters and marks, and one at each end."""
    cleaned = pc.replace_substring_regex(
        texts.cast(pa.string()).fill_null(""), r"[^\x00-\x7f\pL\pM]+", " "
    )
    text_bytes = Ragged.of_texts(
        pc.binary_join_element_wise("", pc.utf8_lower(cleaned), "", " ")
    )
    return text_bytes.holding(_KEEP_LETTERS.take(text_bytes.values))


class Words:
    """The words of each text, split on ASCII whitespace."""

    def __init__(self, text_bytes: Ragged):
        data = text_bytes.values
        is_space = np.concatenate([[True], is_whitespace(data), [True]])
        is_boundary = is_space[:-1] | is_space[1:]
        is_boundary[text_bytes.offsets] = True
        self._starts = np.flatnonzero(is_boundary & ~is_space[1:])
        self._lengths = np.flatnonzero(is_boundary & ~is_space[:-1]) - self._starts
        self._offsets = np.searchsorted(self._starts, text_bytes.offsets)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight_bytes_at = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hashes(self, max_bytes: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self._lengths if max_bytes is None else np.minimum(self._lengths, max_bytes)
        )
        chunk_counts = (lengths + 7) // 8
        offsets = Ragged.of_lengths(
            8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts), chunk_counts
        )
        remaining = offsets.spread(lengths) - offsets.values
        chunks = (
            self._eight_bytes_at[offsets.spread(self._starts) + offsets.values]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        chunk_hashes = mix64(
            mix64(chunks) + remaining.astype(np.uint64) * _GOLDEN_GAMMA
        )
        return Ragged(offsets.holding(chunk_hashes).sums(), self._offsets)


def hash_ngrams(
    words: Ragged, offsets: Sequence[int], keep_short: bool = False
) -> Ragged:
    """Hash the words at ``offsets`` from each position: ``(0, 1)`` gives bigrams, ``(0, 2)`` skips a word.

    With ``keep_short``, a text that has words but too few for the pattern yields one n-gram of the available words.
    """
    remaining = words.remaining()
    hashes = np.full(
        len(words.values), sum(1 << offset for offset in offsets) % 2**64, np.uint64
    )
    for offset in offsets:
        hashes = hashes * _GOLDEN_GAMMA + np.roll(words.values, -offset) * (
            remaining > offset
        )
    keep_mask = remaining > max(offsets)
    if keep_short:
        keep_mask[words.starts[words.lengths > 0]] = True
    return words.holding(mix64(hashes)).where(keep_mask)
