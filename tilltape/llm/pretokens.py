"""Split a slice of texts into pre-tokens, which BPE encodes independently.

Texts are first split into chunks at whitespace boundaries, which no supported tokenizer crosses. Each distinct chunk
is then normalised and split once, and each distinct pre-token is encoded once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tilltape.llm.ragged import Ragged
from tilltape.llm.vocabulary import raw_bytes
from tilltape.llm.words import is_whitespace

# Larger slices have a higher share of duplicate words, so deduplication saves more work.
SLICE_BYTES = 4 << 20

# The two supported split patterns: one drops whitespace, the other keeps each word's leading space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Below this code point all Unicode versions agree, no characters compose and lowercasing stays in range, so a plain
# regex can split many chunks at once. Other chunks fall back to the tokenizer's own normaliser and pre-tokenizer.
_LATIN_END = 0x180
_LATIN_SPACES = "\t\n\x0b\x0c\r \x85\xa0"
_CHUNK_END = "\uffff"

# This byte never occurs in valid UTF-8, so it distinguishes special tokens from pre-tokens.
_SPECIAL_TOKEN_MARKER = b"\xff"


class PreTokens(NamedTuple):
    """``texts`` indexes into ``chunks``, which indexes into the special tokens followed by ``words``."""

    texts: Ragged
    chunks: Ragged
    words: pa.Array


class PreTokenizer:
    """A tokenizer's normalisation and pre-tokenization steps. Special-token strings in a text map to their tokens."""

    def __init__(self, tokenizer: dict):
        added = tokenizer["added_tokens"]
        unsupported_flags = "single_word", "lstrip", "rstrip", "normalized"
        if any(
            any(map(token.get, unsupported_flags)) or re.search(r"\s", token["content"])
            for token in added
        ):
            raise ValueError("added tokens must be plain strings without white space")
        self.special_ids = np.array([token["id"] for token in added], np.int64)
        self._specials = [token["content"] for token in added]
        self._any_special = (
            "|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or r"[^\s\S]"
        )

        pattern, self._lowers = _get_split_rule(tokenizer)
        self._latin = re.compile(f"{_to_latin_pattern(pattern)}|{_CHUNK_END}")
        stub_config = {
            **tokenizer,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        hf_tokenizer = Tokenizer.from_str(json.dumps(stub_config))
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

    def split(self, texts: pa.Array) -> PreTokens:
        text_chunks, chunks = _split_chunks(texts)
        is_other = np.asarray(
            pc.match_substring_regex(
                chunks, rf"[^\x00-{chr(_LATIN_END - 1)}]|{self._any_special}"
            )
        )
        latin_words, latin_counts = self._split_latin(chunks.filter(~is_other))
        other_splits = [
            self._split_one(chunk) for chunk in chunks.filter(is_other).to_pylist()
        ]

        specials = pa.array(
            [_SPECIAL_TOKEN_MARKER + special.encode() for special in self._specials],
            pa.binary(),
        )
        other_words = pa.array(
            [word for words in other_splits for word in words], pa.binary()
        )
        encoded = pa.concat_arrays(
            [specials, latin_words, other_words]
        ).dictionary_encode()
        counts = np.concatenate(
            [latin_counts, np.fromiter(map(len, other_splits), np.int64)]
        )
        latin_first = Ragged.of_lengths(
            np.asarray(encoded.indices)[len(specials) :], counts
        )
        return PreTokens(
            text_chunks,
            latin_first.unsorted(is_other),
            encoded.dictionary[len(specials) :],
        )

    def _split_latin(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all chunks and the pre-token count per chunk."""
        joined = (
            Ragged.of_texts(pc.binary_join_element_wise(chunks, "", _CHUNK_END))
            .values.tobytes()
            .decode()
        )
        matches = pa.array(
            self._latin.findall(joined.lower() if self._lowers else joined), pa.string()
        )
        is_end = np.asarray(pc.equal(matches, _CHUNK_END))
        return (
            matches.filter(~is_end).cast(pa.binary()),
            np.diff(np.flatnonzero(is_end), prepend=-1) - 1,
        )

    def _split_one(self, chunk: str) -> list[bytes]:
        words = []
        for index, part in enumerate(re.split(f"({self._any_special})", chunk)):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    raw_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


def _split_chunks(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split before each whitespace run that starts in ASCII. Return chunk indices per text and the distinct chunks."""
    utf8 = Ragged.of_texts(texts)
    data = utf8.values
    is_space = is_whitespace(utf8.values)
    run_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # Non-ASCII whitespace is encoded as 0xC2 plus one continuation byte, or 0xE1-0xE3 plus two.
    second_last = data.take(run_starts - 2, mode="clip")
    third_last = data.take(run_starts - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        run_starts[(second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))]
    ] = True
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = Ragged(data, boundaries).to_binary().view(pa.string()).dictionary_encode()
    return (
        Ragged(np.asarray(encoded.indices), np.searchsorted(boundaries, utf8.offsets)),
        encoded.dictionary,
    )


def _get_split_rule(tokenizer: dict) -> tuple[str, bool]:
    """Return a supported tokenizer's split pattern and whether it lowercases its input first."""
    normalizer = tokenizer["normalizer"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern, noop_normalizers = _BYTE_LEVEL_PATTERN, []
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            noop_normalizers = [_WHITESPACE_NORMALIZER]
        case _:
            raise ValueError("this way of splitting texts is not supported")
    if any(
        step not in [{"type": "NFC"}, _LOWERCASE_NORMALIZER, *noop_normalizers]
        for step in normalizers
    ):
        raise ValueError("this way of normalising texts is not supported")
    return pattern, _LOWERCASE_NORMALIZER in normalizers


def _to_latin_pattern(pattern: str) -> str:
    """Expand the pattern's Unicode classes to explicit Latin characters and exclude ``_CHUNK_END`` from every class."""
    for category in "LN":
        chars = (
            chr(code)
            for code in range(_LATIN_END)
            if unicodedata.category(chr(code)).startswith(category)
        )
        pattern = pattern.replace(rf"\p{{{category}}}", "".join(chars))
    return pattern.replace(r"\s", _LATIN_SPACES).replace("[^", f"[^{_CHUNK_END}")
