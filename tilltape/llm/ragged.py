"""Ragged arrays: variable-length rows in one flat array, used by tasks to process bytes, words and tokens."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build one row per Arrow list. Nulls become empty rows."""
        return cls.of_lengths(
            np.asarray(pc.list_flatten(lists)),
            np.asarray(pc.list_value_length(lists).fill_null(0)),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Ragged:
        """Build one row of UTF-8 bytes per text. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in that row."""
        return np.repeat(per_row, self.lengths)

    def row_numbers(self) -> np.ndarray:
        return self.spread(np.arange(len(self)))

    def remaining(self) -> np.ndarray:
        """Return, for each value, the number of values left in its row, including itself."""
        return self.spread(self.ends) - np.arange(len(self.values))

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Ragged:
        lengths = self.lengths[row_indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.starts[row_indices], lengths)], lengths
        )

    def followed_by(self, other: Ragged) -> Ragged:
        values = np.concatenate([self.values, other.values])
        return Ragged(
            values, np.concatenate([self.starts, other.offsets + len(self.values)])
        )

    def unsorted(self, moved_to_end: np.ndarray) -> Ragged:
        """Restore the original row order after a stable partition moved the flagged rows to the end."""
        positions = np.empty(len(self), np.int64)
        positions[np.argsort(moved_to_end, kind="stable")] = np.arange(len(self))
        return self.take(positions)

    def expand(self, lookup: Ragged) -> Ragged:
        """Replace each value with the row of ``lookup`` that it indexes, flattening within each row."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.starts[non_empty])
        return totals

    def distinct(self) -> Ragged:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )
