"""Helpers for broadcasting models and passing size-bounded batches to code that runs on executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# A task's intermediate arrays take a few dozen times the memory of its input slice.
SLICE_SIZE = 1 << 20
SLICE_ROWS = 4096


class _PickleByValue:
    """A wrapper that pickles a value along with its class definitions and unpickles as the value itself."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object from this package. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of texts or lists with at most ``SLICE_ROWS`` rows and ``size`` bytes or elements after the first row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    weights = np.maximum(np.asarray(lengths.fill_null(0)), -(-size // SLICE_ROWS))
    starts = np.flatnonzero(np.diff(np.cumsum(weights) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` as an Arrow UDF to a column of texts or lists, one slice at a time."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch, size):
                yield func(batch[rows])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its output.
    return arrow_udf(map_slices, return_type).asNondeterministic()(column)


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    size: int,
) -> Column:
    """Apply ``sliced_udf`` to a text column, first replacing invalid UTF-8 bytes with U+FFFD."""
    return sliced_udf(func, make_valid_utf8(text_col), return_type, size)
