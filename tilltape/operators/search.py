"""Binary search in a sorted array column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, get, when


def with_upper_bound_index(
    df: DataFrame, array_col: str, value: Column, max_length: int, output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of elements <= ``value`` in the ascending ``array_col``, or null for a null array.

    Each search step is a separate projection, which keeps the search inside generated code. Higher-order
    array functions, such as ``filter`` and ``aggregate``, are interpreted and many times slower.
    """
    index = when(col(array_col).isNotNull(), 0)
    for power in reversed(range(max_length.bit_length())):
        next_index = index + 2**power
        df = df.withColumn(
            output_col,
            when(get(array_col, next_index - 1) <= value, next_index).otherwise(index),
        )
        index = col(output_col)
    # The generator blocks predicate pushdown. A filter pushed through the search would triple in size at each step.
    return df.withColumn(output_col, explode_outer(array(index)))
