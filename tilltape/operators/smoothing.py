"""Exponential decay over a sequence, computed in parallel blocks instead of row by row."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from tilltape.functions.numbers import floor_div, zero_if_null

# Lower bound on weights within a block, well clear of floating-point underflow.
_MIN_WEIGHT = 1e-60
_MAX_BLOCK_ROWS = 65_536


def decayed_sum(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    term: Column,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the decayed running sum ``s[i] = term[i] + decay * s[i - 1]`` for each key.

    ``index_col`` must number each key's rows consecutively, and keys must not be null. Within a block
    of rows, the recurrence is a weighted running sum. Each block's final value is then propagated to
    subsequent blocks until its weight underflows a double.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    block_size = min(max(int(math.log(_MIN_WEIGHT, decay)), 1), _MAX_BLOCK_ROWS)
    max_carry_blocks = math.ceil(math.log(sys.float_info.min, decay) / block_size)

    offset = pmod(col(index_col), lit(block_size))
    weight = F.pow(lit(decay), block_size - 1 - offset)
    block_keys = [*keys, "_block"]
    weighted_df = df.withColumns(
        {"_block": floor_div(index_col, block_size), "_weighted": term * weight}
    )

    totals_df = weighted_df.groupBy(block_keys).agg(
        F.sum("_weighted").alias("closing"), F.max(offset).alias("last")
    )
    carry_df = (
        totals_df.where(col("last") == block_size - 1)
        .withColumn("skipped", explode(sequence(lit(0), lit(max_carry_blocks))))
        .groupBy(*keys, (col("_block") + col("skipped") + 1).alias("_block"))
        .agg(
            F.sum(
                col("closing") * F.pow(lit(decay), col("skipped") * block_size)
            ).alias("_opening")
        )
    )
    running_window = (
        Window.partitionBy(block_keys)
        .orderBy(index_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.sum("_weighted").over(running_window) / weight
    carry = zero_if_null("_opening") * F.pow(lit(decay), offset + 1)
    return weighted_df.join(carry_df, block_keys, "left").select(
        *df.columns, (local_sum + carry).alias(output_col)
    )
