"""Route the rows of a batch or streaming DataFrame to multiple outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition a row matches, or null if none match."""
    branches = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*branches, lit(None).cast("string"))


def split_by_conditions(
    df: DataFrame, conditions: Mapping[str, Column], prefix: str = ""
) -> dict[str, DataFrame]:
    """Return one DataFrame per condition. Each row goes to its first match; unmatched rows are dropped."""
    return {
        prefix + name: df.where(first_match(conditions) == name) for name in conditions
    }


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Hash ``key`` to a deterministic bucket from 0 to ``num_buckets - 1``. Null keys also get a bucket."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
