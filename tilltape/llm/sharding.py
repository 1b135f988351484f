"""Assign rows to shards with Maglev consistent hashing (based on Eisenbud et al., NSDI 2016).

Each shard gets its share of the lookup table to within one slot. Adding or removing a shard reassigns close to the
minimum number of slots, so few rows have to move.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64
from pyspark.sql.types import IntegralType

from tilltape.llm.frames import unique_column_name

TABLE_SIZE = 65_537

# Caps the lookup table that is built and broadcast, while allowing 100 slots each for 10,000 shards.
MAX_TABLE_SIZE = 1 << 20


class ShardTable:
    """A lookup table from ``size`` slots to shards. ``shards`` is a count or a mapping of shard id to weight.

    The table depends only on these two arguments, so every job that builds it assigns a key to the same shard.
    """

    def __init__(self, shards: int | Mapping[int, float], size: int = TABLE_SIZE):
        weights = (
            dict.fromkeys(range(shards), 1.0)
            if isinstance(shards, int)
            else dict(shards)
        )
        if not 2 <= size <= MAX_TABLE_SIZE or any(
            size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
        ):
            raise ValueError(
                f"the table size must be a prime of at most {MAX_TABLE_SIZE}"
            )
        if not 0 < len(weights) <= size or not all(
            0 < weight < math.inf for weight in weights.values()
        ):
            raise ValueError(
                f"there must be 1 to {size} shards, each of positive weight"
            )
        self.owners = _populate_table(weights, size)

    def place(
        self, df: DataFrame, key: Column | str = "doc_id", output_col: str = "shard"
    ) -> DataFrame:
        """Add each row's shard as ``output_col``, without a shuffle. Also supports streaming DataFrames.

        Equal keys map to the same shard, so duplicate rows are co-located. Null is treated as a regular key, and the
        width of an integer key does not affect the result. An existing ``output_col`` is replaced and all other columns
        are preserved. Empty input produces empty output.
        """
        key = col(key) if isinstance(key, str) else key
        if isinstance(df.select(key).schema[0].dataType, IntegralType):
            key = key.cast("long")
        slot_col = unique_column_name(df, f"{output_col}_slot")
        owners = split(lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        lookup = df.sparkSession.range(1, numPartitions=1).select(
            posexplode(owners).alias(slot_col, output_col)
        )
        with_slot = df.withColumn(
            slot_col, pmod(xxhash64(key), lit(len(self.owners))).cast("int")
        )
        return (
            with_slot.drop(output_col).join(broadcast(lookup), slot_col).drop(slot_col)
        )

    def moves_to(
        self, other: ShardTable, df: DataFrame, key: Column | str = "doc_id"
    ) -> DataFrame:
        """Return the rows that move when resharding to ``other``, with their ``old_shard`` and ``new_shard``."""
        assignments = other.place(self.place(df, key, "old_shard"), key, "new_shard")
        return assignments.where(col("old_shard") != col("new_shard"))

    def write(self, df: DataFrame, path: str, key: Column | str = "doc_id") -> None:
        """Write Parquet to a new ``path``, partitioned by ``shard``. Shards with a hot key are split across tasks."""
        self.place(df, key).hint("rebalance", "shard").write.partitionBy(
            "shard"
        ).parquet(path)


def _slot_preferences(shard: int, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. ``size`` is prime, so any stride visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    start = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return (slot % size for slot in itertools.count(start, stride))


def _populate_table(weights: Mapping[int, float], size: int) -> list[int]:
    """Fill the table by weighted round-robin, giving each shard in turn its most preferred free slot."""
    owners: dict[int, int] = {}
    preferences = {shard: _slot_preferences(shard, size) for shard in weights}
    heap = [(0.5 / weight, shard, 0) for shard, weight in weights.items()]
    heapq.heapify(heap)
    while len(owners) < size:
        _, shard, n_assigned = heap[0]
        owners[next(slot for slot in preferences[shard] if slot not in owners)] = shard
        heapq.heapreplace(
            heap, ((n_assigned + 1.5) / weights[shard], shard, n_assigned + 1)
        )
    return [owners[slot] for slot in range(size)]
