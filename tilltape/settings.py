"""Size thresholds used to select execution strategies and limit batch sizes."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_OVERRIDE_LOCK = threading.Lock()


@dataclass(frozen=True)
class IntSetting:
    """An integer setting whose default can be overridden in the Spark config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Skew threshold: a key with at most this many rows is never split across tasks.
KEY_ROWS = IntSetting("spark.tilltape.keyRows", 25_000)

# Skew threshold for either side of a many-to-many join, whose cost is the product of the two sides.
JOIN_KEY_ROWS = IntSetting("spark.tilltape.joinKeyRows", 4_000)

# A lookup table is broadcast only if its measured size is within this limit.
BROADCAST_BYTES = IntSetting("spark.tilltape.broadcastBytes", 32 * 1024 * 1024)

# Maximum input size per micro-batch for jobs that can process log files in any order.
BATCH_BYTES = IntSetting("spark.tilltape.batchBytes", 256 * 1024**3)

# Approximate maximum number of records per batch for jobs that process their log in ``seq`` order.
BATCH_ROWS = IntSetting("spark.tilltape.batchRows", 100_000_000)

# Approximate maximum number of graph edges that one task holds in memory at a time.
TASK_EDGES = IntSetting("spark.tilltape.taskEdges", 1_000_000)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings. Holds a process-wide lock, so keep the block short."""
    with _OVERRIDE_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
