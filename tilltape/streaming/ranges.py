"""Process new log records in ascending, size-bounded ``seq`` ranges."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tilltape.sources.stores import BatchMetadataStore
from tilltape.sources.tables import create_empty_df

# Split points are approximate, so a range may exceed max_rows by about twice this fraction.
_SPLIT_RELATIVE_ERROR = 0.01


class OutOfOrderBatchError(RuntimeError):
    """Raised when an order-sensitive job receives records at or below the last processed ``seq``."""


def positions(log: DataFrame) -> DataFrame:
    """Return each record's ``seq`` and source ``file``."""
    return log.select("seq", col("_metadata.file_path").alias("file"))


class SeqRangeBatcher:
    """Split each trigger's input into numbered batches of at most roughly ``max_rows`` records.

    Each range is saved to ``progress`` before it is yielded. After a crash, the last saved range is replayed
    with its original batch ID, and earlier ranges are skipped.
    """

    def __init__(
        self, progress: BatchMetadataStore, schema: str, max_rows: int, strict: bool
    ):
        self.progress = progress
        self.schema = schema
        self.max_rows = max_rows
        self.strict = strict

    def batches(
        self, new_positions: DataFrame, trigger_id: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(batch_id, records)`` for each pending batch, given the trigger's ``positions`` output."""
        spark = new_positions.sparkSession
        # Safe to collect: there is one row per file, and the stream already holds the file listing.
        aggregations = (
            count("*").alias("rows"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
        file_stats = new_positions.groupBy("file").agg(*aggregations).collect()
        if not file_stats:
            if trigger_id == 0:
                yield 0, create_empty_df(spark, self.schema)
            return

        def read_range(first_seq: int, last_seq: int) -> DataFrame:
            paths = [
                _to_glob_escaped_path(stats.file)
                for stats in file_stats
                if stats.first <= last_seq and first_seq <= stats.last
            ]
            return (
                spark.read.schema(self.schema)
                .parquet(*paths)
                .where(col("seq").between(first_seq, last_seq))
            )

        saved_range = self.progress.read()
        batch_id = max(self.progress.next_batch(), trigger_id)
        first_seq = min(stats.first for stats in file_stats)
        if saved_range and saved_range["trigger"] == trigger_id:
            yield batch_id - 1, read_range(saved_range["first"], saved_range["last"])
            first_seq = saved_range["last"] + 1
        elif saved_range and self.strict and first_seq <= saved_range["last"]:
            raise OutOfOrderBatchError(
                f"batch {batch_id} starts at seq {first_seq}, but seq {saved_range['last']} is already done"
            )

        for last_seq in self._ends(
            new_positions,
            [stats for stats in file_stats if stats.last >= first_seq],
            first_seq,
        ):
            self.progress.write(
                {"trigger": trigger_id, "first": first_seq, "last": last_seq}, batch_id
            )
            yield batch_id, read_range(first_seq, last_seq)
            batch_id, first_seq = batch_id + 1, last_seq + 1

    def _ends(
        self, new_positions: DataFrame, file_stats: Sequence[Row], first_seq: int
    ) -> list[int]:
        """Return the inclusive upper bound of each ``seq`` range, starting from ``first_seq``."""
        if not file_stats:
            return []
        num_ranges = -(-sum(stats.rows for stats in file_stats) // self.max_rows)
        probabilities = [i / num_ranges for i in range(1, num_ranges)]
        split_points = probabilities and new_positions.where(
            col("seq") >= first_seq
        ).approxQuantile("seq", probabilities, _SPLIT_RELATIVE_ERROR / num_ranges)
        last_seq = max(stats.last for stats in file_stats)
        return [
            *sorted(
                {int(point) for point in split_points if first_seq <= point < last_seq}
            ),
            last_seq,
        ]


def _to_glob_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
