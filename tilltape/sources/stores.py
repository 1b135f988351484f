"""Idempotent sinks: plain Parquet directories written one batch at a time.

Each batch is written to a hidden staging path and then renamed to ``batch=N``. Commits are therefore
atomic, and rewriting a batch ID, as a restarted job does, is a no-op. Each directory must have a
single writer, on a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tilltape.operators.changelog import latest_per_key, null_safe_semi_join
from tilltape.sources.files import HadoopPath
from tilltape.sources.tables import create_empty_df
from tilltape.workspace import cached

_BATCH_PREFIX = "batch="
_METADATA_FILE = "_table.json"
_SNAPSHOT_PARTITION = "snapshot=current"

# Rows per Parquet page in a keyed table. A lookup with more keys than the pushdown limit scans all pages.
_PAGE_ROWS = 2048
_MAX_PUSHDOWN_VALUES = 512


class BatchFolder:
    """A directory of numbered batches, each committed at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._made_here: dict[int, HadoopPath] = {}

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those below ``before``."""
        names = HadoopPath(self.spark, self.path).children()
        batch_ids = sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def newest_folder(self, before: int | None = None) -> str | None:
        batch_ids = self.batches(before)
        return self.folder(batch_ids[-1]) if batch_ids else None

    def commit(self, batch_id: int, write: Callable[[str], object]) -> None:
        """Call ``write`` with a staging path and commit it as ``batch_id``, unless that batch already exists."""
        target = HadoopPath(self.spark, self.folder(batch_id))
        if target.exists():
            return
        staging = HadoopPath(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        try:
            write(staging.path)
            if target.exists():
                raise FileExistsError(
                    f"another writer has committed {target.path} in the meantime"
                )
        except Exception:
            staging.remove()
            raise
        staging.rename_to(target)
        self._made_here[batch_id] = target

    def discard_own_except(self, retained_ids: Iterable[int]) -> None:
        """Delete the batches written by this instance, except those in ``retained_ids``."""
        for batch_id in self._made_here.keys() - set(retained_ids):
            self._made_here.pop(batch_id).remove()


class AppendLog(BatchFolder):
    """An append-only log. Other jobs can read its directory as a table or as a stream."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.commit(batch_id, df.write.parquet)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the log, optionally only the batches with an ID below ``before``."""
        df = self.read_numbered()
        return (df if before is None else df.where(col("batch") < before)).drop("batch")

    def read_numbered(self) -> DataFrame:
        """Read the log, including the ``batch`` partition column."""
        return self.spark.read.parquet(self.path)


class TextLog(BatchFolder):
    """An append-only text log for people and line-based tools. With ``echo``, lines are also printed."""

    def __init__(self, spark: SparkSession, path: str, echo: bool = False):
        super().__init__(spark, path)
        self.echo = echo

    def append(self, lines: DataFrame, batch_id: int) -> None:
        self.commit(batch_id, lines.write.text)
        if self.echo:
            for (line,) in self.spark.read.text(
                self.folder(batch_id)
            ).toLocalIterator():
                print(f"{line}\n", end="", flush=True)

    def read(self) -> DataFrame:
        return self.spark.read.text(self.path).select(col("value").alias("line"))


class BatchMetadataStore(BatchFolder):
    """A store for a small JSON value that a job persists between batches."""

    def write(self, value: Any, batch_id: int) -> None:
        self.commit(
            batch_id, lambda path: HadoopPath(self.spark, path).write_json(value)
        )
        self.discard_own_except(self.batches()[-2:])

    def read(self, before: int | None = None) -> Any:
        """Return the latest value, optionally prior to batch ``before``, or ``None`` if there is none."""
        path = self.newest_folder(before)
        return path and HadoopPath(self.spark, path).read_json()


class SnapshotTable(BatchFolder):
    """Streaming state stored as a full snapshot per batch."""

    KEPT_SNAPSHOTS = 3

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, df: DataFrame, batch_id: int) -> None:
        self.commit(batch_id, df.write.parquet)
        self.discard_own_except(self.batches()[-self.KEPT_SNAPSHOTS :])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, optionally prior to batch ``before``, or an empty DataFrame if there is none."""
        snapshot_path = self.newest_folder(before)
        if snapshot_path is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(snapshot_path)


class ReplaceableTable:
    """A plain Parquet table whose top-level partitions are replaced on rerun, so readers see no duplicates.

    Unlike an overwrite, a rerun deletes no data. New rows are first committed under ``_loads``. Each partition is
    then swapped in, and the old one is archived under ``_replaced``. The next run completes an interrupted swap.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._loads = BatchFolder(spark, f"{path}/_loads")
        self._replaced = BatchFolder(spark, f"{path}/_replaced")

    def replace_partitions(
        self, df: DataFrame, partition_by: Sequence[str], only: date | None = None
    ) -> None:
        """Replace the partitions present in ``df``. The partition for date ``only`` is replaced even without rows."""

        def write(staging_path: str) -> None:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df.hint("rebalance", *partition_by).write.partitionBy(
                *partition_by
            ).parquet(staging_path)
            if only is not None:
                HadoopPath(
                    self.spark, f"{staging_path}/{partition_by[0]}={only}"
                ).make_folder()

        self._load(write)

    def replace_all(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._load(
            lambda path: df.write.partitionBy(*partition_by).parquet(
                f"{path}/{_SNAPSHOT_PARTITION}"
            )
        )

    def read(self) -> DataFrame:
        if not self._folders_in(self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("snapshot")

    def _load(self, write: Callable[[str], object]) -> None:
        load_id = self._loads.next_batch()
        self._swap_in(load_id - 1)
        self._loads.commit(load_id, write)
        self._swap_in(load_id)

    def _swap_in(self, load_id: int) -> None:
        for partition in self._folders_in(self._loads.folder(load_id)):
            target = HadoopPath(self.spark, f"{self.path}/{partition}")
            if target.exists():
                HadoopPath(self.spark, self._replaced.folder(load_id)).make_folder()
                target.rename_to(
                    HadoopPath(
                        self.spark, f"{self._replaced.folder(load_id)}/{partition}"
                    )
                )
            HadoopPath(
                self.spark, f"{self._loads.folder(load_id)}/{partition}"
            ).rename_to(target)

    def _folders_in(self, path: str) -> list[str]:
        return [name for name in HadoopPath(self.spark, path).children() if "=" in name]


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as the table at ``path``, replacing any previous version, and return the stored rows."""
    table = ReplaceableTable(df.sparkSession, path, df.schema.toDDL())
    table.replace_all(df, partition_by)
    return table.read().select(df.columns)


class KeyedTable(BatchFolder):
    """A merge-on-read table with one current row per key. Each batch stores only the rows that changed.

    The current row is the one from the latest batch, or the one with the greatest ``newest_by`` if given.
    Every 16th batch also compacts the previous 15, every 256th the previous 255, and so on, which keeps
    both read and write amplification low. Files are sorted by a hash of the first key column, so a
    small batch reads only the Parquet pages that contain its keys.
    """

    FOLD = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: str = "_batch",
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.newest_by = newest_by
        self._key_hash = xxhash64(self.keys[0])

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read current rows, or those prior to batch ``before``. ``keys_of`` filters on its leading key columns."""
        batch_ids = self._unfolded(before)
        df = self._load(batch_ids)
        if batch_ids and keys_of is not None:
            hashes = [
                value
                for (value,) in keys_of.select(self._key_hash)
                .distinct()
                .take(_MAX_PUSHDOWN_VALUES + 1)
            ]
            if len(hashes) <= _MAX_PUSHDOWN_VALUES:
                df = df.where(_build_equals_any_predicate("_hash", hashes))
            df = null_safe_semi_join(
                df, keys_of, [key for key in self.keys if key in keys_of.columns]
            )
        if len(batch_ids) > 1:
            df = latest_per_key(df, self.keys, self.newest_by)
        return df.drop("_batch", "_hash")

    @contextmanager
    def touched_by(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the rows stored before ``batch_id`` for the keys in ``df``, cached to avoid repeated reads."""
        existing_df = self.read(batch_id, keys_of=df)
        if not self.batches(batch_id):
            yield existing_df
            return
        with cached(existing_df):
            existing_df.count()
            yield existing_df

    def read_live(self, before: int | None = None) -> DataFrame:
        """Read the current rows of a table with a ``deleted`` flag, excluding tombstones."""
        return self.read(before).where(~col("deleted")).drop("deleted")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes``, which must contain at most one row per key."""
        df = changes.withColumns(
            {"_batch": lit(batch_id).cast("bigint"), "_hash": self._key_hash}
        )
        previous_ids = self._unfolded(batch_id)
        ids_to_compact = [
            previous_id
            for previous_id in previous_ids
            if previous_id > batch_id - self._span(batch_id)
        ]
        if ids_to_compact:
            df = latest_per_key(
                df.unionByName(self._load(ids_to_compact)), self.keys, self.newest_by
            )
        self.commit(batch_id, partial(self._write, df))
        if ids_to_compact:
            self.discard_own_except([*previous_ids, *self._unfolded(None)])

    def accumulate(
        self,
        partials: DataFrame,
        batch_id: int,
        merge_exprs: Mapping[str, Column],
        stored: DataFrame | None = None,
    ) -> None:
        """Merge one partial aggregate per key with that key's stored row, and upsert the result.

        If the rows for these keys have already been read, pass them as ``stored``.
        """
        if not self.batches(batch_id):
            self.upsert(partials, batch_id)
            return
        with cached(partials):
            df = partials.unionByName(
                self.read(batch_id, keys_of=partials) if stored is None else stored
            )
            self.upsert(
                df.groupBy(self.keys).agg(
                    *(expr.alias(name) for name, expr in merge_exprs.items())
                ),
                batch_id,
            )

    def is_new_load(self, load_id: int) -> bool:
        """Return True for the next load and False for one already applied. IDs must be consecutive from 0."""
        expected_id = self.next_batch()
        if not 0 <= load_id <= expected_id:
            raise ValueError(f"{self.path} expects load {expected_id}, not {load_id}")
        return load_id == expected_id

    def _write(self, df: DataFrame, path: str) -> None:
        df.sortWithinPartitions("_hash").write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        ).parquet(path)
        metadata = {
            "schema": " ".join(self.schema.split()),
            "keys": self.keys,
            "newest_by": self.newest_by,
        }
        HadoopPath(self.spark, f"{path}/{_METADATA_FILE}").write_json(metadata)

    def _span(self, batch_id: int) -> int:
        """Return how many batch IDs a batch covers after compaction, up to and including its own."""
        span = 1
        while (batch_id + 1) % (span * self.FOLD) == 0:
            span *= self.FOLD
        return span

    def _unfolded(self, before: int | None) -> list[int]:
        """Return the IDs of batches not yet compacted into a later one, newest first."""
        active_ids: list[int] = []
        for batch_id in reversed(self.batches(before)):
            if not active_ids or batch_id <= active_ids[-1] - self._span(
                active_ids[-1]
            ):
                active_ids.append(batch_id)
        return active_ids

    def _load(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint, _hash bigint"
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.folder, batch_ids))


def _build_equals_any_predicate(column: str, values: Sequence[int]) -> str:
    """Build a balanced OR tree of equality checks. Unlike a long IN list, this lets Parquet skip pages per value."""
    if len(values) < 2:
        return f"{column} = {values[0]}L" if values else "false"
    return f"({_build_equals_any_predicate(column, values[::2])} OR {_build_equals_any_predicate(column, values[1::2])})"


def export_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the current rows of any keyed table, such as ``balances`` or ``prices``."""
    latest_path = BatchFolder(spark, table).newest_folder()
    if (
        latest_path is None
        or not (
            metadata_file := HadoopPath(spark, f"{latest_path}/{_METADATA_FILE}")
        ).exists()
    ):
        raise FileNotFoundError(f"no table is kept by key at {table}")
    keyed_table = KeyedTable(spark, table, **metadata_file.read_json())
    return (
        keyed_table.read_live()
        if "deleted" in keyed_table.read().columns
        else keyed_table.read()
    )
