"""Persist intermediate results to the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tilltape-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint to avoid recomputation in plans that reuse them."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def write_and_reload(rows: DataFrame) -> DataFrame:
    """Truncate lineage in iterative jobs by writing ``rows`` to Parquet and reading them back.

    A checkpoint inherits the optimizer's size estimate, which repeated joins inflate without
    bound. Reloading from Parquet resets the estimate to the actual size.
    """
    path = generate_unique_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
