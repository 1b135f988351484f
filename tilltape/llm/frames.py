"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, struct, xxhash64

from tilltape.settings import overriding
from tilltape.workspace import write_and_reload

_STEP_SETTINGS = {
    # Free executor disk space: shuffle files are not needed once a step's table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # Limit off-heap memory use: each Arrow batch is copied several times during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    # Keep batches small, since one row may contain an entire book or all of its shingles.
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a step as a table in the shared directory for downstream steps and retries to read."""
    with overriding(rows.sparkSession, _STEP_SETTINGS):
        return write_and_reload(rows)


def step_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the step settings, for a read-only pass over a materialized table."""
    return overriding(spark, _STEP_SETTINGS)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_key(*content_cols: str) -> Column:
    """Build a non-null key whose content hash distinguishes documents with a null or duplicate ``doc_id``."""
    return struct(
        col("doc_id").alias("doc_id"),
        xxhash64(*map(xxhash64, content_cols)).alias("content"),
    )


def integer_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for large numbers, unlike rounding the result of ``/``."""
    return call_function("div", dividend, lit(divisor))


def force_shuffle(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before a join on its grouping key. Spark handles skew only if both sides are shuffled."""
    return aggregated_df.hint("rebalance")
