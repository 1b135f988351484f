"""Shared test helpers for building small tables, appending to logs, and comparing results."""

from __future__ import annotations

import itertools
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from tilltape import settings
from tilltape.sources.stores import BatchFolder
from tilltape.sources.tables import SCHEMAS, table_path
from tilltape.streaming.job import StreamJob

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)

# Limits low enough for a few hundred rows to exercise hot keys, non-broadcast joins and multi-partition graphs.
TINY_LIMITS = {
    settings.KEY_ROWS.setting: 7,
    settings.JOIN_KEY_ROWS.setting: 3,
    settings.BROADCAST_BYTES.setting: 0,
    settings.TASK_EDGES.setting: 60,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema.

    By default, ``seq`` counts from 1, ``arrived_at`` is ``NOON``, and other omitted columns are null.
    """
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    records = [
        {"seq": seq, "arrived_at": NOON, **row} for seq, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_table(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    pq.write_table(
        make_arrow_table(table_name, rows), table_path(str(data_dir), table_name)
    )


def load_table(data_dir: str, table_name: str) -> list[dict]:
    """Read a log table's rows in arrival (``seq``) order."""
    return pq.read_table(table_path(data_dir, table_name)).sort_by("seq").to_pylist()


def append_file(log_dir: str, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add one Parquet file to a log directory."""
    Path(log_dir).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), f"{log_dir}/_{filename}")
    Path(log_dir, f"_{filename}").rename(Path(log_dir, filename))


def append_interleaved(log_dir: str, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows out of order as two files: odd-indexed rows first, then even-indexed rows."""
    for offset in (1, 0):
        append_file(log_dir, table_name, rows[offset::2])


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Set Spark config values and unset them on exit. Previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def run_queries_concurrently(
    request: pytest.FixtureRequest, run_query: Callable[[Callable], DataFrame]
) -> dict[Callable, Future]:
    """Run the ``query`` of each selected test that uses the calling fixture, returning a future of its rows.

    A single small query leaves most cores idle, so this is several times faster than running them sequentially.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        queries = [test.callspec.params["query"] for test in tests]
        return {
            query: pool.submit(lambda q: collect_dicts(run_query(q)), query)
            for query in queries
        }


@contextmanager
def power_cuts(from_batch: int = 0) -> Iterator[set[str]]:
    """Inject job failures for the output directories added to the yielded set.

    Starting at ``from_batch``, the first commit under each directory completes and then raises
    ``OSError``. Later commits raise without writing.
    """
    original_commit = BatchFolder.commit
    failing_dirs = set()
    attempts = defaultdict(itertools.count)

    def commit_with_failure(
        folder: BatchFolder, batch_id: int, write: Callable[[str], object]
    ) -> None:
        output_dir = next(
            (
                parent
                for parent in Path(folder.path).parents
                if str(parent) in failing_dirs
            ),
            None,
        )
        should_succeed = output_dir is None or batch_id < from_batch
        if should_succeed or next(attempts[output_dir]) == 0:
            original_commit(folder, batch_id, write)
        if not should_succeed:
            raise OSError("the test pulled the plug")

    with mock.patch.object(BatchFolder, "commit", commit_with_failure):
        yield failing_dirs


def make_stream_job(spark: SparkSession, base_dir: Path) -> StreamJob:
    """Create a streaming job with an empty source log under ``base_dir``."""
    (base_dir / "log").mkdir(parents=True)
    return StreamJob(
        spark,
        *(str(base_dir / name) for name in ("log", "output", "checkpoint")),
        state_partitions=3,
    )


def name_of(function: Callable) -> str:
    return function.__name__


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input. Inputs must be tuples if the schema has multiple columns."""
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [row["value"] for row in collect_dicts(df.select(expression.alias("value")))]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(values: Sequence) -> list:
    """Build a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in values
    ]
    return [
        *exact_keys,
        *(f"{value:.6g}" for value in values if isinstance(value, float)),
    ]


def _is_same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    columns = list(actual[0])
    assert set(columns) == set(
        expected[0]
    ), f"columns {columns} instead of {list(expected[0])}"
    sorted_rows = [
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_is_same, actual_row, expected_row)
        ), f"{columns}: {actual_row} instead of {expected_row}"
