"""Run Structured Streaming queries over a log of Parquet files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum, auto
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tilltape.functions.times import to_interval_string
from tilltape.settings import BATCH_BYTES, BATCH_ROWS, overriding
from tilltape.sources.files import HadoopPath
from tilltape.sources.stores import TextLog, AppendLog, BatchMetadataStore
from tilltape.sources.tables import SCHEMAS, table_path
from tilltape.streaming.ranges import SeqRangeBatcher, positions
from tilltape.workspace import cached, generate_unique_path

logger = logging.getLogger(__name__)

EARLIEST = "earliest"
LATEST = "latest"

BatchHandler = Callable[[DataFrame, int], None]

_STREAM_SETTINGS = {
    # Caches last for one batch, so compression costs more than it saves, and small caches need few partitions.
    "spark.sql.inMemoryColumnarStorage.compressed": False,
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    # No flow emits rows on a watermark advance alone, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": False,
    # A batch directory only becomes visible once it is complete, so _SUCCESS markers are redundant.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

# Dead-letter outputs, where jobs write rejected records.
_REJECT_OUTPUTS = {"quarantine", "rejects"}


class RejectedRecordsError(ValueError):
    """Raised when a job in strict mode encounters rejected records."""


class OrderingRequirement(Enum):
    """The ordering guarantee that a flow requires across batches."""

    # No ordering. A large backlog is processed in batches of whole files.
    ANY = auto()
    # Available records are processed in ascending ``seq`` ranges, regardless of file layout.
    ROUGH = auto()
    # Like ROUGH, but the job fails if a record arrives after one with a higher ``seq`` has been processed.
    STRICT = auto()


@dataclass(frozen=True)
class Flow:
    """Definition of a single streaming query within a job."""

    name: str
    # Applied to the stream, or to each range of an ordered flow. Only the columns it selects are read from the log.
    prepare: Callable[[DataFrame], DataFrame]
    # Called with each micro-batch and its batch ID. An interrupted batch is replayed.
    handle: BatchHandler
    # Output mode, set only if ``prepare`` uses Spark's state store: "append", "update" or "complete".
    state_output: str | None = None
    # Whether to cache and materialize the batch first. Required if ``handle`` reads it more than once,
    # and for stateful queries, whose state must advance even when ``handle`` skips a committed batch.
    shared: bool = True
    order: OrderingRequirement = OrderingRequirement.ANY


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's source, output and checkpoint locations, trigger settings and batch limits."""

    spark: SparkSession
    source: str
    output: str
    checkpoint: str
    # Starting position if the checkpoint has none. If unset, the job's default applies.
    start: str | None = None
    # Keep polling for new files instead of stopping once all available data is processed.
    follow: bool = False
    # Trigger interval in follow mode. If unset, the job's default applies.
    flush_interval: timedelta | None = None
    # Batch size limit for jobs with no ordering requirement.
    max_files_per_batch: int | None = None
    # Batch size limit for jobs that read a topic, or a log in ``seq`` order. Defaults to the session's limit.
    max_rows_per_batch: int | None = None
    # Number of state store partitions, which cannot change after the first run. Defaults to one per core.
    state_partitions: int | None = None
    # Fail a batch with rejected records before any of it is written, instead of quarantining them.
    strict: bool = False
    # Also print the job's text outputs to stdout.
    console: bool = False

    def __post_init__(self) -> None:
        if self.start not in (None, EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r} or {LATEST!r}, not {self.start!r}"
            )

    @classmethod
    def over_table(cls, spark: SparkSession, data_dir: str, table: str) -> StreamJob:
        """Create a job that processes an entire table into new directories under the shared directory."""
        job_dir = generate_unique_path(spark, table)
        return cls(
            spark,
            table_path(data_dir, table),
            f"{job_dir}/output",
            f"{job_dir}/checkpoint",
            EARLIEST,
        )

    @property
    def batch_rows(self) -> int:
        return self.max_rows_per_batch or BATCH_ROWS.of(self.spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output}/{name}"

    def log(self, name: str) -> AppendLog:
        return AppendLog(self.spark, self.path(name))

    def lines(self, name: str) -> TextLog:
        return TextLog(self.spark, self.path(name), self.console)

    def append(
        self,
        batch: int,
        outputs: Mapping[str, DataFrame],
        *other_writes: Callable[[], None],
    ) -> None:
        """Append each DataFrame to its named log and run ``other_writes``, all concurrently."""
        for name in _REJECT_OUTPUTS.intersection(outputs):
            if self.strict and (first := outputs[name].orderBy("seq").first()):
                raise RejectedRecordsError(
                    f"{outputs[name].count()} rejected, first seq {first.seq} as {first.reason}"
                )
        appends = [
            partial(self._append, name, rows, batch) for name, rows in outputs.items()
        ]
        self.together(*other_writes, *appends)

    def together(self, *writes: Callable[[], None]) -> None:
        """Run independent Spark actions concurrently, waiting for all of them before raising any failure."""
        with ThreadPoolExecutor(len(writes)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]
        for future in futures:
            future.result()

    def copying(self, name: str, prepare: Callable[[DataFrame], DataFrame]) -> Flow:
        """Create a flow that appends the result of ``prepare`` to a single log."""
        return Flow(
            name,
            prepare,
            lambda rows, batch: self._append(name, rows, batch),
            shared=False,
        )

    def fanning_out(
        self,
        name: str,
        prepare: Callable[[DataFrame], DataFrame],
        build_outputs: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> Flow:
        """Create a flow that prepares each batch once and fans it out to multiple logs."""
        return Flow(
            name, prepare, lambda rows, batch: self.append(batch, build_outputs(rows))
        )

    def open(
        self, schema: str, in_any_order: bool = False, **options: object
    ) -> DataFrame:
        """Open the source as a stream. Each trigger reads all new files unless ``in_any_order`` is set."""
        # By default, Spark silently skips new files that are more than a week older than the newest one.
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge="36500d", **options
        )
        if in_any_order and self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        elif in_any_order:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.of(self.spark))
        if not HadoopPath(self.spark, self.source).is_file():
            return reader.parquet(self.source)
        # The file stream source only accepts directories and globs, so express a single file as a glob.
        parent_dir, separator, filename = self.source.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{filename}}}")

    def run(
        self,
        table: str,
        *flows: Flow,
        start: str = EARLIEST,
        flush_interval: timedelta = timedelta(0),
    ) -> list[StreamingQuery]:
        """Run the flows over the source, using the schema of ``table``.

        Blocks until all available data is processed, or returns the running queries immediately if ``follow`` is set.
        """
        self._refuse_foreign_output()
        in_any_order = all(flow.order is OrderingRequirement.ANY for flow in flows)
        source = self.open(SCHEMAS[table], in_any_order, recursiveFileLookup=True)
        flows = [
            (
                flow
                if flow.order is OrderingRequirement.ANY
                else self._in_ranges(flow, table)
            )
            for flow in flows
        ]
        init_marker = HadoopPath(self.spark, f"{self.checkpoint}/positioned")
        if not init_marker.exists():
            if (self.start or start) == LATEST:
                # ``seq`` is never null, so this skips the existing files while reading only their Parquet footers.
                _await_and_stop(
                    [
                        self._start(flow, source.where(col("seq").isNull()), None)
                        for flow in flows
                    ]
                )
            init_marker.make_folder()
        return self.run_on(source, *flows, flush_interval=flush_interval)

    def run_watermarked(
        self, table: str, preprocess: Callable[[DataFrame], DataFrame], flow: Flow
    ) -> list[StreamingQuery]:
        """Like ``run``, but for a flow that uses Spark's state store and requires input in ``seq`` order.

        Each range is passed through ``preprocess`` into a staging log in the checkpoint, which the flow then reads.
        """
        staging_log = AppendLog(self.spark, f"{self.checkpoint}/{flow.name}-input")
        consumer = replace(self, source=staging_log.path, follow=False)

        def stage_and_process(rows: DataFrame, batch: int) -> None:
            staging_log.append(rows, batch)
            consumer.run_on(
                consumer.open(rows.schema.toDDL(), recursiveFileLookup=True), flow
            )

        return self.run(
            table,
            Flow(
                f"{flow.name}-feed",
                preprocess,
                stage_and_process,
                shared=False,
                order=OrderingRequirement.ROUGH,
            ),
        )

    def run_on(
        self, stream: DataFrame, *flows: Flow, flush_interval: timedelta = timedelta(0)
    ) -> list[StreamingQuery]:
        """Like ``run``, but over a streaming DataFrame supplied by the caller."""
        self._refuse_foreign_output()
        interval = (
            flush_interval if self.flush_interval is None else self.flush_interval
        )
        queries = [
            self._start(flow, stream, interval if self.follow else None)
            for flow in flows
        ]
        if not self.follow:
            _await_and_stop(queries)
        return queries

    def _append(self, name: str, rows: DataFrame, batch: int) -> None:
        def write_and_log_count(path: str) -> None:
            observation = Observation()
            rows.observe(observation, count("*").alias("rows")).write.parquet(path)
            logger.info("batch %d: %d rows to %s", batch, observation.get["rows"], name)

        self.log(name).commit(
            batch,
            (
                write_and_log_count
                if logger.isEnabledFor(logging.INFO)
                else rows.write.parquet
            ),
        )

    def _in_ranges(self, flow: Flow, table: str) -> Flow:
        """Wrap ``flow`` to process ascending ``seq`` ranges, using the stream only to discover new records."""
        progress = BatchMetadataStore(
            self.spark, f"{self.checkpoint}/{flow.name}-ranges"
        )
        batcher = SeqRangeBatcher(
            progress,
            SCHEMAS[table],
            self.batch_rows,
            flow.order is OrderingRequirement.STRICT,
        )

        def process_ranges(new_positions: DataFrame, trigger_id: int) -> None:
            for batch, records in batcher.batches(new_positions, trigger_id):
                _handle_batch(flow, flow.prepare(records), batch)

        return Flow(flow.name, positions, process_ranges, shared=False)

    def _refuse_foreign_output(self) -> None:
        """Reject existing output with a new checkpoint: batch IDs restart at 0, so sinks would skip them as replays."""
        if (
            HadoopPath(self.spark, self.output).children()
            and not HadoopPath(self.spark, self.checkpoint).children()
        ):
            raise ValueError(
                f"{self.output} is in use, but {self.checkpoint} holds no position for it"
            )

    def _start(
        self, flow: Flow, stream: DataFrame, interval: timedelta | None
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": to_interval_string(interval)}
        )
        writer = (
            flow.prepare(stream)
            .writeStream.outputMode(flow.state_output or "append")
            .option("checkpointLocation", f"{self.checkpoint}/{flow.name}")
            .foreachBatch(partial(_handle_batch, flow))
            .trigger(**trigger)
        )
        settings = dict(_STREAM_SETTINGS)
        if flow.state_output:
            # Spark never coalesces state partitions, and each one costs a task and several files per batch.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = (
                self.state_partitions or num_cores
            )
        # A query copies the session configuration when it starts.
        with overriding(self.spark, settings):
            return writer.start()


def _handle_batch(flow: Flow, rows: DataFrame, batch: int) -> None:
    if not flow.shared:
        flow.handle(rows, batch)
        return
    with cached(rows):
        # count() materializes the cache so that concurrent writers don't each recompute the batch. The first
        # batch is processed even when empty, to create the outputs.
        if rows.count() or batch == 0:
            flow.handle(rows, batch)


def _await_and_stop(queries: list[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
