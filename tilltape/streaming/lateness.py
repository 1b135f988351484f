"""Event-time handling for streams: late record detection and result finalization."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tilltape.functions.times import LATENESS, to_micros, micros_between
from tilltape.operators.changelog import null_safe_semi_join
from tilltape.sources.stores import BatchMetadataStore, SnapshotTable
from tilltape.streaming.job import BatchHandler, StreamJob
from tilltape.workspace import cached, materialize


def invalid_timestamp_reason(
    event_time_column: str, tolerance: timedelta = LATENESS
) -> Column:
    """Return the reason a record's event time is invalid relative to its arrival time, or null if it is valid.

    The result depends only on the record itself, so it is independent of batch boundaries.
    """
    lag = micros_between(event_time_column, "arrived_at")
    return (
        when(lag.isNull(), "undated")
        .when(lag > to_micros(tolerance), "too_late")
        .when(lag < -to_micros(tolerance), "too_early")
    )


def set_aside(df: DataFrame) -> DataFrame:
    """Return ``seq`` and ``reason`` for the rows that have an exclusion reason."""
    return df.where(col("reason").isNotNull()).select("seq", "reason")


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have no exclusion ``reason``."""
    return df.where(col("reason").isNull()).drop("reason")


def get_active_entries(log_df: DataFrame) -> DataFrame:
    """Return the log entries that have not been retracted by a later ``withdrawn`` entry."""
    data_columns = log_df.drop("withdrawn").columns
    net_count = F.sum(when(col("withdrawn"), -1).otherwise(1)).alias("_balance")
    return (
        log_df.groupBy(data_columns)
        .agg(net_count)
        .where(col("_balance") > 0)
        .select(data_columns)
    )


class PendingResultBuffer:
    """Buffers results that later records can still change until they can be finalized.

    Stream time is the arrival time of the record with the highest ``seq`` so far. A result can merge with records
    that share its key up to ``reach`` after its end, and on-time records are within ``tolerance`` of stream time. A
    result is therefore finalized when stream time is more than ``reach + tolerance`` past its end. It then moves
    from the ``pending`` table to the ``settled`` log.

    Stream time can move backwards, e.g. after a record with a far-future timestamp. New results are then buffered as
    usual. Finalized results within ``reach`` of new records are recomputed, and any that change are retracted with a
    ``withdrawn`` log entry. Each batch commits under twice its batch ID, which reserves odd IDs for ``close``.

    ``on_settled`` is called with the appended entries and their commit ID, so it does not need to read them back.
    """

    def __init__(
        self,
        job: StreamJob,
        schema: str,
        keys: Sequence[str],
        interval_columns: tuple[str, str],
        reach: timedelta,
        tolerance: timedelta,
        on_settled: BatchHandler | None = None,
    ):
        self.job = job
        self.keys = keys
        self.start, self.end = interval_columns
        self.reach = to_micros(reach)
        self.tolerance = to_micros(tolerance)
        self.pending = SnapshotTable(job.spark, job.path("pending"), schema)
        self.settled = job.log("settled")
        self.on_settled = on_settled
        self._progress = BatchMetadataStore(job.spark, f"{job.checkpoint}/clock")

    def advance(
        self,
        batch_df: DataFrame,
        valid_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a micro-batch into the buffer and emit the results that can be finalized.

        All records in ``batch_df`` count towards stream time. ``valid_df`` holds the records to merge, in the result
        schema. ``merge`` must handle both new records and existing results.
        """
        commit_id = 2 * batch_id
        latest_position = list(
            batch_df.agg(F.max("seq"), max_by(unix_micros("arrived_at"), "seq")).first()
        )
        previous_state = self._progress.read(before=commit_id) or {
            "newest": latest_position,
            "settled_until": None,
        }
        seq, stream_time = max(latest_position, previous_state["newest"])
        is_final = unix_micros(self.end) + self.reach + self.tolerance < lit(
            stream_time
        )

        pending = self._pending(commit_id)
        reopened = self._within_reach(
            valid_df, commit_id, previous_state["settled_until"]
        )
        merge_input = valid_df.select(pending.columns).union(pending).union(reopened)
        with cached(merge(merge_input).select(pending.columns)) as merged:
            unemitted = _anti_join(merged, reopened)
            retractions = _anti_join(reopened, merged)
            max_final_end = F.max(when(is_final, unix_micros(self.end)))
            settled_until = merged.agg(
                greatest(max_final_end, lit(previous_state["settled_until"]))
            ).first()[0]
            self.job.together(
                lambda: self._settle(
                    _to_log_entries(unemitted.where(is_final)).union(
                        _to_log_entries(retractions, True)
                    ),
                    commit_id,
                ),
                lambda: self.pending.replace(unemitted.where(~is_final), commit_id),
            )
        if seq is not None:
            self._progress.write(
                {"newest": [seq, stream_time], "settled_until": settled_until},
                commit_id,
            )

    def close(self) -> None:
        """Finalize all pending results at the end of the stream. They can still be retracted if it resumes."""
        for commit_id in self.pending.batches()[-1:]:
            self._settle(_to_log_entries(self.pending.read()), commit_id + 1)

    def _settle(self, entries: DataFrame, commit_id: int) -> None:
        self.settled.append(entries, commit_id)
        if self.on_settled:
            self.on_settled(entries, commit_id)

    def _pending(self, commit_id: int) -> DataFrame:
        was_closed = any(
            last_id % 2 for last_id in self.settled.batches(before=commit_id)[-1:]
        )
        return self.pending.read(before=0 if was_closed else commit_id)

    def _within_reach(
        self, valid_df: DataFrame, commit_id: int, settled_until: int | None
    ) -> DataFrame:
        """Return the finalized results that the new records may change.

        No lookup is needed as long as stream time only increases and the buffer has never been closed.
        """
        empty_df = self.pending.read(before=0)
        prior_ids = self.settled.batches(before=commit_id)
        min_start = (
            valid_df.agg(F.min(unix_micros(self.start))).first()[0]
            if prior_ids
            else None
        )
        if min_start is None:
            return empty_df
        overlaps_settled = (
            settled_until is not None and min_start - self.reach <= settled_until
        )
        if not overlaps_settled and not any(prior_id % 2 for prior_id in prior_ids):
            return empty_df
        candidates = self.settled.read(commit_id).where(
            col(self.end) >= timestamp_micros(lit(min_start - self.reach))
        )
        return materialize(
            get_active_entries(null_safe_semi_join(candidates, valid_df, self.keys))
        )


def _to_log_entries(results: DataFrame, withdrawn: bool = False) -> DataFrame:
    return results.withColumn("withdrawn", lit(withdrawn))


def _anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Anti-join on all columns. The optimizer eliminates the join if either side is known to be empty."""
    right_structs = right_df.select(struct(*left_df.columns).alias("_other"))
    return left_df.join(
        right_structs, struct(*left_df.columns) == col("_other"), "left_anti"
    )
