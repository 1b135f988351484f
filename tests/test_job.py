"""Test streaming job start positions, checkpoint recovery, batch limits and follow mode."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_file,
    append_interleaved,
    configured,
    power_cuts,
    collect_tuples,
)
from tilltape.settings import BATCH_BYTES, BATCH_ROWS
from tilltape.streaming.job import EARLIEST, LATEST, StreamJob
from tilltape.streaming.leaderboard import publish_leaderboards
from tilltape.streaming.prices import smooth_prices
from tilltape.streaming.relay import consume_quotes, relay_uppercase
from tilltape.streaming.retail_routing import watch_routes
from tilltape.streaming.ticker import push_live_prices, show_ticker
from tilltape.workspace import SHARED_FOLDER_SETTING, generate_unique_path


def append_text_record(job: StreamJob, seq: int, body: str | None) -> None:
    append_file(job.source, "text_log", [{"seq": seq, "body": body}])


def test_consumers_use_start_position_then_resume_from_checkpoint(job):
    def consume(name: str, start: str) -> list[int]:
        consume_quotes(replace(job, start=start), name)
        return [
            seq for (seq,) in collect_tuples(job.log(f"{name}/records").read(), "seq")
        ]

    append_file(job.source, "tick_log", [{"seq": 1}, {"seq": 2}])
    assert (consume("old", EARLIEST), consume("new", LATEST)) == ([1, 2], [])

    append_file(job.source, "tick_log", [{"seq": 3}])
    assert (consume("old", LATEST), consume("new", EARLIEST)) == ([1, 2, 3], [3])


def test_follow_mode_processes_new_files_and_logs_row_counts(job, caplog):
    caplog.set_level(logging.INFO, "tilltape")
    (query,) = relay_uppercase(
        replace(job, follow=True, flush_interval=timedelta(milliseconds=50))
    )
    try:
        for seq, body in enumerate(["straße", None]):
            append_text_record(job, seq, body)
            query.processAllAvailable()
    finally:
        query.stop()

    assert collect_tuples(job.log("messages").read(), "seq", "body") == [(0, "STRASSE")]
    assert collect_tuples(job.log("quarantine").read()) == [(1, "null_body")]
    assert {"batch 0: 1 rows to messages", "batch 1: 1 rows to quarantine"} <= set(
        caplog.messages
    )


def test_backlog_is_processed_in_bounded_batches(spark, job):
    for seq in range(3):
        append_text_record(job, seq, "a")
    with configured(spark, {BATCH_BYTES.setting: 1}):
        relay_uppercase(job)

    assert job.log("messages").batches() == [0, 1, 2]
    assert collect_tuples(job.log("messages").read(), "seq") == [(0,), (1,), (2,)]


def test_ordered_job_sorts_backlog_but_rejects_late_records(job):
    def append_tick(seq: int) -> None:
        append_file(job.source, "ticks", [{"seq": seq, "symbol": "A", "price": 1.0}])

    append_tick(7)
    append_tick(5)
    smooth_prices(job)
    append_tick(6)
    with pytest.raises(
        StreamingQueryException, match="starts at seq 6, but seq 7 is already done"
    ):
        smooth_prices(job)

    assert collect_tuples(job.log("smoothed").read(), "seq", "ticks_seen") == [
        (5, 1),
        (7, 2),
    ]


def test_batch_ranges_of_interleaved_files_persist_after_crash_and_limit_change(
    spark, job
):
    ticks = [
        {"seq": 2**60 + seq, "symbol": "A", "price": 1.0}
        for seq in range(0, 9000, 1000)
    ]
    append_interleaved(f"{job.source}/an odd [name], 100%+{{x}}", "ticks", ticks)
    with configured(spark, {BATCH_ROWS.setting: 2}), power_cuts(
        from_batch=1
    ) as failing_outputs:
        failing_outputs.add(job.output)
        with pytest.raises(StreamingQueryException, match="pulled the plug"):
            smooth_prices(replace(job, max_files_per_batch=1))

    smooth_prices(job)

    batched_rows = collect_tuples(
        job.log("smoothed").read_numbered(), "seq", "ticks_seen", "batch"
    )
    assert [row[1:] for row in batched_rows] == list(
        enumerate([0, 0, 1, 1, 2, 2, 2, 2, 2], 1)
    )


def test_ordered_job_can_start_from_latest(job):
    for seq in (1, 2):
        append_file(job.source, "ticks", [{"seq": seq, "symbol": "A", "price": 1.0}])
        smooth_prices(replace(job, start=LATEST))

    assert collect_tuples(job.log("smoothed").read(), "seq", "ticks_seen") == [(2, 1)]


@pytest.mark.parametrize(
    ("run", "seconds"),
    [(publish_leaderboards, 10), (show_ticker, 15), (push_live_prices, 15)],
)
def test_follow_mode_uses_job_specific_trigger_interval(job, run, seconds):
    (query,) = run(replace(job, follow=True))
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 1000 * seconds
    finally:
        query.stop()


def test_state_partitions_apply_per_job_and_leave_session_conf_unchanged(spark, job):
    append_file(job.source, "purchases", [{}])
    original_conf = spark.conf.getAll

    _, count_query = watch_routes(replace(job, state_partitions=2))

    assert count_query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


def test_new_checkpoint_cannot_reuse_existing_output(job, tmp_path):
    append_text_record(job, 1, "a")
    relay_uppercase(job)
    with pytest.raises(ValueError, match="is in use"):
        relay_uppercase(replace(job, checkpoint=str(tmp_path / "another")))


def test_rejects_invalid_start_position(job):
    with pytest.raises(ValueError, match="start must be"):
        replace(job, start="yesterday")


def test_temp_paths_use_configured_directory(spark):
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert generate_unique_path(spark, "step").startswith(base_dir)


def test_cluster_requires_shared_directory():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        generate_unique_path(cluster_session, "step")
