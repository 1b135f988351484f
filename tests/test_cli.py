"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from tests.support import append_file, collect_tuples
from tilltape import cli
from tilltape.catalog import BATCH_JOBS, STREAM_JOBS
from tilltape.sources.tables import table_path
from tilltape.streaming.ticker import show_ticker

PATH_ARGS = ["--source", "in", "--output", "out", "--checkpoint", "state"]


@pytest.fixture(scope="module")
def parse():
    return cli.build_parser().parse_args


def test_every_job_has_help(parse, capsys):
    for job_fn in (*STREAM_JOBS, *BATCH_JOBS):
        with pytest.raises(SystemExit, match="0"):
            parse([job_fn.__name__.replace("_", "-"), "--help"])
        assert "--output" in capsys.readouterr().out


def test_options_are_parsed_by_parameter_type(parse):
    pairing_args = parse(
        ["pair-purchases", *PATH_ARGS, "--window", "90s", "--flush-interval", "1.5m"]
    )
    assert (pairing_args.window, pairing_args.flush_interval) == (
        timedelta(seconds=90),
    ) * 2
    assert pairing_args.lateness == timedelta(minutes=40)
    assert parse(
        ["route-purchases", *PATH_ARGS, "--departments", "toys", "tea"]
    ).departments == ["toys", "tea"]
    assert parse(["ingest-trades", *PATH_ARGS, "--strict"]).strict
    scoring_args = parse(
        [
            "score-returns",
            "--purchases",
            "in",
            "--runs",
            "runs",
            "--cutoff",
            "2024-04-01",
        ]
    )
    assert scoring_args.cutoff == datetime(2024, 4, 1, tzinfo=UTC)


def test_invalid_duration_reports_error(parse, capsys):
    with pytest.raises(SystemExit):
        parse(["pair-purchases", *PATH_ARGS, "--window", "soon"])
    assert "not a duration" in capsys.readouterr().err


def test_batch_job_reads_streaming_job_output(spark, parse, small_data, tmp_path):
    path_args = ["--output", f"{tmp_path}/trades", "--checkpoint", f"{tmp_path}/state"]
    cli.run(
        spark,
        parse(
            [
                "ingest-trades",
                "--source",
                table_path(small_data, "trade_log"),
                *path_args,
            ]
        ),
    )
    ranking_args = [
        "rank-symbols",
        "--trades",
        f"{tmp_path}/trades/accepted",
        "--output",
        f"{tmp_path}/boards",
    ]
    cli.run(spark, parse([*ranking_args, "--size", "2"]))

    assert set(collect_tuples(spark.read.parquet(f"{tmp_path}/boards"), "place")) == {
        (1,),
        (2,),
    }


def test_rerun_does_not_duplicate_rows_downstream(spark, parse, tmp_path):
    append_file(f"{tmp_path}/in", "purchases", [{"price": 1.0}, {"price": 2.0}])
    for _ in range(2):
        cli.run(
            spark,
            parse(
                [
                    "mask-cards",
                    "--purchases",
                    f"{tmp_path}/in",
                    "--output",
                    f"{tmp_path}/masked",
                ]
            ),
        )
    cli.run(
        spark,
        parse(
            [
                "to-patterns",
                "--purchases",
                f"{tmp_path}/masked",
                "--output",
                f"{tmp_path}/patterns",
            ]
        ),
    )

    assert collect_tuples(spark.read.parquet(f"{tmp_path}/patterns"), "seq") == [
        (1,),
        (2,),
    ]


def test_export_table_writes_snapshot_of_keyed_table(spark, parse, job, tmp_path):
    for batch in (
        [(1, "A", '{"price":1}'), (2, "B", '{"price":2}')],
        [(3, "A", '{"price":3}'), (4, "B", None)],
    ):
        quotes = [
            {"feed": "table", "seq": seq, "msg_key": key, "payload": payload}
            for seq, key, payload in batch
        ]
        append_file(job.source, "tick_log", quotes)
        show_ticker(job)

    cli.run(
        spark,
        parse(
            [
                "export-table",
                "--table",
                job.path("prices"),
                "--output",
                f"{tmp_path}/now",
            ]
        ),
    )

    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/now"), "msg_key", "price"
    ) == [("A", 3.0)]
    with pytest.raises(FileNotFoundError, match="no table is kept by key"):
        cli.run(spark, parse(["export-table", "--table", job.path("ticks")]))
