"""Tests for the corpus query CLI."""

from __future__ import annotations

import pytest

from tilltape.llm.__main__ import parse_args, run


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_args(["--help"])
    assert "near-duplicate-groups" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, small_data, tmp_path):
    run(
        spark,
        parse_args(
            ["document-shards", "--data", small_data, "--output", str(tmp_path)]
        ),
    )
    assert spark.read.parquet(str(tmp_path)).select("doc_id", "shard").count() == 200
