"""Test that each streaming query matches its reference SQL regardless of batch boundaries, restarts and crashes."""

from __future__ import annotations

import threading
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TINY_LIMITS,
    append_file,
    append_interleaved,
    assert_same_rows,
    configured,
    load_table,
    name_of,
    make_stream_job,
    power_cuts,
    run_sql,
    run_queries_concurrently,
)
from tilltape.statements import load_statement
from tilltape.streaming import (
    cross_sell,
    dedup,
    ingest,
    leaderboard,
    lookups,
    loyalty,
    prices,
    relay,
    retail_routing,
    security,
    shopping,
    ticker,
)
from tilltape.streaming.job import StreamJob

# Source table for each streaming query.
LOGS = {
    relay.uppercase_relay: "text_log",
    relay.stream_scan: "tick_log",
    retail_routing.retail_routing: "purchase_log",
    retail_routing.routing_metrics: "purchases",
    loyalty.loyalty_rewards: "purchase_log",
    ticker.ticker_table_and_stream: "tick_log",
    leaderboard.industry_leaderboard: "trade_log",
    leaderboard.stream_sliding_leaderboard: "trades",
    ingest.purchase_ingest: "purchase_log",
    ingest.trade_ingest: "trade_log",
    lookups.client_lookup_feed: "account_holders",
    lookups.company_lookup_feed: "companies",
    lookups.client_name_history: "account_holders",
    lookups.stream_trade_enrichment: "trades",
    shopping.stream_department_sales: "purchases",
    shopping.stream_shopping_visits: "purchases",
    shopping.stream_unmatched_purchases: "purchases",
    security.audit_sink: "purchases",
    security.off_roster_sales: "purchases",
    security.stream_card_alerts: "purchases",
    dedup.stream_trade_dedup: "trades",
    prices.stream_industry_prices: "ticks",
    prices.stream_stale_quotes: "ticks",
    prices.stream_smoothed_price: "ticks",
}


@pytest.fixture(scope="module")
def uncut_results(request, spark, small_data):
    return run_queries_concurrently(request, lambda query: query(spark, small_data))


@pytest.fixture(scope="module")
def interrupted_results(request, spark, odd_data, tmp_path_factory):
    """Run each query three times with the same checkpoint, appending input before each run.

    The second run reads interleaved files, which an ordered job splits into two batches, and crashes partway through.
    """
    jobs_dir = tmp_path_factory.mktemp("jobs")
    thread_state = threading.local()

    def run_with_restarts(query):
        thread_state.job = job = make_stream_job(spark, jobs_dir / name_of(query))
        table = LOGS[query]
        records = load_table(odd_data, LOGS[query])
        split_index = len(records) * 2 // 5
        append_file(job.source, table, records[:split_index])
        query(spark, odd_data)

        append_interleaved(job.source, table, records[split_index:-25])
        thread_state.job = replace(job, max_rows_per_batch=split_index)
        failing_outputs.add(job.output)
        with pytest.raises(StreamingQueryException, match="pulled the plug"):
            query(spark, odd_data)
        failing_outputs.remove(job.output)

        append_file(job.source, table, records[-25:])
        return query(spark, odd_data)

    job_patch = mock.patch.object(
        StreamJob, "over_table", lambda *args: thread_state.job
    )
    with configured(spark, TINY_LIMITS), job_patch, power_cuts() as failing_outputs:
        return run_queries_concurrently(request, run_with_restarts)


@pytest.mark.parametrize("query", [*LOGS, cross_sell.cross_sell], ids=name_of)
def test_matches_reference_sql_in_single_run(uncut_results, small_data, query):
    assert_same_rows(
        uncut_results[query].result(),
        run_sql(load_statement(name_of(query)), small_data),
    )


@pytest.mark.parametrize("query", LOGS, ids=name_of)
def test_matches_reference_sql_after_restarts_and_crash(
    interrupted_results, odd_data, query
):
    assert_same_rows(
        interrupted_results[query].result(),
        run_sql(load_statement(name_of(query)), odd_data),
    )
