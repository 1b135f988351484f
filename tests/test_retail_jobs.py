"""Test the retail streaming jobs against hand-calculated results. Names and card numbers are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_file,
    append_interleaved,
    assert_same_rows,
    at,
    load_table,
    make_stream_job,
    power_cuts,
    run_sql,
    collect_tuples,
)
from tilltape.operators.balances import BalanceTable
from tilltape.sources import wire
from tilltape.sources.stores import AppendLog
from tilltape.statements import load_statement
from tilltape.streaming import (
    cross_sell,
    ingest,
    loyalty,
    retail_routing,
    security,
    shopping,
)
from tilltape.streaming.job import StreamJob
from tilltape.streaming.lateness import get_active_entries

CARD = "0000-1111-2222-3333"


def purchase(seq: int, department: str, minutes: float, **more: object) -> dict:
    """Build a typed purchase record whose arrival time defaults to its event time."""
    buyer = {
        "customer_id": "C1",
        "first_name": "Ada",
        "last_name": "Doe",
        "credit_card_number": CARD,
    }
    checkout = {
        "store_id": "S1",
        "zip_code": "97666",
        "employee_id": "10001",
        "department": department,
    }
    timestamps = {"purchase_date": at(minutes), "arrived_at": at(minutes)}
    return {
        "seq": seq,
        **buyer,
        **checkout,
        **timestamps,
        "item_purchased": department,
        "quantity": 1,
        "price": 4.5,
        **more,
    }


def send(job: StreamJob, *purchases: dict) -> None:
    """Append purchases to the job's source log as JSON."""
    payloads = [
        {field.name: row[field.column] for field in wire.PURCHASE_FIELDS}
        for row in purchases
    ]
    messages = [
        json.dumps(payload, default=lambda timestamp: timestamp.isoformat())
        for payload in payloads
    ]
    append_file(
        job.source,
        "purchase_log",
        [{"seq": row["seq"], "payload": msg} for row, msg in zip(purchases, messages)],
    )


def read_sequence_numbers(job: StreamJob, log_name: str) -> list[int]:
    return [seq for (seq,) in collect_tuples(job.log(log_name).read(), "seq")]


def assert_no_card_is_stored(job: StreamJob) -> None:
    for path in [
        *Path(job.output).rglob("*.parquet"),
        *Path(job.checkpoint).rglob("*.parquet"),
    ]:
        assert CARD[:9] not in str(pq.ParquetFile(path).read().to_pylist()), path


SAMPLE_PURCHASES = [
    purchase(1, "Coffee", 0),
    purchase(2, "Electronics", 20, price=100.25, quantity=2, employee_id="48971"),
    purchase(3, "ELECTRONICS", 20 + 1 / 60, price=20.0),
    purchase(4, "Books & Electronics", 5, price=5.0, quantity=3, customer_id="C2"),
    purchase(
        5, "coffee", 10, price=4.35, quantity=100, customer_id="C3", last_name="Poe"
    ),
    purchase(6, "Coffee", 0, credit_card_number=None),
    purchase(7, "Coffee", 0, quantity="several"),
]
EXPECTED_REJECTS = [(6, "missing_field"), (7, "bad_value")]


def test_routing_writes_all_outputs(job):
    send(job, *SAMPLE_PURCHASES)
    retail_routing.route_purchases(job)

    assert (
        read_sequence_numbers(job, "coffee"),
        read_sequence_numbers(job, "electronics"),
    ) == ([1, 5], [2, 3])
    assert {field.column for field in wire.PURCHASE_FIELDS} <= set(
        job.log("coffee").read().columns
    )
    assert collect_tuples(job.log("purchases").read(), "seq", "msg_key") == [
        (2, 1709554800000),
        (3, 1709554801000),
    ]
    assert collect_tuples(job.log("patterns").read(), "amount") == [
        (15.0,),
        (20.0,),
        (200.5,),
        (4.5,),
        (4.35 * 100,),
    ]
    assert collect_tuples(job.log("rewards").read(), "total_points") == [
        (4,),
        (15,),
        (20,),
        (200,),
        (434,),
    ]
    assert collect_tuples(job.log("audit").read()) == [
        (2, at(20), "48971", "Electronics")
    ]
    assert collect_tuples(job.log("quarantine").read()) == EXPECTED_REJECTS
    assert_no_card_is_stored(job)


def test_routing_rules_are_configurable(job):
    send(job, *SAMPLE_PURCHASES)
    retail_routing.route_purchases(
        job, ["books & electronics"], price_limit=50, employee_id="10001"
    )

    assert [
        read_sequence_numbers(job, log)
        for log in ("books & electronics", "purchases", "audit")
    ] == [[4], [2], [1, 3, 4, 5]]
    with pytest.raises(ValueError, match="named like another output"):
        retail_routing.route_purchases(job, ["rewards"])


def test_balances_are_keyed_by_name_and_persist_across_restarts(job):
    send(job, *SAMPLE_PURCHASES[:2])
    loyalty.track_rewards(job)
    send(job, *SAMPLE_PURCHASES[2:])
    loyalty.track_rewards(job)

    totals = collect_tuples(job.log("rewards").read(), "seq", "total_points")
    assert totals == [(1, 4), (2, 204), (3, 224), (4, 239), (5, 434)]
    assert (
        read_sequence_numbers(job, "purchases")
        == read_sequence_numbers(job, "patterns")
        == [1, 2, 3, 4, 5]
    )
    assert collect_tuples(job.log("quarantine").read()) == EXPECTED_REJECTS
    assert_no_card_is_stored(job)


def run_without_counting(job: StreamJob, run: Callable) -> None:
    """Run a job and assert that it fully caches its batch before writing, without calling count()."""
    original_append = StreamJob.append

    def get_fully_cached_rdd_ids() -> set[int]:
        rdd_infos = job.spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            info.id()
            for info in rdd_infos
            if info.numCachedPartitions() == info.numPartitions()
        }

    def assert_cached_and_append(*args: object) -> None:
        job.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        assert get_fully_cached_rdd_ids() - initial_cached_ids
        original_append(*args)

    initial_cached_ids = get_fully_cached_rdd_ids()
    with mock.patch.object(type(job.spark.range(0)), "count") as mock_count:
        with mock.patch.object(StreamJob, "append", assert_cached_and_append):
            run(job)
    mock_count.assert_not_called()


def test_rewards_job_populates_cache_without_count(job):
    anonymous = purchase(
        3, "Toys", 2, first_name=None, last_name=None, customer_id=None
    )
    edge_cases = anonymous, {**anonymous, "seq": 4}, purchase(5, "Toys", 3, price=None)
    send(
        job,
        purchase(1, "Coffee", 0),
        purchase(2, "Toys", 1, credit_card_number=None),
        *edge_cases,
    )
    run_without_counting(job, loyalty.track_rewards)

    totals = collect_tuples(job.log("rewards").read(), "seq", "member", "total_points")
    assert totals == [
        (1, "Doe,Ada", 4),
        (3, "null,null", 4),
        (4, "null,null", 8),
        (5, "Doe,Ada", 4),
    ]
    assert read_sequence_numbers(job, "quarantine") == [2]


def test_empty_input_file_produces_empty_reward_outputs(job):
    send(job)
    loyalty.track_rewards(job)
    assert [
        read_sequence_numbers(job, log)
        for log in ("rewards", "purchases", "patterns", "quarantine")
    ] == [[]] * 4


def test_balances_can_be_keyed_by_customer_id(job):
    send(job, *SAMPLE_PURCHASES)
    loyalty.track_rewards(job, by_customer_id=True)

    balances_df = BalanceTable(job.spark, job.path("balances")).read()
    assert collect_tuples(balances_df, "member", "total_points") == [
        ("C1", 224),
        ("C2", 15),
        ("C3", 434),
    ]


def test_join_matches_late_purchase_and_evicts_expired_state(job):
    send(
        job,
        purchase(1, "Electronics", 20, price=100.25, quantity=2),
        purchase(2, "Electronics", 39),
    )
    cross_sell.pair_purchases(job)
    send(job, purchase(3, "Coffee", 0), purchase(4, "Coffee", 90))
    cross_sell.pair_purchases(job, label="paired")

    assert collect_tuples(job.log("pairs").read()) == [
        (3, 1, "C1", "Coffee|Electronics", 104.75, at(0), at(20))
    ]
    assert collect_tuples(cross_sell.pending_purchases_table(job).read(), "seq") == [
        (2,),
        (4,),
    ]
    assert (
        read_sequence_numbers(job, "purchases"),
        read_sequence_numbers(job, "rewards"),
    ) == ([1], [1, 2, 3, 4])
    ((line,),) = collect_tuples(job.lines("pair_lines").read())
    assert json.loads(line.removeprefix("[paired]: C1, "))["total_amount"] == 104.75
    assert_no_card_is_stored(job)


@pytest.mark.parametrize(
    ("run", "table", "all_pairs", "valid_records"),
    [
        (cross_sell.pair_purchases, "purchase_log", "cross_sell", "decoded_purchases"),
        (
            cross_sell.pair_typed_purchases,
            "purchases",
            "purchase_pairs_backfill",
            "valued_purchases",
        ),
    ],
    ids=["from the log", "watermarked"],
)
def test_incremental_join_only_misses_pairs_with_late_records(
    job, medium_data, run, table, all_pairs, valid_records
):
    records = load_table(medium_data, table)
    chunk_size = len(records) // 4 + 1
    for start in range(0, len(records), chunk_size):
        append_file(job.source, table, records[start : start + chunk_size])
        if start == chunk_size:
            with power_cuts() as failing_outputs, pytest.raises(
                StreamingQueryException, match="pulled the plug"
            ):
                failing_outputs.add(job.output)
                run(job)
        run(job)

    late_records_sql = f"""SELECT seq FROM ({load_statement(valid_records)})
        QUALIFY purchase_date + INTERVAL 40 MINUTE <= max(purchase_date) OVER (ORDER BY seq)"""
    late_seqs = {row["seq"] for row in run_sql(late_records_sql, medium_data)}
    actual_pairs = set(
        collect_tuples(job.log("pairs").read(), "coffee_seq", "electronics_seq")
    )
    expected = [
        row
        for row in run_sql(load_statement(all_pairs), medium_data)
        if (pair := (row["coffee_seq"], row["electronics_seq"])) in actual_pairs
        or late_seqs.isdisjoint(pair)
    ]
    assert_same_rows(job.log("pairs").read(), expected)


@pytest.mark.parametrize(
    ("query", "all_pairs"),
    [
        (cross_sell.cross_sell, "cross_sell"),
        (cross_sell.bounded_lateness_join, "purchase_pairs_backfill"),
    ],
    ids=["from the log", "watermarked"],
)
def test_backlog_processing_returns_all_pairs(
    spark, odd_data, tiny_limits, query, all_pairs
):
    assert_same_rows(
        query(spark, odd_data), run_sql(load_statement(all_pairs), odd_data)
    )


def test_strict_ingest_does_not_write_batch_with_rejected_records(job):
    send(job, *SAMPLE_PURCHASES)
    with pytest.raises(
        StreamingQueryException, match="2 rejected, first seq 6 as missing_field"
    ):
        ingest.ingest_purchases(replace(job, strict=True))
    assert not job.log("accepted").batches()

    ingest.ingest_purchases(job)

    assert collect_tuples(job.log("rejects").read()) == EXPECTED_REJECTS
    assert_no_card_is_stored(job)


@pytest.mark.parametrize(
    "run",
    [retail_routing.route_purchases, loyalty.track_rewards, cross_sell.pair_purchases],
)
def test_strict_job_fails_on_invalid_record_before_writing(job, run):
    send(job, *SAMPLE_PURCHASES)
    with pytest.raises(StreamingQueryException, match="first seq 6 as missing_field"):
        run(replace(job, strict=True))
    assert not list(Path(job.output).rglob("*.parquet"))


@pytest.mark.parametrize("year", [1969, 2024])
def test_watermarked_join_matches_interleaved_files_before_and_after_epoch(job, year):
    minute_offsets = [
        minutes + (year - 2024) * 366 * 24 * 60 for minutes in (0, 1, 500, 501)
    ]
    departments = ["Coffee", "Electronics"] * 2
    append_interleaved(
        job.source,
        "purchases",
        list(map(purchase, range(1, 5), departments, minute_offsets)),
    )
    cross_sell.pair_typed_purchases(
        replace(job, max_rows_per_batch=3, max_files_per_batch=1)
    )

    assert collect_tuples(
        job.log("pairs").read_numbered(), "batch", "coffee_seq", "electronics_seq"
    ) == [(0, 1, 2), (1, 3, 4)]


def test_pairs_and_totals_are_correct_when_interleaved_files_span_batches(
    spark, tmp_path
):
    pairs_job, rewards_job = (
        replace(make_stream_job(spark, tmp_path / name), max_rows_per_batch=2)
        for name in "ab"
    )
    for job, run in (
        (pairs_job, cross_sell.pair_purchases),
        (rewards_job, loyalty.track_rewards),
    ):
        send(job, purchase(1, "Coffee", 0), purchase(3, "Coffee", 500))
        send(job, purchase(2, "Electronics", 1), purchase(4, "Electronics", 501))
        with power_cuts(from_batch=1) as failing_outputs, pytest.raises(
            StreamingQueryException, match="pulled the plug"
        ):
            failing_outputs.add(job.output)
            run(job)
        run(job)

    assert collect_tuples(
        pairs_job.log("pairs").read(), "coffee_seq", "electronics_seq"
    ) == [(1, 2), (3, 4)]
    totals = collect_tuples(
        rewards_job.log("rewards").read_numbered(), "batch", "total_points"
    )
    assert totals == [(0, 4), (0, 8), (1, 12), (1, 16)]


def test_join_still_buffers_purchases_after_future_dated_record(job):
    future_purchase = purchase(1, "Coffee", 100 * 24 * 60)
    for record in (
        future_purchase,
        purchase(2, "Coffee", 0),
        purchase(3, "Toys", 1),
        purchase(4, "Electronics", 2),
    ):
        send(job, record)
        cross_sell.pair_purchases(job)

    assert collect_tuples(job.log("pairs").read(), "coffee_seq", "electronics_seq") == [
        (2, 4)
    ]


def test_every_purchase_is_counted_or_logged_as_excluded_despite_event_time_jumps(job):
    days = [0, 100, 0, -366 * 55, 0]
    for seq, day in enumerate(days):
        append_file(job.source, "purchases", [purchase(seq, "Toys", day * 24 * 60)])
    append_file(job.source, "purchases", [purchase(9, "Toys", 0, arrived_at=at(41))])
    shopping.keep_hourly_sales(replace(job, max_files_per_batch=2))

    hourly_counts = collect_tuples(
        shopping.hourly_sales_table(job).read(), "hour_start", "purchase_count"
    )
    assert hourly_counts == [
        (at(days=day), days.count(day)) for day in sorted(set(days))
    ]
    assert collect_tuples(job.log("set_aside").read()) == [(9, "too_late")]


def test_route_monitoring_preserves_rows_and_reports_batch_metrics(spark, job):
    append_file(job.source, "purchases", SAMPLE_PURCHASES[:6])
    passthrough_query, _ = retail_routing.watch_routes(job)

    assert collect_tuples(job.log("purchases").read()) == collect_tuples(
        spark.read.parquet(job.source)
    )
    assert passthrough_query.lastProgress.observedMetrics["routes"].asDict() == {
        "records": 6,
        "rejected": 1,
        "coffee": 2,
        "electronics": 2,
        "unrouted": 1,
        "above_price": 2,
        "audited": 1,
    }


def make_incremental_runner(
    job: StreamJob, run: Callable, log_name: str, columns: tuple[str, ...]
) -> Callable:
    """Build a function that runs the job on new purchases and returns the newly appended log entries."""

    def run_increment(*purchases: dict, final: bool = False) -> list[tuple]:
        start_batch_id = job.log(log_name).next_batch()
        if purchases:
            append_file(job.source, "purchases", purchases)
        run(job, final=final)
        return collect_tuples(
            job.log(log_name).read_numbered().where(f"batch >= {start_batch_id}"),
            *columns,
            "withdrawn",
        )

    return run_increment


@pytest.fixture
def visits_after(job) -> Callable:
    return make_incremental_runner(
        job, shopping.track_visits, "settled", ("visit_start", "purchase_count")
    )


@pytest.fixture
def unmatched_after(job) -> Callable:
    return make_incremental_runner(job, shopping.find_unmatched, "unmatched", ("seq",))


def test_visit_is_emitted_only_when_late_data_can_no_longer_merge_sessions(
    job, visits_after
):
    assert visits_after(purchase(1, "Coffee", 0), purchase(2, "Toys", 40)) == []
    assert (
        visits_after(
            purchase(3, "Toys", 20, arrived_at=at(60)),
            purchase(4, "Toys", 20, arrived_at=at(100)),
        )
        == []
    )
    assert visits_after(purchase(5, "Toys", 100.01, customer_id=None)) == [
        (at(0), 3, False)
    ]
    assert collect_tuples(job.log("set_aside").read()) == [(4, "too_late")]


def test_buffering_resumes_and_only_changed_visits_are_retracted_after_future_dated_record(
    job, visits_after
):
    initial_purchases = (
        purchase(1, "Toys", 0),
        purchase(2, "Toys", 60),
        purchase(3, "Toys", 90_000),
    )
    assert visits_after(*initial_purchases) == [(at(0), 1, False), (at(60), 1, False)]
    assert visits_after(
        purchase(4, "Toys", 5), purchase(5, "Toys", 30, customer_id="C2")
    ) == [(at(0), 1, True)]
    assert visits_after(purchase(6, "Toys", 66, store_id=None)) == [(at(0), 2, False)]
    assert visits_after(final=True) == [(at(30), 1, False), (at(90_000), 1, False)]
    assert visits_after(final=True) == []

    active_visits = collect_tuples(
        get_active_entries(job.log("settled").read()), "visit_start", "purchase_count"
    )
    assert active_visits == [(at(0), 2), (at(30), 1), (at(60), 1), (at(90_000), 1)]


def test_unmatched_purchase_is_emitted_only_on_timeout_or_end_of_stream(
    job, unmatched_after
):
    assert unmatched_after(purchase(1, "Coffee", 0), purchase(2, "Coffee", 55)) == []
    late_match = purchase(3, "Electronics", 20, arrived_at=at(60))
    assert unmatched_after(late_match, purchase(4, "Coffee", 300)) == [(2, False)]
    assert unmatched_after(final=True) == [(4, False)]
    assert unmatched_after(purchase(5, "Electronics", 310), final=True) == [(4, True)]
    assert collect_tuples(get_active_entries(job.log("unmatched").read()), "seq") == [
        (2,)
    ]


def test_unmatched_purchase_buffering_resumes_after_future_dated_record(
    unmatched_after,
):
    assert unmatched_after(purchase(1, "Coffee", 0), purchase(2, "Toys", 90_000)) == [
        (1, False)
    ]
    assert unmatched_after(
        purchase(3, "Coffee", 2, customer_id="C2"), purchase(4, "Electronics", 3)
    ) == [(1, True)]
    assert (
        unmatched_after(
            purchase(5, "Electronics", 3, customer_id="C2"), purchase(6, "Toys", 200)
        )
        == []
    )


def test_unmatched_purchases_are_emitted_without_rereading_settled_log(
    job, unmatched_after
):
    pair = purchase(1, "Coffee", 0, customer_id="C2"), purchase(
        2, "Electronics", 20, customer_id="C2"
    )
    duplicates = purchase(3, "Coffee", 0, item_purchased=None), purchase(
        4, "Coffee", 0, item_purchased=None
    )
    edge_cases = purchase(5, "Electronics", 0, customer_id=None), purchase(
        6, "Electronics", 0, purchase_date=None
    )
    late = purchase(7, "Electronics", 0, arrived_at=at(41))
    last = purchase(8, "Coffee", 300)
    with mock.patch.object(
        AppendLog, "read_batch", autospec=True, side_effect=AppendLog.read_batch
    ) as mock_read_batch:
        assert unmatched_after(
            *pair, *duplicates, *edge_cases, late, last, final=True
        ) == [(3, False), (4, False), (8, False)]

    mock_read_batch.assert_not_called()
    assert (
        read_sequence_numbers(job, "settled"),
        read_sequence_numbers(job, "set_aside"),
    ) == ([1, 2, 3, 4, 8], [7])


def test_crash_recovery_emits_pending_entry_before_its_retraction(job, unmatched_after):
    assert unmatched_after(purchase(1, "Coffee", 0)) == []
    with power_cuts() as failing_outputs, pytest.raises(
        OSError, match="pulled the plug"
    ):
        failing_outputs.add(job.output)
        unmatched_after(final=True)
    assert (
        read_sequence_numbers(job, "settled"),
        read_sequence_numbers(job, "unmatched"),
    ) == ([1], [])

    with mock.patch.object(
        AppendLog, "commit", autospec=True, side_effect=AppendLog.commit
    ) as mock_commit:
        assert unmatched_after(purchase(2, "Electronics", 5)) == [(1, False), (1, True)]
    assert [
        call.args[1]
        for call in mock_commit.call_args_list
        if call.args[0].path == job.path("unmatched")
    ] == [1, 2]


def test_card_alerts_span_batches_and_distinguish_cards_with_same_last_four_digits(job):
    same_last_four = purchase(
        2, "Toys", 5, zip_code="11111", credit_card_number="9999-9999-9999-3333"
    )
    append_file(job.source, "purchases", [purchase(1, "Toys", 0), same_last_four])
    security.alert_on_card_travel(job)
    append_file(job.source, "purchases", [purchase(3, "Toys", -30, zip_code="22222")])
    security.alert_on_card_travel(
        replace(job, max_files_per_batch=1), window=timedelta(minutes=30)
    )

    assert collect_tuples(job.log("alerts").read()) == [
        (3, 1, "xxxx-xxxx-xxxx-3333", "C1", "22222", "97666")
    ]
    assert_no_card_is_stored(job)
    assert [path.name for path in Path(job.output).iterdir()] == ["alerts"]
    digests = collect_tuples(
        job.spark.read.parquet(f"{job.checkpoint}/last_use"), "card_digest"
    )
    assert (
        len(set(digests)) == 2
        and (hashlib.sha256(CARD.encode()).hexdigest()[:32],) not in digests
    )
