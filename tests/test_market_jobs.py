"""Test the per-batch output of the market data jobs against manually computed results."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime

from tests.support import append_file, at, run_sql, collect_tuples
from tilltape.sources.tables import SCHEMAS
from tilltape.statements import load_statement
from tilltape.streaming import dedup, leaderboard, prices, ticker
from tilltape.streaming.job import EARLIEST


def quote(seq: int, key: str | None, price: float | None, feed: str = "table") -> dict:
    payload = None if price is None else json.dumps({"price": price, "symbol": key})
    return {"seq": seq, "feed": feed, "msg_key": key, "payload": payload}


def trade(seq: int, symbol: str, shares: int, industry: str = "Rail") -> dict:
    return {
        "seq": seq,
        "payload": json.dumps(
            {"symbol": symbol, "shares": shares, "industry": industry}
        ),
    }


def tick(seq: int, symbol: str, price: float | None, minutes: float = 0) -> dict:
    return {"seq": seq, "symbol": symbol, "price": price, "arrived_at": at(minutes)}


def test_ticker_emits_every_stream_tick_and_one_table_update_per_key_per_batch(job):
    first_batch = [
        quote(1, "A", 10.0),
        quote(2, "B", 20.0),
        quote(3, "A", 10.5),
        quote(4, None, 1.0, "stream"),
    ]
    second_batch = [
        quote(5, "B", None),
        quote(6, None, 1.0),
        {**quote(7, "A", 0), "payload": "{"},
    ]
    for batch in (first_batch, second_batch):
        append_file(job.source, "tick_log", batch)
        ticker.show_ticker(job)

    assert collect_tuples(job.lines("stream_lines").read()) == [
        ('[ticker-stream]: null, {"price":1.0}',)
    ]
    assert collect_tuples(job.lines("table_lines").read()) == [
        ('[ticker-table]: A, {"price":10.5,"symbol":"A"}',),
        ("[ticker-table]: B, null",),
        ('[ticker-table]: B, {"price":20.0,"symbol":"B"}',),
    ]
    assert collect_tuples(
        ticker.latest_quotes_table(job).read_live(), "msg_key", "price"
    ) == [("A", 10.5)]
    assert collect_tuples(job.log("quarantine").read()) == [(7, "bad_json")]


def test_printed_lines_match_stream_feed(spark, odd_data):
    lines = dict(collect_tuples(ticker.labelled_print(spark, odd_data)))
    ticks = [
        row
        for row in run_sql(load_statement("decoded_quotes"), odd_data)
        if row["feed"] == "stream"
    ]

    assert len(lines) == len(ticks)
    for row in ticks:
        key = "null" if row["msg_key"] is None else row["msg_key"]
        value = {
            name: row[name] for name in ("price", "symbol") if row[name] is not None
        }
        assert json.loads(
            lines[row["seq"]].removeprefix(f"[ticker-stream]: {key}, ")
        ) == (value or None)


def test_console_mode_prints_ticks_to_stdout(job, capsys):
    append_file(
        job.source, "tick_log", [quote(1, "A", 10.0, "stream"), quote(2, "B", 20.0)]
    )
    ticker.print_ticks(replace(job, console=True), label="live")

    assert capsys.readouterr().out == '[live]: A, {"price":10.0,"symbol":"A"}\n'


def test_live_price_backlog_is_replayed_in_15_second_windows(job):
    quotes = [(1, 1.0, 0), (2, 2.0, 14), (3, 3.0, 15), (4, 2.0, 29), (5, 4.0, 30)]
    records = [
        quote(seq, "A", price) | {"arrived_at": at(seconds=second)}
        for seq, price, second in quotes
    ]
    append_file(job.source, "tick_log", records)
    ticker.push_live_prices(replace(job, start=EARLIEST))

    updates = collect_tuples(
        job.log("updates").read(), "flush_at", "old_price", "price"
    )
    assert updates == [(at(seconds=15), None, 2.0), (at(seconds=45), 2.0, 4.0)]


def test_live_prices_skip_backlog_and_publish_only_changes(job):
    start_time = datetime.now(UTC)
    batches = [
        [quote(1, "OLD", 1.0)],
        [
            quote(2, "A", 1.0),
            quote(3, "A", 2.0),
            quote(4, "B", 5.0),
            quote(5, "C", 7.0, "stream"),
        ],
        [quote(6, "A", 2.0), quote(7, "B", None), quote(8, "ABSENT", None)],
    ]
    for batch in batches:
        append_file(job.source, "tick_log", batch)
        ticker.push_live_prices(job)

    updates_df = job.log("updates").read()
    assert collect_tuples(updates_df, "seq", "old_price", "price") == [
        (3, None, 2.0),
        (4, None, 5.0),
        (7, 5.0, None),
    ]
    assert all(
        start_time <= read_at <= datetime.now(UTC)
        for (read_at,) in collect_tuples(updates_df, "read_at")
    )


def test_publishes_only_changed_leaderboards_and_allows_symbol_reentry(job):
    volumes = {"A": 1000, "C": 900, "B": 900, "D": 700, "E": 600, "F": 500}
    first_batch = [
        *(trade(seq, *entry) for seq, entry in enumerate(volumes.items())),
        trade(6, "G", 100, "Air"),
    ]
    for batch in (
        first_batch,
        [trade(7, "F", 12000), trade(8, "A", 50, "Air"), trade(9, "G", 0, "Air")],
    ):
        append_file(job.source, "trade_log", batch)
        leaderboard.publish_leaderboards(job)

    assert collect_tuples(
        job.log("boards").read_numbered(), "batch", "industry", "leaderboard"
    ) == [
        (0, "Air", "\n1)G:100\n"),
        (0, "Rail", "\n1)A:1,000\n\n2)B:900\n\n3)C:900\n\n4)D:700\n\n5)E:600\n"),
        (1, "Rail", "\n1)F:12,500\n\n2)A:1,050\n\n3)B:900\n\n4)C:900\n\n5)D:700\n"),
    ]


def test_sliding_leaderboards_log_rejected_trades_with_reasons(job):
    valid_trade = {"symbol": "A", "industry": "Rail", "shares": 5, "traded_at": at(-40)}
    overrides = [
        {},
        {"symbol": None},
        {"industry": None},
        *({"traded_at": time} for time in (None, at(-41), at(41))),
    ]
    append_file(
        job.source, "trades", [valid_trade | override for override in overrides]
    )
    leaderboard.keep_sliding_boards(job)

    reasons = ["unnamed", "unnamed", "undated", "too_late", "too_early"]
    assert collect_tuples(job.log("left_out").read()) == list(enumerate(reasons, 2))
    window_volumes = collect_tuples(
        leaderboard.sliding_leaderboards_table(job).read(), "window_start", "volume"
    )
    assert window_volumes == [(at(-80), 5), (at(-60), 5), (at(-40), 5)]


def test_industry_is_removed_when_its_last_symbol_is_deleted(spark, job):
    company_rows = [
        (1, at(), "a", None, None, "Rail", None, None),
        (2, at(), "B", None, None, "Air", None, None),
    ]
    companies_df = spark.createDataFrame(company_rows, SCHEMAS["companies"])

    def run_and_get_stats(*ticks: dict) -> list[tuple]:
        append_file(job.source, "ticks", ticks)
        prices.keep_industry_prices(job, companies_df)
        return collect_tuples(
            prices.industry_stats_table(job).read_live(), "industry", "high_price"
        )

    assert run_and_get_stats(tick(1, "A", 9.0), tick(2, "B", 5.0)) == [
        ("Air", 5.0),
        ("Rail", 9.0),
    ]
    assert run_and_get_stats(tick(3, "A", 1.0), tick(4, "B", None)) == [("Rail", 1.0)]


def test_stale_alert_opens_on_stream_time_and_closes_on_next_tick(job):
    def run_and_get_alerts(*ticks: dict) -> list[tuple]:
        append_file(job.source, "ticks", ticks)
        prices.alert_on_stale_quotes(job)
        return collect_tuples(
            prices.stale_alerts_table(job).read_live(),
            "seq",
            "stale_from",
            "stale_until",
        )

    assert (
        run_and_get_alerts(tick(1, "A", 1.0), tick(2, "B", 1.0), tick(3, "C", None, 60))
        == []
    )
    assert run_and_get_alerts(tick(4, "C", None, 61)) == [
        (1, at(60), None),
        (2, at(60), None),
    ]
    assert run_and_get_alerts(tick(5, "A", 2.0, 90), tick(6, "B", None, 59)) == [
        (1, at(60), at(90))
    ]


def test_dedup_window_is_extended_by_duplicates_and_expires_after_gap(job):
    for seq, minutes in enumerate([0, 60, 120, 181]):
        append_file(
            job.source,
            "trades",
            [{"seq": seq, "arrived_at": at(minutes), "symbol": "A"}],
        )
        dedup.drop_resent_trades(job)

    assert collect_tuples(job.log("kept").read(), "seq") == [(0,), (3,)]


def test_dedup_evicts_old_state_but_still_detects_late_duplicates(job):
    def run_and_get_state(seq: int, symbol: str, minutes: float) -> list[tuple]:
        append_file(
            job.source,
            "trades",
            [{"seq": seq, "arrived_at": at(minutes), "symbol": symbol}],
        )
        dedup.drop_resent_trades(job)
        return collect_tuples(dedup.recent_trades_table(job).read(), "seq")

    assert run_and_get_state(1, "A", 0) == [(1,)]
    assert run_and_get_state(2, "B", 500) == [(2,)]
    assert run_and_get_state(3, "A", 30) == [(2,), (3,)]
    assert collect_tuples(job.log("dropped").read(), "seq") == [(3,)]
