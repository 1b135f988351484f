"""Generate small tables that cover the edge cases allowed in the input data.

All names, card numbers and malformed payloads are synthetic test data. The rows include nulls in
every column, non-finite numbers, ties, duplicate deliveries, a hot key with a third of the rows,
timestamps exactly on window boundaries, and arrival times that are out of order by days.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import write_table
from tilltape.sources import wire

# Hours around the start of daylight saving time in New York, and around the default cutoff.
BUSY_HOURS = [
    datetime(2024, 3, 10, 6, 20, tzinfo=UTC),
    datetime(2024, 3, 31, 23, 20, tzinfo=UTC),
    datetime(2024, 4, 14, 23, 20, tzinfo=UTC),
    datetime(2024, 4, 21, 23, 40, tzinfo=UTC),
]
EDGE_CASE_PRICES = [
    None,
    0.0,
    5.0,
    5.01,
    4.35,
    2.675,
    0.125,
    -3.5,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_CARDS = [
    "",
    "1-2-3-",
    "1-2-3-4-5",
    "1-2-3--5",
    "1-2-3-456789",
    "0000111122223333",
    "0000 1111 2222 3333",
]
SYMBOLS = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "HHH",
    "III",
    "aaa",
    " AAA",
    "",
    "É",
    "￮",
    "😀",
]
INDUSTRIES = ["Rail", "Rail", "Rail", "Rail", "rail", "Mining", ""]
DEPARTMENTS = [
    "Coffee",
    "coffee",
    "COFFEE",
    "Electronics",
    "electronics",
    "Coffee ",
    "Toys & Electronics",
    "Toys",
    "",
]
ITEMS = [
    "Mocha",
    "Latte",
    "Radio",
    "Cable",
    "Kite",
    "",
    'a "b"\n\\ é',
    "Kite 0000-1111-2222-3333",
    "x|y",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    " null\n",
    "ping",
    "[1,2]",
    '{"price":',
    "{} x",
    '[{"price":1}]',
    "7",
]


class EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: list, hot: object = None) -> object:
        """Sample from ``values``, returning null 5% of the time and ``hot``, if given, a third of the time."""
        draw = self.random.random()
        return (
            None
            if draw < 0.05
            else hot if hot is not None and draw < 0.38 else self.random.choice(values)
        )

    def price(self) -> float | None:
        return (
            self.random.choice(EDGE_CASE_PRICES)
            if self.random.random() < 0.3
            else self.random.randrange(1, 4000) / 100
        )

    def own_time(self, arrived_at: datetime) -> datetime | None:
        lag_minutes = self.pick([0, 0, 0, 5, 10, 20, 35, 40, -40, 45, -45, 3000])
        jitter = timedelta(
            microseconds=self.random.choice([0, 0, 0, 0, 1, -1, 1_500_000])
        )
        return (
            None
            if lag_minutes is None
            else arrived_at - timedelta(minutes=lag_minutes) + jitter
        )

    def log(self, num_rows: int, make_record: Callable[[datetime], dict]) -> list[dict]:
        """Generate log records in random order, including duplicate deliveries of earlier records."""
        rows, sent_records, seq = [], [], 2**33
        for index in range(num_rows):
            seq += self.random.choice([1, 1, 2, 10**6])
            hour_index, progress = divmod(index * len(BUSY_HOURS) / num_rows, 1)
            start = (
                self.random.choice(BUSY_HOURS)
                if self.random.random() < 0.06
                else BUSY_HOURS[int(hour_index)]
            )
            arrived_at = start + timedelta(
                minutes=5 * int(progress * 40),
                seconds=self.random.choice([0, 0, 0, 10]),
            )
            is_duplicate = sent_records and self.random.random() < 0.12
            sent_records.append(
                self.random.choice(sent_records[-60:])
                if is_duplicate
                else make_record(arrived_at)
            )
            rows.append({"seq": seq, "arrived_at": arrived_at, **sent_records[-1]})
        self.random.shuffle(rows)
        return rows

    def account(self, arrived_at: datetime) -> dict:
        account_index = self.pick(list(range(1, 60)), hot=0)
        # Shared cards link consecutive accounts into chains, which end at every tenth account.
        card_index = (account_index or 0) + (
            self.random.randrange(2) if (account_index or 0) % 10 else 0
        )
        card_number = (
            self.pick(EDGE_CASE_CARDS)
            if self.random.random() < 0.2
            else f"0000-1111-{card_index:04}-3333"
        )
        return {
            "customer_id": (
                None
                if account_index is None
                else f"C{account_index}" if account_index < 59 else ""
            ),
            "first_name": self.pick(
                ["Ada", "ada", "Kim", "null", "b,c", ""], hot="Ada"
            ),
            "last_name": self.pick(["Doe", "Roe", "a", "a,b", "Ünal"], hot="Doe"),
            "credit_card_number": card_number,
        }

    def purchase(self, arrived_at: datetime) -> dict:
        return {
            **self.account(arrived_at),
            **self.staff(),
            "item_purchased": self.pick(ITEMS),
            "quantity": self.pick([1, 1, 2, 3, 0, -1, 100]),
            "price": self.price(),
            "purchase_date": self.own_time(arrived_at),
        }

    def staff(self) -> dict:
        employee_id = self.pick(
            ["048971", "t100", "T100", "10001", "10002", "10003", "10004", "10005", ""]
        )
        return {
            "store_id": self.pick(["S1", "S2", "s1", ""], hot="S1"),
            "zip_code": self.pick(["01234", "01234-5", "98765", ""]),
            "department": self.pick(DEPARTMENTS),
            "employee_id": "48971" if self.random.random() < 0.01 else employee_id,
        }

    def trade(self, arrived_at: datetime) -> dict:
        return {
            "symbol": self.pick(SYMBOLS, hot="AAA"),
            "sector": self.pick(["Goods", "Energy"]),
            "industry": self.pick(INDUSTRIES),
            "shares": (
                2**31 - 1
                if self.random.random() < 0.005
                else self.pick([100, 100, 200, 0, -100, -300])
            ),
            "share_price": self.price(),
            "customer_id": self.pick(["C1", "C2", "c1", "C999", ""], hot="C0"),
            "traded_at": self.own_time(arrived_at),
            "is_purchase": self.pick([True, False]),
        }

    def tick(self, arrived_at: datetime) -> dict:
        return {
            "symbol": self.pick(SYMBOLS, hot="AAA"),
            "price": self.pick([self.price()]),
        }

    def company(self, arrived_at: datetime) -> dict:
        return {
            "symbol": self.pick([*SYMBOLS, "bbb", "é", "ZZZ"]),
            "company_name": self.pick(["Acme", "Bolt", "Cog", ""]),
            "sector": self.pick(["Goods", "Energy"]),
            "industry": self.pick([*INDUSTRIES, "Quiet"]),
            "volatility": self.pick([0.01, 0.02]),
        }

    def payload(self, row: dict, fields: tuple[wire.Field, ...]) -> str | None:
        """Serialize the row as JSON with inconsistent formatting, or occasionally return a malformed payload."""
        if self.random.random() < 0.08:
            return self.random.choice(MALFORMED_PAYLOADS)
        record = {"origin": {"price": [1, {"symbol": "no"}]}, "PRICE": "ignored"}
        for field in fields:
            value = row[field.column]
            if isinstance(value, datetime):
                timestamp_formats = [
                    "%b %-d, %Y, %-I:%M:%S %p",
                    "%b %-d, %Y %-I:%M:%S\u202f%p",
                    "%Y-%m-%dT%H:%M:%S.250Z",
                ]
                value = value.strftime(
                    self.random.choice([*timestamp_formats, "%Y-%m-%dT%H:%M:%S+00:10"])
                )
            elif field.type in ("int", "double") and value is not None:
                value = (
                    str(value)
                    if self.random.random() < 0.2 or not math.isfinite(value)
                    else value
                )
            if field.type != "string" and self.random.random() < 0.02:
                value = self.random.choice(["several", "4,5", ""])
            if value is not None or self.random.random() < 0.5:
                record[field.name] = value
        return f" {json.dumps(record, ensure_ascii=self.random.random() < 0.5)}\n"

    def quote(self, arrived_at: datetime) -> dict:
        return {
            "feed": self.random.choice(["table", "table", "stream", "stream", "TABLE"]),
            "msg_key": self.pick(SYMBOLS, hot="AAA"),
            "payload": self.payload(self.tick(arrived_at), wire.QUOTE_FIELDS),
        }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    gen = EdgeCaseRowGenerator(seed)
    bodies = ["", " ", "straße", "ﬁne\tprint\n", "é ı i 😀", "mixed Case " * 4000]
    tables = {
        "purchases": gen.log(1200, gen.purchase),
        "trades": gen.log(900, gen.trade),
        "ticks": gen.log(500, gen.tick),
        "purchase_log": gen.log(
            600,
            lambda ts: {"payload": gen.payload(gen.purchase(ts), wire.PURCHASE_FIELDS)},
        ),
        "trade_log": gen.log(
            400, lambda ts: {"payload": gen.payload(gen.trade(ts), wire.TRADE_FIELDS)}
        ),
        "tick_log": gen.log(400, gen.quote),
        "text_log": gen.log(
            60, lambda ts: {"msg_key": gen.pick(["a", "b"]), "body": gen.pick(bodies)}
        ),
        "account_holders": gen.log(300, gen.account),
        "industry_news": gen.log(
            80,
            lambda ts: {
                "industry": gen.pick(INDUSTRIES),
                "headline": gen.pick(["Up", "Down", ""]),
            },
        ),
        "companies": gen.log(60, gen.company),
        "store_staff": [gen.staff() for _ in range(12)] * 2,
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rows)
