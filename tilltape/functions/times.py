"""UTC date and time arithmetic, using epoch microseconds to stay independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tilltape.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Allowed lateness: how long after its event time a record may arrive and still count as on time.
LATENESS = timedelta(minutes=40)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def within(left: Column | str, right: Column | str, tolerance: timedelta) -> Column:
    """Check whether two timestamps are at most ``tolerance`` apart, in either order."""
    return F.abs(micros_between(left, right)) <= to_micros(tolerance)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return timestamp_micros(period_number(timestamp, period) * to_micros(period))


def period_end(timestamp: Column | str, period: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned period containing ``timestamp``."""
    return timestamp_micros((period_number(timestamp, period) + 1) * to_micros(period))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def is_on_utc_day(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp falls on the given UTC day, using a range predicate to allow file skipping."""
    midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return (col(timestamp_col) >= midnight) & (col(timestamp_col) < midnight + DAY)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week containing ``timestamp``."""
    epoch_day = period_number(timestamp, DAY)
    # The epoch fell on a Thursday, three days after a Monday.
    return date_from_unix_date((epoch_day - pmod(epoch_day + 3, lit(7))).cast("int"))
