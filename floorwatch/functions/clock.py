"""Timestamp arithmetic in UTC, independent of the session and system time zones."""

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

RANGE_UNITS = {"m": MINUTE, "h": HOUR, "d": DAY}
# A lookback long enough to cover any calendar date without overflowing the timestamp range.
MAX_RANGE_MICROS = 10_000_000 * DAY


def timestamp_literal(moment: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(_ensure_timezone(moment))


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch, treating naive datetimes as UTC."""
    return (_ensure_timezone(moment) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )


def in_date_range(time: str, start_date: date, end_date: date) -> Column:
    """Build a filter for an inclusive UTC date range that supports predicate pushdown."""
    start, end = (
        timestamp_literal(datetime(day.year, day.month, day.day))
        for day in (start_date, end_date)
    )
    return (F.col(time) >= start) & (F.col(time) < shift_time(end, DAY))


def shift_time(time: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def floor_time(time: Column | str, unit: int) -> Column:
    """Round a timestamp down to a multiple of `unit` microseconds."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def ceil_time(time: Column | str, unit: Column | int) -> Column:
    """Round a timestamp up to a multiple of `unit` microseconds."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(unit)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / (DAY // SECOND)).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def parse_time_range(text: str) -> int:
    """Parse a duration such as '5m', '4h' or '30d' into microseconds."""
    if not re.fullmatch("[0-9]+[mhd]", text):
        raise ValueError(f"a time range is digits followed by m, h or d, not {text!r}")
    return min(int(text[:-1]) * RANGE_UNITS[text[-1]], MAX_RANGE_MICROS)


def parse_range_micros(text: Column) -> Column:
    """Parse a column of durations (up to five digits) into microseconds, or null if invalid."""
    units = F.create_map(
        *(F.lit(part) for entry in RANGE_UNITS.items() for part in entry)
    )
    amount = F.regexp_extract(text, r"\A([0-9]{1,5})[mhd]\z", 1).try_cast("bigint")
    return amount * F.try_element_at(units, F.right(text, F.lit(1)))


def _ensure_timezone(moment: datetime) -> datetime:
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
