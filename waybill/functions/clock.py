"""Date and time helpers for ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.numeric import as_column

END_OF_TIME = date(9999, 12, 31)
_EPOCH = date(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_lit(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def minutes_interval(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in seconds as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return exact_seconds_between(start, end).cast("double")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / 60


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / 3600


def add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    """Add seconds to a timestamp, rounding fractional seconds to the nearest microsecond."""
    return as_column(timestamp) + F.expr("INTERVAL 1 SECOND") * seconds


def slot(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains ``timestamp``."""
    return F.floor(
        F.floor(exact_seconds_between(timestamp_lit(_EPOCH), timestamp)).cast("bigint")
        / window_seconds
    )


def floor_time(timestamp: Column | str, window_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window."""
    return add_seconds(
        timestamp_lit(_EPOCH), slot(timestamp, window_seconds) * window_seconds
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def completed_months(start_date: Column | str, as_of: date) -> Column:
    """Return the signed number of whole calendar months from ``start_date`` to ``as_of``."""
    return F.timestamp_diff("MONTH", start_date, F.lit(as_of)).cast("int")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column | str) -> Column:
    """Convert a ``date_key`` back to a date."""
    key = as_column(key)
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)


def time_key(timestamp: Column | str) -> Column:
    """Return an integer HHmm key rounded down to the half hour, e.g. 1430 for 14:59."""
    return F.hour(timestamp) * 100 + F.when(F.minute(timestamp) >= 30, 30).otherwise(0)


def format_iso_seconds(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 truncated to seconds, e.g. 2024-08-30T14:05:09."""
    return F.replace(
        F.substring_index(as_column(timestamp).cast("string"), ".", 1),
        F.lit(" "),
        F.lit("T"),
    )


def parse_iso_seconds(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with second precision.

    Accepts a T or space separator and an optional +00:00 suffix. Returns null for any other input.
    """
    is_iso = as_column(text).rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[0-5]\d(\+00:00)?\z"
    )
    return F.when(is_iso, F.substring(text, 1, 19).try_cast("timestamp_ntz"))
