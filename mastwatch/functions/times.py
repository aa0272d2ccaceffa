"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from mastwatch.functions.values import as_column, floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Reader and writer options that preserve microsecond precision in JSON and CSV files.
ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def add_interval(timestamp: Column | str, span: timedelta) -> Column:
    """Add ``span`` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(span))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``duration`` that contains the timestamp."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of length ``duration``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str, tz: str = "UTC") -> Column:
    """Return the local hour (0 to 23) of a timestamp in time zone ``tz``."""
    return pmod(period_number(from_utc_timestamp(timestamp, tz), HOUR), lit(24)).cast(
        "int"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from ``start`` to ``end``."""
    return micros_between(start, end) / 1e6


def parse_timestamp(text: Column | str) -> Column:
    """Parse a full date and time with optional fractional seconds and offset (default UTC); return null if invalid.

    A plain cast would also accept a bare year or date, and would use the session time zone when there is no offset.
    """
    text = as_column(text)
    text_with_offset = when(
        text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    return text_with_offset.try_cast("timestamp_ltz")
