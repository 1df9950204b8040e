"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts values that
fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import matches

YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_AFTER_YEAR_PATTERN = r"-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column, years: str = YEAR_PATTERN) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format whose year matches the ``years`` regex."""
    return F.when(
        matches(text, years + _AFTER_YEAR_PATTERN), text.try_cast("timestamp_ntz")
    )


def timestamp_ntz_literal(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Build an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def epoch_seconds(moment: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    days = F.unix_date(moment.cast("date")).cast("bigint")
    return (
        days * 86400 + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)
    )


def interval_index(moment: Column, duration_seconds: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned interval containing the timestamp (start inclusive)."""
    return F.floor(epoch_seconds(moment) / duration_seconds)


def interval_start(index: Column, duration_seconds: int) -> Column:
    """Return the start timestamp of an interval identified by :func:`interval_index`."""
    return F.expr(_EPOCH) + index * seconds_interval(duration_seconds)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
