"""Timestamp, date and date partition helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval, replace, unix_date

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = 1000 * SECONDS_PER_DAY


def timestamp_to_partition(timestamp_ms: int) -> str:
    """Convert epoch milliseconds to the yyyyMMdd partition value for that UTC day."""
    return datetime.fromtimestamp(timestamp_ms // 1000, UTC).strftime("%Y%m%d")


def date_partition(timestamp: Column) -> Column:
    """Return the yyyyMMdd partition value for a date or ``timestamp_ntz``."""
    return replace(timestamp.cast("date").cast("string"), lit("-"))


def is_date_partition(partition: Column) -> Column:
    """Check that a partition value is exactly eight ASCII digits; other values are left over from aborted jobs."""
    return partition.rlike(r"\A[0-9]{8}\z")


def epoch_day(timestamp_ms: Column) -> Column:
    """Convert epoch milliseconds to UTC days since 1970-01-01, matching ``unix_date``."""
    return floor(timestamp_ms / MILLIS_PER_DAY)


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds between two ``timestamp_ntz`` values, rounded down."""
    return floor((end - start).cast("decimal(18,6)") * 1000).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 1970-01-01, rounded down."""
    day = timestamp.cast("date")
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY + (
        timestamp - day.cast("timestamp_ntz")
    ).cast("bigint")
