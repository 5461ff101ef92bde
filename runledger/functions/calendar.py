"""Date and time functions for `timestamp_ntz` values, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column


def timestamp_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from a string such as '2025-07-01' or '2025-07-01 12:00:00'."""
    return F.lit(text).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal from a timedelta."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight."""
    return day_of(timestamp).cast("timestamp_ntz")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return F.date_format(day_of(timestamp), "yyyy-MM")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential month number, for computing differences in calendar months."""
    date = day_of(timestamp)
    return F.year(date) * 12 + F.month(date)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")
