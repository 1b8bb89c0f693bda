"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.functions.numbers import as_column

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds, to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{count}' SECOND")


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch())


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)").cast("double")


def time_bucket(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the Unix epoch."""
    return F.floor(whole_seconds_between(epoch(), timestamp) / width_seconds)


def day_of_bucket(bucket: Column | str, width_seconds: int) -> Column:
    """Return the day on which a `time_bucket` of `width_seconds` starts, as days since the Unix epoch."""
    return F.floor(as_column(bucket) * width_seconds / DAY)


def date_sequence(start_date: date, end_date: date) -> Column:
    """Return an array of the dates from `start_date` to `end_date`, inclusive."""
    return F.sequence(F.lit(start_date), F.lit(end_date))
