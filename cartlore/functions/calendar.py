"""UTC date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_slot(timestamp: Column | str, duration: timedelta) -> Column:
    """Return a timestamp's tumbling window index. ``duration`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / (duration // timedelta(seconds=1)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, timedelta(days=1)).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(timestamp), "week")


def utc_midnight(epoch_day: int) -> Column:
    """Return the timestamp of midnight UTC, ``epoch_day`` days after 1970-01-01."""
    return F.timestamp_micros(F.lit(epoch_day * to_micros(timedelta(days=1))))
