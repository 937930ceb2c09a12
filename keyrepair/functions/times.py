"""UTC time bucketing that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned bucket of size ``width``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def utc_day(timestamp: Column | str) -> Column:
    day = timedelta(days=1)
    epoch_days = F.unix_seconds(bucket_start(timestamp, day)) / day.total_seconds()
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as ``YYYY-MM``."""
    return F.date_format(utc_day(timestamp), "yyyy-MM")
