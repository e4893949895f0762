"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _floor_div(microseconds: Column, unit: timedelta) -> Column:
    """Divide by ``unit``, rounding toward negative infinity."""
    unit_micros = F.lit(to_micros(unit))
    return F.call_function(
        "div", microseconds - F.pmod(microseconds, unit_micros), unit_micros
    )


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket that contains ``timestamp``, counted from the epoch."""
    return _floor_div(F.unix_micros(timestamp), width)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return _floor_div(
        F.unix_micros(end) - F.unix_micros(start), timedelta(milliseconds=1)
    )


def elapsed_exceeds(threshold: timedelta, start: Column, end: Column) -> Column:
    """Check whether the time elapsed from ``start`` to ``end`` exceeds ``threshold``."""
    return F.unix_micros(end) - F.unix_micros(start) > to_micros(threshold)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    hour = timedelta(hours=1)
    return F.timestamp_micros(time_bucket(timestamp, hour) * to_micros(hour))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as yyyyMMddHHmmss."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.translate(utc_ntz.cast("string"), "-: ", "")
