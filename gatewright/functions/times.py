"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time truncated to whole seconds."""
    return (end - start).cast("long")


def day_of(timestamp: Column) -> Column:
    return timestamp.cast("date")


def week_of(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: Column) -> Column:
    return F.trunc(day_of(timestamp), "month")
