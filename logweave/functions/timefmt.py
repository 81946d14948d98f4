"""Rendering instants as UTC text, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ.

    It is counted from the epoch, since local wall time is ambiguous when summer time ends.
    """
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.unix_micros(ts.cast("timestamp")) * F.expr("INTERVAL '0.000001' SECOND")


def utc_text(ts: Column, pattern: str) -> Column:
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(ts))


def log_key(ts: Column) -> Column:
    """``[yyyy-MM-dd HH:mm:ss]`` of an instant in UTC, cut to whole seconds."""
    return F.concat(F.lit("["), utc_text(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("]"))


def micros_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    return utc_text(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
