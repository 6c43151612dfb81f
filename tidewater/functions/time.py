"""Time helpers on epoch numbers.

Window bounds and dates are computed with integer arithmetic on epoch values,
so they are aligned to the epoch in UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(col: Column, size: int, offset: int = 0) -> Column:
    """Start of the ``size``-wide epoch-aligned window (shifted by ``offset``) holding ``col``."""
    off = offset % size
    return (F.floor((col - F.lit(off)) / F.lit(size)) * F.lit(size) + F.lit(off)).cast("long")


def epoch_ms_to_timestamp(col: Column) -> Column:
    """Epoch milliseconds as a UTC instant, keeping the milliseconds."""
    return F.timestamp_millis(col)


def epoch_s_to_timestamp(col: Column) -> Column:
    """Epoch seconds as a UTC instant."""
    return F.timestamp_seconds(col)


def utc_date_of_s(col: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(col / F.lit(86400)).cast("int"))


def utc_date_of_ms(col: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(col / F.lit(86_400_000)).cast("int"))


def format_in_zone(ts: Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a UTC instant as wall-clock text of ``zone`` (session time zone must be UTC)."""
    return F.date_format(F.from_utc_timestamp(ts, zone), fmt)


def hour_bucket(ts_ms: Column) -> Column:
    """Folder name ``yyyy-MM-dd--HH`` of the UTC hour of epoch milliseconds."""
    return F.date_format(F.timestamp_millis(ts_ms), "yyyy-MM-dd--HH")
