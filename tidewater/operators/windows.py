"""Tumbling and sliding event-time windows over epoch-number time columns.

Windows are half-open ``[start, end)``, aligned to the epoch (plus an optional
offset) and carry no row when empty.  Assignment is a projection (tumbling) or
a bounded explode of ``size / slide`` copies (sliding), so it stays inside
whole-stage code generation; the aggregation after it is an ordinary
partial/final ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import floor_to


def with_tumbling(
    df: DataFrame, ts_col: str, size: int, offset: int = 0,
    start: str = "window_start", end: str = "window_end",
) -> DataFrame:
    """Add the bounds of the tumbling window of ``size`` (same unit as ``ts_col``)."""
    s = floor_to(F.col(ts_col), size, offset)
    return df.withColumn(start, s).withColumn(end, s + F.lit(size))


def with_sliding(
    df: DataFrame, ts_col: str, size: int, slide: int,
    start: str = "window_start", end: str = "window_end",
) -> DataFrame:
    """One row per sliding window holding the row: ``size / slide`` windows each."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    last = floor_to(F.col(ts_col), slide)
    starts = F.array(*[last - F.lit(k * slide) for k in range(size // slide)])
    return df.withColumn(start, F.explode(starts)).withColumn(end, F.col(start) + F.lit(size))


def as_instants(df: DataFrame, unit_ms: int, *cols: str) -> DataFrame:
    """Turn epoch-number bound columns (``unit_ms`` milliseconds per unit) into timestamps."""
    for c in cols:
        df = df.withColumn(c, F.timestamp_millis(F.col(c) * F.lit(unit_ms)))
    return df


def window_struct(start: Column, end: Column) -> Column:
    """Bounds as Spark's ``struct<start,end>`` window value."""
    return F.struct(start.alias("start"), end.alias("end"))


def apply_per_window(
    df: DataFrame, keys: list[str], ts_col: str, size: int, fn, schema: str,
) -> DataFrame:
    """Run a pandas function over all rows of each (key, tumbling window) group.

    ``fn(pdf)`` receives the group's rows with ``window_start`` and
    ``window_end`` columns and returns a pandas DataFrame of ``schema``.  This
    is the hook for logic no native aggregate expresses; each group is held in
    memory by one task, so prefer ``groupBy(...).agg`` whenever it can.
    """
    windowed = with_tumbling(df, ts_col, size)
    return windowed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)
