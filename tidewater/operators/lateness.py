"""Event-time lateness in arrival order, computed deterministically.

A stream's watermark after some rows is the largest event time among them
minus the allowed disorder (``delay``).  For a row with window end ``end`` and
``m`` the largest event time among strictly earlier rows:

* ``on_time``  -- ``m`` is null or ``m - delay < end``: counted in the window's
  first result;
* ``late``     -- ``end <= m - delay < end + lateness``: counted, and the
  window is emitted again;
* ``dropped``  -- otherwise: not counted; routed to a side output.

These are the limits of a stream whose watermark moves after every row, so
the batch result does not depend on micro-batch timing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_to

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def lateness_status(prior_max: Column, window_end: Column, delay=0, lateness=0) -> Column:
    """``on_time``, ``late`` or ``dropped`` for a row of the window ending at ``window_end``."""
    mark = prior_max - F.lit(delay)
    return (
        F.when(prior_max.isNull() | (mark < window_end), F.lit(ON_TIME))
        .when(mark < window_end + F.lit(lateness), F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )


def kept_by_watermark(prior_max: Column, window_end: Column, delay=0) -> Column:
    """True when the row still reaches its window (no allowed lateness)."""
    return prior_max.isNull() | ((prior_max - F.lit(delay)) < window_end)


def with_closing_mark(ends: DataFrame, seen: DataFrame, size: int, delay: int = 0, offset: int = 0,
                      end: str = "window_end", out: str = "closed_at") -> DataFrame:
    """Add to each window end the first event time of ``seen`` that closed it (null: none did).

    ``seen`` (one column) holds the largest event times a stream has shown; the first that
    reaches an end plus ``delay`` is also the smallest.  Only the smallest between two
    window ends can be it, so one row per window is left to look through.
    """
    time = F.col(seen.columns[0])
    reached = seen.where(time.isNotNull()).groupBy(floor_to(time - F.lit(delay), size, offset).alias(end)).agg(F.min(time).alias("mark"))
    wanted = ends.select(end).distinct().withColumn("mark", F.lit(None).cast("long"))
    later = Window.orderBy(F.desc(end), F.desc_nulls_last("mark")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = reached.withColumn("asked", F.lit(False)).unionByName(wanted.withColumn("asked", F.lit(True)))
    found = marks.withColumn(out, F.min("mark").over(later)).where("asked").select(end, out)
    return ends.join(found, end, "left")
