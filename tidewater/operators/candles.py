"""Open/high/low/close candles.

Open is the price with the smallest event time and close the one with the
largest; equal event times are ordered by arrival (``seq``), so the first
arrival opens and the last closes.  ``min_by``/``max_by`` over a
``(ts, seq)`` struct keep constant state per group and combine map-side,
unlike buffering and sorting each window's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import round_half_up


def ohlc(
    df: DataFrame,
    group_cols: Sequence[str],
    price: str = "price",
    ts: str = "ts_ms",
    seq: str = "seq",
    rounding: int | None = None,
    count_col: str | None = "tick_count",
) -> DataFrame:
    """Candles per ``group_cols`` (instrument and window bounds)."""
    order = F.struct(F.col(ts), F.col(seq))
    cols = {
        "open_price": F.min_by(price, order),
        "highest_price": F.max(price),
        "lowest_price": F.min(price),
        "close_price": F.max_by(price, order),
    }
    if rounding is not None:
        cols = {k: round_half_up(v, rounding) for k, v in cols.items()}
    aggs = [v.alias(k) for k, v in cols.items()]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*group_cols).agg(*aggs)
