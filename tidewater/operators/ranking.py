"""Top-k and per-group rankings with total orderings.

``top_k`` plans as ``TakeOrderedAndProject``: every task keeps its own k best
rows and only those are merged, so the sort never sees the whole table.
``rank_top`` filters ``row_number() <= k`` per group, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so a group with millions of
rows sends only k of them per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_top(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
