"""Bounded-error summaries: heavy hitters in one pass.

``frequent_items`` keeps a Misra-Gries summary of ``capacity`` counters per
partition (built with pandas inside ``mapInPandas`` while Spark partitions the
scan).  Each partition's counters underestimate by at most ``P_i/(capacity+1)``
and summing them over partitions keeps the bound: every merged estimate lies in
``[c - P/(capacity+1), c]``.  Only ``capacity`` rows per partition are shuffled,
whatever the number of distinct items or the skew towards a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUMMARY = T.StructType([
    T.StructField("item", T.LongType()),
    T.StructField("est", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep positives."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"].dropna().astype("int64")
            total += len(items)
            counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            counts = _reduce(counts, capacity)
        out = pd.DataFrame({"item": counts.index.astype("int64"), "est": counts.values.astype("int64")})
        out["is_total"] = False
        totals = pd.DataFrame({"item": [0], "est": [total], "is_total": [True]})
        yield pd.concat([out, totals], ignore_index=True)

    return summarise


def frequent_items(
    df: DataFrame, item_col: str, min_share: float, capacity: int = 2000,
    item_name: str = "item_id", est_name: str = "est_views",
) -> DataFrame:
    """Items whose estimated share of rows is at least ``min_share`` minus the error bound.

    Returns every item whose true count is at least ``min_share * P`` (``P`` the
    number of non-null items), with its estimate.  An item can only be
    returned when its true count is at least ``(min_share - 1/(capacity+1)) * P``.
    """
    summary = df.select(F.col(item_col).cast("long").alias("item")).mapInPandas(
        _summaries(capacity), _SUMMARY
    )
    merged = summary.groupBy("item", "is_total").agg(F.sum("est").alias("est"))
    total = merged.where("is_total").select(F.lit(1).alias("__one"), F.col("est").alias("__p"))
    items = merged.where(~F.col("is_total")).withColumn("__one", F.lit(1))
    # ``total`` has exactly one row, so broadcasting it is always safe.
    joined = items.join(F.broadcast(total), "__one")
    slack = 1.0 / (capacity + 1)
    keep = F.col("est") >= (F.lit(min_share - slack) * F.col("__p"))
    return joined.where(keep).select(
        F.col("item").alias(item_name), F.col("est").cast("long").alias(est_name)
    )
