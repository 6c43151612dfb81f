"""Running aggregates in arrival order that stay parallel under skew.

Many results depend on "every earlier row": the largest event time seen before
a row (its watermark), a key's running count, a student's best score so far.
A window ``partitionBy(key).orderBy(seq)`` would put a hot key -- or, without a
key, the whole table -- into one task.  ``running`` instead computes a
segmented scan:

1. Cut the arrival order column into ``blocks`` of contiguous ranges.  The
   block width comes from one small statistics query, so a block holds about
   ``rows_per_block`` rows however the data grows.
2. Aggregate every (key, block) -- a map-side-combined shuffle of one row per
   (key, block).
3. Take the running aggregate over earlier blocks on that small table.  Per
   key it has at most ``max_blocks`` rows, so its window never grows with the
   data.
4. Finish with a window inside each (key, block) and combine it with the
   prefix of earlier blocks.  The big side is shuffled once, by (key, block);
   the join to the prefix table reuses that partitioning.

Supported kinds are the decomposable aggregates ``max``, ``min``, ``sum`` and
``count``.  Sums over doubles should be given exact decimal inputs (see
``functions.numbers.exact_decimal``) when the result must not depend on how
rows fall into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1 << 20
DEFAULT_MAX_BLOCKS = 1 << 16

# Order-column statistics per (plan, column), reused within a session.  Any
# low bound and width give correct blocks (contiguous ranges of the order);
# the statistics only balance them, so a cached value never changes a result.
_STATS: dict[tuple[int, str], tuple[int, int, int]] = {}
_STATS_LIMIT = 256


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column, kind and input expression."""

    name: str
    kind: str
    expr: Column


def _block_aggregate(kind: str, expr: Column) -> Column:
    return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[kind](expr)


def _merge_aggregate(kind: str, expr: Column) -> Column:
    return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[kind](expr)


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "max":
        return F.greatest(before, within)
    if kind == "min":
        return F.least(before, within)
    if kind == "count":
        return (F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))).cast("long")
    # sum: null only when no earlier value at all was non-null
    return F.when(before.isNull() & within.isNull(), F.lit(None)).otherwise(
        F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    )


def arrival_blocks(
    df: DataFrame,
    order_col: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    max_blocks: int = DEFAULT_MAX_BLOCKS,
) -> Column:
    """Column numbering contiguous ranges of the integer ``order_col``.

    Runs one aggregate query (min, max and count of ``order_col``; reused for
    the same plan within a session) and returns ``(order_col - min) div width``.  With a unique order column a block never
    holds more than ``width`` rows; the number of blocks is at least a few per
    core, so small inputs still spread over the cluster, and at most
    ``max_blocks``.
    """
    cache_key = (df.semanticHash(), order_col)
    cached = _STATS.get(cache_key)
    if cached is None:
        stats = df.agg(
            F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(order_col).alias("n")
        ).first()
        if stats is None or stats["n"] == 0:
            return F.lit(0).cast("long")
        cached = (int(stats["lo"]), int(stats["hi"]), int(stats["n"]))
        if len(_STATS) >= _STATS_LIMIT:
            _STATS.clear()
        _STATS[cache_key] = cached
    return equal_blocks(df.sparkSession, order_col, *cached, rows_per_block, max_blocks)


def equal_blocks(
    spark: SparkSession, order_col: str, lo: int, hi: int, n: int,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, max_blocks: int = DEFAULT_MAX_BLOCKS,
) -> Column:
    """Column numbering equal ranges of ``order_col``, whose ``n`` values lie between ``lo`` and ``hi``."""
    wanted = max(4 * spark.sparkContext.defaultParallelism, math.ceil(n / rows_per_block))
    blocks = max(1, min(wanted, max_blocks, n))
    width = max(1, math.ceil((hi - lo + 1) / blocks))
    return F.expr(f"(`{order_col}` - {lo}) div {width}")


def running(
    df: DataFrame,
    order_col: str | Sequence[str],
    aggs: Sequence[Agg],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates over earlier rows (by ``order_col``) of the same key.

    With ``inclusive`` the row itself counts ("so far, this row included");
    otherwise only strictly earlier rows count and the first row of a key gets
    null (0 for ``count``).  The order must be unique within a key.  A
    composite order (several columns) needs an explicit ``block``: any
    orderable column that never decreases along the order, such as
    ``struct(file, line_no div 4096)``.
    """
    keys = list(keys)
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    if block is None:
        if len(order_cols) != 1:
            raise ValueError("a composite order needs an explicit block column")
        block = arrival_blocks(df, order_cols[0])
    blk = "__blk"
    # The key as one never-null struct: null key values group together, and the
    # join below uses the very columns the window partitions by, so the big
    # side is shuffled once.
    part_cols = [blk]
    d = df.withColumn(blk, block)
    if keys:
        d = d.withColumn("__key", F.struct(*[F.col(k) for k in keys]))
        part_cols = ["__key", blk]

    partial = d.groupBy(*part_cols).agg(
        *[_block_aggregate(a.kind, a.expr).alias(f"__p{i}") for i, a in enumerate(aggs)]
    )
    over_blocks = Window.partitionBy(*part_cols[:-1]).orderBy(blk).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = partial.select(
        *part_cols,
        *[_merge_aggregate(a.kind, F.col(f"__p{i}")).over(over_blocks).alias(f"__b{i}")
          for i, a in enumerate(aggs)],
    )

    frame_end = Window.currentRow if inclusive else -1
    within_block = (
        Window.partitionBy(*part_cols).orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    rows = d.select(
        "*",
        *[_block_aggregate(a.kind, a.expr).over(within_block).alias(f"__w{i}")
          for i, a in enumerate(aggs)],
    )
    joined = rows.join(prefix, on=part_cols, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(a.kind, F.col(f"__b{i}"), F.col(f"__w{i}")).alias(a.name)
          for i, a in enumerate(aggs)],
    )


def prior_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str = "prior_max",
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add the largest ``value_col`` among strictly earlier rows (null for the first).

    Without keys this is the event-time high-water mark of a whole stream at
    the moment each row arrives -- the basis of watermarks and lateness.
    """
    return running(
        df, order_col, [Agg(out_col, "max", F.col(value_col))], keys=keys,
        inclusive=False, block=block,
    )
