"""Row-count moving frames (a row and the ``P`` rows before it) that stay parallel under skew.

``Window.partitionBy(key).orderBy(...).rowsBetween(-P, 0)`` sorts every row of a
key in one task.  ``moving_count_avg`` cuts each key's order into blocks
(contiguous ranges of an orderable block column) and computes the frame
inside (key, block) windows.  The first ``P`` rows of a block also need the
last ``P`` rows before the block -- its halo.  Those come from a small table
holding only the last ``P`` rows of every (key, block) (a per-group limit
applied before the shuffle): in that table, the ``P`` rows just before a
block's first entry are exactly the last ``P`` rows of all earlier blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moving_count_avg(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    block: Column,
    preceding: int = 2,
    count_name: str = "cnt",
    avg_name: str = "avg",
) -> DataFrame:
    """Add the row count and the mean of non-null ``value_col`` over each row's frame.

    The frame is the row and up to ``preceding`` rows before it of the same
    key in ``order_cols`` order (which must be unique within a key);
    ``block`` must never decrease along that order.
    """
    keys, order_cols = list(keys), list(order_cols)
    p = int(preceding)
    d = df.withColumn("__blk", block)
    order = [F.col(c) for c in order_cols]
    entry = F.struct(*[F.col(c).alias(c) for c in order_cols], F.col(value_col).alias("__v"))

    # Last p rows of every (key, block), then each block's halo from earlier blocks.
    tail_rank = Window.partitionBy(*keys, "__blk").orderBy(*[c.desc() for c in order])
    tails = d.select(*keys, "__blk", *order_cols, value_col).withColumn(
        "__r", F.row_number().over(tail_rank)
    ).where(F.col("__r") <= p)
    before = (
        Window.partitionBy(*keys).orderBy("__blk", *order_cols).rowsBetween(-p, -1)
    )
    first_in_block = Window.partitionBy(*keys, "__blk").orderBy(*order_cols)
    halos = (
        tails.select(
            *keys, "__blk",
            F.collect_list(entry).over(before).alias("__halo"),
            F.row_number().over(first_in_block).alias("__first"),
        )
        .where(F.col("__first") == 1)
        .select(*[F.col(k).alias(f"__hk{i}") for i, k in enumerate(keys)],
                F.col("__blk").alias("__hblk"), F.reverse("__halo").alias("__halo"))
    )

    frame = Window.partitionBy(*keys, "__blk").orderBy(*order).rowsBetween(-p, 0)
    position = Window.partitionBy(*keys, "__blk").orderBy(*order)
    rows = d.select(
        "*",
        (F.row_number().over(position) - 1).alias("__pos"),
        F.count(F.lit(1)).over(frame).alias("__n_in"),
        F.sum(F.col(value_col)).over(frame).alias("__s_in"),
        F.count(F.col(value_col)).over(frame).alias("__c_in"),
    )
    cond = [rows["__blk"] == halos["__hblk"]] + [
        rows[k].eqNullSafe(halos[f"__hk{i}"]) for i, k in enumerate(keys)
    ]
    joined = rows.join(halos, cond, "left")
    need = F.greatest(F.lit(p) - F.col("__pos"), F.lit(0))
    taken = F.slice(F.coalesce(F.col("__halo"), F.array().cast(halos.schema["__halo"].dataType)),
                    1, need)
    taken = F.when(need > 0, taken).otherwise(F.array().cast(halos.schema["__halo"].dataType))
    halo_values = F.transform(taken, lambda e: e["__v"])
    present = F.filter(halo_values, lambda v: v.isNotNull())
    halo_sum = F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v.cast("double"))
    n = F.col("__n_in") + F.size(taken)
    c = F.col("__c_in") + F.size(present)
    s = F.coalesce(F.col("__s_in").cast("double"), F.lit(0.0)) + halo_sum
    return joined.select(
        *[rows[col] for col in df.columns],
        n.cast("long").alias(count_name),
        F.when(c > 0, s / c).alias(avg_name),
    )
