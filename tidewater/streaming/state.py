"""Keyed state on streams with ``applyInPandasWithState``.

A state function receives one key's new rows of a micro-batch (in chunks,
in no particular order); it sorts them by arrival order, computes its results
with vectorised numpy (cumulative maxima and counts), emits them and keeps a
single number per key.  State is stored in the checkpoint and survives
restarts.  Order across micro-batches is the source's: files or topic offsets
are consumed in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _sorted_batch(pdfs: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    """One key's rows of a micro-batch, sorted by ``order`` (kept as delivered when empty)."""
    frame = pd.concat(list(pdfs), ignore_index=True)
    if not order:
        return frame
    return frame.sort_values(list(order), kind="mergesort").reset_index(drop=True)


def record_highs_stream(
    df: DataFrame, key: str, value: str, order: Sequence[str], floor: float = 0.0
) -> DataFrame:
    """Rows whose ``value`` strictly beats the key's best so far (which starts at ``floor``).

    Rows with a null value are skipped.  The best value per key is the state.
    """
    out_schema = df.schema
    state_schema = T.StructType([T.StructField("best", T.DoubleType())])
    order = list(order)

    def step(key_values, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _sorted_batch(pdfs, order)
        rows = rows[rows[value].notna()]
        best = state.get[0] if state.exists else floor
        values = rows[value].to_numpy(dtype="float64")
        if len(values):
            before = np.maximum.accumulate(np.concatenate([[best], values]))[:-1]
            emitted = rows[values > before]
            state.update((float(max(best, values.max())),))
            yield emitted[[f.name for f in out_schema.fields]]
        else:
            yield rows.iloc[0:0][[f.name for f in out_schema.fields]]

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def running_count_stream(
    df: DataFrame, key: str, order: Sequence[str], out: str = "running_count"
) -> DataFrame:
    """Each row with the number of rows of its key so far (this one included).

    The count per key is the state, so counts continue across micro-batches
    and restarts without repeating or skipping a value.
    """
    out_schema = T.StructType(df.schema.fields + [T.StructField(out, T.LongType())])
    state_schema = T.StructType([T.StructField("n", T.LongType())])
    order = list(order)

    def step(key_values, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _sorted_batch(pdfs, order)
        seen = state.get[0] if state.exists else 0
        rows[out] = np.arange(seen + 1, seen + 1 + len(rows), dtype="int64")
        if len(rows):
            state.update((int(seen + len(rows)),))
        yield rows[[f.name for f in out_schema.fields]]

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def mean_changelog_stream(df: DataFrame, key: str, value: str, order: Sequence[str], places: int = 15) -> DataFrame:
    """Running mean per key as a retract changelog ``(seq, is_add, key, avg_score)``.

    A key's first row adds its mean; a later row whose new mean differs
    exactly from the previous one retracts the old mean and adds the new one;
    an unchanged mean emits nothing.  Values are summed as the decimals they are
    written as, up to ``places``; the state is that sum, as text, and the row count.
    """
    out_schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("is_add", T.BooleanType()),
        T.StructField(key, T.StringType()), T.StructField("avg_score", T.DoubleType()),
    ])
    state_schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType())])
    order, names = list(order), [f.name for f in out_schema.fields]
    unit = 10 ** places

    def step(key_values, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _sorted_batch(pdfs, order)
        rows = rows[rows[value].notna()]
        total, n = (int(state.get[0]), state.get[1]) if state.exists else (0, 0)
        changes = []
        for seq, x in zip(rows["seq"].tolist(), rows[value].tolist()):
            x = round(Decimal(repr(x)) * unit)
            if n == 0:
                changes.append((seq, True, key_values[0], x / unit))
            elif x * n != total:
                changes += [(seq, False, key_values[0], total / (n * unit)),
                            (seq, True, key_values[0], (total + x) / ((n + 1) * unit))]
            total, n = total + x, n + 1
        if n:
            state.update((str(total), n))
        yield pd.DataFrame(changes, columns=names)

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def top2_changelog_stream(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Top two values above 0 per key (0.0 when empty) as a retract changelog.

    A key's first row adds ranks 1 and 2; later rows retract and re-add only
    the ranks whose value changes.  The state is the current two values.
    """
    out_schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("is_add", T.BooleanType()),
        T.StructField("rank", T.IntegerType()), T.StructField(key, T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])
    state_schema = T.StructType([T.StructField("t1", T.DoubleType()), T.StructField("t2", T.DoubleType())])
    order = list(order)

    def step(key_values, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _sorted_batch(pdfs, order)
        rows = rows[rows[value].notna()]
        names = [f.name for f in out_schema.fields]
        if not len(rows):
            yield pd.DataFrame(columns=names)
            return
        seen = state.exists
        t1, t2 = state.get if seen else (0.0, 0.0)
        v = np.maximum(rows[value].to_numpy(dtype="float64"), 0.0)  # values <= 0 never enter
        seq = rows["seq"].to_numpy(dtype="int64")
        best = np.maximum.accumulate(np.concatenate([[t1], v]))       # rank 1 before/after each row
        capped = np.minimum(v, best[:-1])                              # a value paired with the best before it
        second = np.maximum.accumulate(np.concatenate([[t2], capped]))  # rank 2 before/after each row
        frames = []
        for rank, run in ((1, best), (2, second)):
            old, new = run[:-1], run[1:]
            first = np.zeros(len(v), dtype=bool)
            if not seen:
                first[0] = True
            changed = ~first & (old != new)
            frames.append(pd.DataFrame({"seq": seq[changed], "is_add": False, "rank": rank,
                                        key: key_values[0], "score": old[changed]}))
            adds = first | changed
            frames.append(pd.DataFrame({"seq": seq[adds], "is_add": True, "rank": rank,
                                        key: key_values[0], "score": new[adds]}))
        state.update((float(best[-1]), float(second[-1])))
        out = pd.concat(frames, ignore_index=True)
        out["rank"] = out["rank"].astype("int32")
        yield out[names]

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def running_mean_stream(df: DataFrame, key: str, value: str, order: Sequence[str],
                        out: str = "running_avg") -> DataFrame:
    """Each row with a non-null value, with the mean of its key's values so far (inclusive).

    The state is the key's exact integer sum and count; integer values only.
    """
    out_schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField(key, T.StringType()),
                               T.StructField(out, T.DoubleType())])
    state_schema = T.StructType([T.StructField("s", T.LongType()), T.StructField("n", T.LongType())])
    order = list(order)

    def step(key_values, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _sorted_batch(pdfs, order)
        rows = rows[rows[value].notna()]
        s, n = state.get if state.exists else (0, 0)
        values = rows[value].to_numpy(dtype="int64")
        sums = s + np.cumsum(values)
        counts = n + np.arange(1, len(values) + 1)
        if len(values):
            state.update((int(sums[-1]), int(counts[-1])))
        yield pd.DataFrame({"seq": rows["seq"].to_numpy(dtype="int64"), key: key_values[0],
                            out: sums / counts})

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
