"""Finds the windows of texts that other texts hold too, by exchanging hashes.

Every task turns its windows into 64-bit hashes and sends each range of hashes
(a block) as one row.  A block sees all equal windows of the corpus and answers
with their places.  What a task can decide alone it doesn't ask: of a window
that very many texts share, each task sends one or two, so no block grows with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKET = "block int, keys binary, ids binary, counts binary, at binary, codes binary"
PACKET_ARROW = pa.schema([("block", pa.int32()), *((c, pa.binary()) for c in ("keys", "ids", "counts", "at", "codes"))])
#: Documents without an id come after all others.
LAST = np.iinfo(np.int64).max


def row_key() -> Column:
    """Tells rows apart that share an id; rows equal in id and text share it, and all answers."""
    return F.xxhash64("doc_id", "text")


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, all first bytes first: steady high bytes then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :width].T).tobytes()


def _values(data: bytes, width: int, dtype: str) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    out[:, :width] = planes.T
    return out.ravel().view(dtype)


def packets(codes, owner, at, keys, ids, blocks: int, earlier: bool) -> pa.RecordBatch:
    """Rows that ask for the windows with hashes ``codes`` at ``at`` in texts ``owner`` (ascending).

    ``keys`` and ``ids`` are those of the texts.  ``earlier``: only texts with a
    smaller id count.
    """
    order = np.lexsort((ids[owner], codes))
    new = np.ones(len(order), bool)
    new[1:] = codes[order][1:] != codes[order][:-1]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    source = ids[owner[order]][first][group] if len(first) else np.zeros(0, np.int64)
    known = ids[owner[order]] > source if earlier else np.arange(len(order)) - first[group] > 1
    block = np.empty(len(order), np.int64)
    value = np.empty(len(order), np.uint64)
    block[order] = np.where(known, blocks + (int(keys[0]) if len(keys) else 0) % blocks, ((codes[order] >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32))
    value[order] = np.where(known, source.view(np.uint64), codes[order])
    order = np.argsort(block, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        if len(part):
            own = owner[part]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            step = np.diff(at[part], prepend=0)
            step[starts] = at[part][starts]
            texts = own[starts]
            rows.append((int(block[part[0]]), keys[texts].tobytes(), ids[texts].tobytes(),
                         np.diff(np.append(starts, len(part))).astype("<u4").tobytes(), _planes(step.astype("<u4"), 4),
                         _planes(value[part], 8 if block[part[0]] >= blocks else 7)))
    return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(PACKET_ARROW)], schema=PACKET_ARROW)


ANSWER = "part int, keys binary, counts binary, at binary, sources binary"


def found_windows(asked: DataFrame, blocks: int, earlier: bool) -> DataFrame:
    """Places of shared windows, packed by the part (of ``blocks``) that their texts' keys fall into."""
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows.block.iloc[0] >= blocks
        keys, ids, at, codes = [], [], [], []
        for r in rows.itertuples():
            counts = np.frombuffer(r.counts, "<u4")
            keys.append(np.repeat(np.frombuffer(r.keys, np.int64), counts))
            ids.append(np.repeat(np.frombuffer(r.ids, np.int64), counts))
            at.append(_places(r.at, counts))
            codes.append(_values(r.codes, 8 if known else 7, "<u8"))
        keys, ids, at, codes = map(np.concatenate, (keys, ids, at, codes))
        if known:
            source = codes.view(np.int64)
        else:
            order = np.argsort(codes, kind="stable")
            first = np.flatnonzero(np.diff(codes[order], prepend=codes[order[0]] + np.uint64(1)))
            size = np.diff(np.append(first, len(order)))
            least = np.repeat(np.minimum.reduceat(ids[order], first), size)
            shared = ids[order] > least if earlier else np.repeat(size, size) > 1
            order, source = order[shared], least[shared]
            keys, at = keys[order], at[order]
        part = keys % blocks
        order = np.lexsort((at, keys, part))
        out = []
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(own):
                starts = np.flatnonzero(np.diff(keys[own], prepend=keys[own[0]] + 1))
                step = np.diff(at[own], prepend=0)
                step[starts] = at[own][starts]
                out.append((int(part[own[0]]), keys[own][starts].tobytes(), np.diff(np.append(starts, len(own))).astype("<u4").tobytes(),
                            _planes(step.astype("<u4"), 4), _planes(source[own], 8)))
        return pd.DataFrame(out, columns=["part", "keys", "counts", "at", "sources"])

    return asked.groupBy("block").applyInPandas(answer, ANSWER)


def _places(packed: bytes, counts: np.ndarray) -> np.ndarray:
    """Places from steps that start anew with each text."""
    step = _values(packed, 4, "<u4").astype(np.int64)
    total, starts = np.cumsum(step), np.cumsum(counts, dtype=np.int64) - counts
    # Steps are kept modulo 2**32, since a text's places may come in any order.
    return (total - np.repeat(total[starts] - step[starts], counts)) & 0xFFFFFFFF


class Places:
    """The answers for one part: for a text's key, the ascending places of its shared windows and, if asked for, their sources."""

    def __init__(self, rows: pa.Table, sources: bool = True):
        found = rows.select(["keys", "counts", "at", *["sources"] * sources]).filter(pc.is_valid(rows.column("keys"))).to_pylist()
        self.keys = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["keys"], np.int64) for r in found)]))
        # A text's number and a place in it make one value, since parts have millions of places.
        placed = [np.zeros(0, np.int64)]
        for r in found:
            counts = np.frombuffer(r["counts"], "<u4")
            placed.append(np.repeat(np.searchsorted(self.keys, np.frombuffer(r["keys"], np.int64)) << 32, counts) | _places(r["at"], counts))
        self.placed, self.sources = np.concatenate(placed), None
        if sources:
            order = np.argsort(self.placed, kind="stable")
            self.placed = self.placed[order]
            self.sources = np.concatenate([np.zeros(0, np.int64), *(_values(r["sources"], 8, "<i8") for r in found)])[order]
        else:
            self.placed.sort()

    def __call__(self, key: int) -> tuple[np.ndarray, np.ndarray | None]:
        i = int(np.searchsorted(self.keys, key))
        known = i < len(self.keys) and self.keys[i] == key
        a, b = np.searchsorted(self.placed, [i << 32, (i + 1) << 32]) if known else (0, 0)
        at, first = np.unique(self.placed[a:b] & 0xFFFFFFFF, return_index=True)
        return at, None if self.sources is None else self.sources[a:b][first]


def with_answers(rows: DataFrame, answers: DataFrame, blocks: int, finish, schema: str) -> DataFrame:
    """``finish(texts, answers)``, Arrow tables, for every part of ``rows`` (with ``key``)."""
    rows = rows.withColumn("part", F.pmod("key", F.lit(blocks)).cast("int"))
    return rows.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(finish, schema)


def ids_of(column) -> np.ndarray:
    """An Arrow column of ids, nulls as ``LAST``."""
    return column.fill_null(LAST).to_numpy(zero_copy_only=False)
