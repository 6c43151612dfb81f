"""Training sequences of one document each, by powers of two.

A document's ids are cut into pieces whose lengths are powers of two: as many
of the longest as fit, then one for each binary digit of the rest.  Each piece
is a sequence of its own, so none crosses documents and none needs padding;
batches are drawn from sequences of equal length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder, slices


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none above ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, vocabulary: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per sequence of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` (0: a sequence holds one piece).  Every document ends with
    ``end_id``; a null or empty text is that id alone.  Repeated rows and null
    keys are documents like any other.  ``longest`` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        for batch in batches:
            keys, texts = batch.column("doc_id"), batch.column("text")
            for i, j in slices(texts, 4 << 20):
                doc, start, length, ids, total = [], [], [], [], []
                for k, x in enumerate(encoder(vocabulary)(texts.slice(i, j - i)), i):
                    x += end
                    at = 0
                    for size in piece_lengths(len(x) // 4, longest):
                        doc.append(k)
                        start.append(at)
                        length.append(size)
                        ids.append(x[4 * at:4 * (at + size)])
                        total.append(len(x) // 4)
                        at += size
                yield pa.record_batch(
                    [keys.take(pa.array(doc, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Store packed sequences in one folder per length, from which batches of equal shape are read."""
    sequences.write.partitionBy("length").parquet(folder)
