"""Passages that a document copies from earlier ones, by relative Lempel-Ziv factors.

All documents are the reference.  Its index holds every run of ``words`` words
with the smallest document that has it, cut into blocks by hash.  A document is
parsed greedily from left to right: a factor starts at the next run that the
index knows from an earlier document and goes on as long as the same document
keeps supplying it.  Runs across the boundary of two factors are looked up like
any other, so factors that overlap or touch join to one span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_windows import PACKET, Places, found_windows, ids_of, packets, row_key, with_answers
from .tables import block_count
from .tokens import slices
from .words import words_of

FACTOR = "array<struct<start:long,length:long,source:long>>"


def factors(at: np.ndarray, sources: np.ndarray, words: int) -> list[dict]:
    """Factors of a document whose runs at ``at`` (ascending) are known from ``sources``."""
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(sources) != 0)) + 1
    return [{"start": int(at[a]), "length": int(at[b - 1] - at[a]) + words, "source": int(sources[a])}
            for a, b in zip([0, *cuts], [*cuts, len(at)]) if b > a]


def without_copies(docs: DataFrame, words: int = 13, bytes_per_block: int = 12 << 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``text`` of the words left, ``factors``.

    A word goes if it lies in a run of ``words`` words that starts in a document
    with a smaller ``doc_id`` too; runs are judged on the input.  Null texts
    have no words.  Documents without an id come after all others; rows that
    share an id are not copies of each other.
    """
    blocks = block_count(docs, bytes_per_block)

    def ask(batches):
        for batch in batches:
            for i, j in slices(batch.column("text"), 3 << 20):
                part = batch.slice(i, j - i)
                found = words_of(part.column("text"))
                at, codes = found.windows(words)
                owner = found.text[at]
                yield packets(codes, owner, at - found.first[owner], part.column("key").to_numpy(), ids_of(part.column("doc_id")), blocks, True)

    def remove(texts, answers):
        found, out = Places(answers), []
        for doc, text, key in zip(*(texts.column(c).to_pylist() for c in ("doc_id", "text", "key"))):
            own = (text or "").encode().split()
            at, sources = found(key)
            gone = np.zeros(len(own) + 1, np.int64)
            gone[at] += 1
            np.subtract.at(gone, at + words, 1)
            gone = np.cumsum(gone)[:-1] > 0
            kept = b" ".join([w for w, g in zip(own, gone.tolist()) if not g]).decode()
            out.append((doc, len(own), int(gone.sum()), kept, factors(at, sources, words)))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(),
                 pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source", pa.int64())]))]
        return pa.table([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)],
                        ["doc_id", "n_words", "n_removed", "text", "factors"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("key", row_key())
    answers = found_windows(rows.mapInArrow(ask, PACKET), blocks, True)
    return with_answers(rows, answers, blocks, remove, f"doc_id long, n_words long, n_removed long, text string, factors {FACTOR}")
