"""Quality rules judged together with the site that a document comes from.

Each document is measured against simple rules.  Failures are counted per host
and the host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to them, so that a host of three pages is not condemned for one.
The host's verdict then joins the document's own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

from .tokens import slices
from .words import text_bytes, words_of

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated(words, n: int = 3) -> np.ndarray:
    """Marks the words in ``n``-word windows that their text holds twice or more."""
    at, code = words.windows(n)
    key = code ^ (words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, back, count = np.unique(key, return_inverse=True, return_counts=True)
    at = at[count[back] > 1]
    steps = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps)[:-1] > 0


def _lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and those equal to an earlier one."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def text_counts(texts) -> dict[str, np.ndarray]:
    """The measures in ``COUNTS`` for each text of an Arrow string array."""
    data, offsets = text_bytes(texts)
    words = words_of(texts)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    total = lambda values: np.bincount(words.text, values, len(texts)).astype(np.int64)
    lines = np.array([_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    return {
        "n_words": np.diff(words.first), "word_chars": total(points[words.end] - points[words.start]),
        "n_symbols": np.diff(symbols[offsets]), "n_lines": lines[:, 0], "n_dup_lines": lines[:, 1],
        "n_repeat_words": total(_repeated(words)),
    }


def measure(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id``, ``host`` and the counts of every document's whole text."""
    def count(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                found = text_counts(part.column("text"))
                yield pa.record_batch([part.column("doc_id"), part.column("host"), *map(pa.array, found.values())],
                                      ["doc_id", "host", *found])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text")
    return rows.mapInArrow(count, "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS))


def judge(docs: DataFrame, host: str = "source", reject: float = 0.5, trust: float = 0.02) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``host_rate`` and ``kept``.

    A document fails outright if it has under 50 words or if more than half of
    them lie in repeated three-word windows.  It is suspect if symbols exceed a
    tenth of its words or repeated lines three tenths of its lines.  A host
    whose shrunk failure rate is above ``reject`` loses all its documents; below
    ``trust`` it keeps suspect ones.  Null or empty texts fail.  Documents
    without a host are judged alone, as from an average host.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    suspect = (10 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
    rows = materialize(measure(docs, host).withColumns({"base_failed": base, "suspect": suspect}))
    hosts = rows.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("base_failed") | F.col("suspect")).alias("failed"))
    # Method of moments over hosts: the beta prior's mean, and its weight in documents.
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg((F.sum("failed") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
                      F.avg(1 / F.col("n")).alias("noise"))
    own = F.greatest(F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-4))
    prior = prior.select("mean", F.greatest(F.col("mean") * (1 - F.col("mean")) / own - 1, F.lit(1.0)).alias("weight"))
    # One row joins every host.
    rates = hosts.join(F.broadcast(prior)).select(
        "host", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate"))
    host_rate = F.coalesce("host_rate", F.lit((reject + trust) / 2))
    kept = ~F.col("base_failed") & (host_rate <= reject) & (~F.col("suspect") | (host_rate < trust))
    return rows.join(rates, "host", "left").select("doc_id", *COUNTS, "base_failed", "host_rate", kept.alias("kept"))
