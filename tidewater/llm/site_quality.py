"""Document quality from its own text and from the site and section it lies in.

A classifier reads each text alone.  Its scores are averaged per site and per
section of a site; a mean over few documents is shrunk towards the level above,
by a weight that the spread between groups gives.  What a document's section
says beyond the whole corpus is added to its own evidence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

from .classifier import Logistic
from .host_rules import text_counts
from .tokens import slices
from .words import text_bytes


def text_features(texts) -> np.ndarray:
    """Shares of symbols, capitals, shouts and repetition, and lengths, for each text."""
    n = text_counts(texts)
    data, offsets = text_bytes(texts)
    share = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets]) / (np.diff(offsets) + 1)
    words = n["n_words"] + 1
    return np.column_stack([
        np.log(words), n["word_chars"] / words, np.sqrt(n["n_symbols"] / words), n["n_repeat_words"] / words,
        n["n_dup_lines"] / (n["n_lines"] + 1), share((data >= 65) & (data <= 90)), np.sqrt(share(data == 33))])


def _logit(p: Column) -> Column:
    return F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))


def _shrunk(groups: DataFrame, above: str, name: str) -> DataFrame:
    """Adds the posterior mean ``name`` of groups (``n``, ``total``) whose prior mean is the column ``above``."""
    mean = F.col("total") / F.col("n")
    spread = groups.agg(F.coalesce(F.avg((mean - F.col(above)) ** 2 - F.col(above) * (1 - F.col(above)) / F.col("n")), F.lit(0.0)).alias("s"),
                        F.coalesce(F.avg(F.col(above) * (1 - F.col(above))), F.lit(0.25)).alias("v"))
    weight = spread.select(F.least(F.greatest(F.col("v") / F.greatest("s", F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(1e4)).alias("weight"))
    # One row joins every group.
    return groups.join(F.broadcast(weight)).withColumn(
        name, (F.col("total") + F.col("weight") * F.col(above)) / (F.col("n") + F.col("weight"))).drop("weight")


def judge_quality(docs: DataFrame, rows: DataFrame, site: str = "source", section: str = "lang", keep: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, ``text_score``, ``site_score``, ``section_score``, ``score``, ``kept``.

    ``rows`` (``text``, ``label``; 1 is good) is a bounded labelled sample.
    Scores run from 0 to 1; documents with ``score >= keep`` are kept.  A null
    text counts as an empty one; documents without a site or section form one.
    """
    def learn(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                x = text_features(part.column("text")).tolist()
                yield pa.record_batch([pa.array(x, pa.list_(pa.float64())), part.column("label")], ["x", "label"])

    sample = rows.mapInArrow(learn, "x array<double>, label int").collect()
    classifier = Logistic(np.array([r.x for r in sample]).reshape(-1, 7), np.array([r.label for r in sample], float))

    def read(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                scores = pa.array(classifier(text_features(part.column("text"))))
                yield pa.record_batch([*(part.column(c) for c in ("doc_id", "site", "section")), scores],
                                      ["doc_id", "site", "section", "text_score"])

    named = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    scored = materialize(docs.select(F.col("doc_id").cast("long"), named(site, "site"), named(section, "section"), "text").mapInArrow(
        read, "doc_id long, site string, section string, text_score double"))
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("total"))
    whole = sections.agg((F.sum("total") / F.sum("n")).alias("corpus_score"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(F.broadcast(whole))
    sites = _shrunk(sites, "corpus_score", "site_score").select("site", "site_score", "corpus_score")
    sections = _shrunk(sections.join(sites, "site"), "site_score", "section_score").drop("n", "total")
    logit = _logit(F.col("text_score")) + _logit(F.col("section_score")) - _logit(F.col("corpus_score"))
    return scored.join(sections, ["site", "section"]).withColumn("score", 1 / (1 + F.exp(-logit))).select(
        "doc_id", "text_score", "site_score", "section_score", "score", (F.col("score") >= keep).alias("kept"))
