"""Held-out accuracy of the toxicity and quality models, and the lexicon's automaton."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidewater.llm.classifier import Logistic
from tidewater.llm.queries import quality_scores, toxicity_scores
from tidewater.llm.site_quality import judge_quality
from tidewater.llm.tables import read
from tidewater.llm.toxicity import Lexicon, ToxicityModel


def auc(labels, scores):
    order = np.argsort(scores, kind="stable")
    values, back, count = np.unique(np.array(scores)[order], return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - (count - 1) / 2)[back]
    y = np.array(labels)[order]
    return (rank[y == 1].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (len(y) - y.sum()))


def test_one_edit_from_a_term():
    lexicon = Lexicon(["idiot$", "lowei", "scum$"])
    assert [lexicon[w] for w in ("idiot", "idi0t!", "idot", "iddiot", "idiots", "idoit", "xdiot", "id")] == [1, 2, 2, 2, 2, 0, 0, 0]
    assert [lexicon[w] for w in ("loweiheit", "lowai", "scum", "scam", "", "###")] == [1, 2, 1, 0, 0, 0]
    assert lexicon.features('he said "you idiot" once')[2] > 0 == lexicon.features("you idiot")[2]


@pytest.mark.parametrize("job, label, least", [(toxicity_scores, "toxic", 0.95), (quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    rows = job(spark, folder).where("held_out").join(read(spark, folder, "labels"), "doc_id").select(label, "score").collect()
    assert auc([r[0] for r in rows], [r[1] for r in rows]) >= least


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 5.0), (1, "", "a", "b", 5.0), (None, "x y", "a", None, 5.0)],
                                 "doc_id long, text string, source string, lang string, score double")
    none = spark.createDataFrame([], "text string, label int")
    model = ToxicityModel(none)
    assert model.terms == [] and {r.score < 0.01 for r in model.score(docs).collect()} == {True}
    assert model.score(docs.where("false")).count() == 0
    assert judge_quality(docs, none).count() == 3 and judge_quality(docs.where("false"), none).count() == 0


def test_logistic_separates():
    x = np.arange(40.0).reshape(-1, 1)
    p = Logistic(x, (x[:, 0] > 19).astype(float))(x)
    assert (p[:20] < 0.5).all() and (p[20:] > 0.5).all()
