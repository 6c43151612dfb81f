"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tidewater.llm import lexical_search
from tidewater.llm.queries import benchmark_neighbours

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    """Every document's score for every item, best first."""
    words = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    holding = Counter(t for _, w in words for t in set(w))
    found = []
    for item, text in items:
        scores = []
        for doc, w in words:
            tf, score = Counter(w), 0
            for t in terms(text):
                if tf[t]:
                    m = 25 + 75 * len(w) * n_docs // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m))
            if score:
                scores.append((-score, doc is not None, doc or 0, doc))
        found += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("held", [1, 40, 10**6])
@pytest.mark.parametrize("k", [1, 3, 10])
def test_ranks_equal_brute_force(spark, held, k):
    # Texts made up for the test, with common words, ties, repeats, nulls and marks inside words.
    texts = ["the red fox", "The the the dog", "a Red-fox; the fox!", None, "", "...", "the", "the", "Ünter älter 日本 the",
             "x1 y2 the x1", "the " * 300 + "fox", "dog fox red the a", "ünter Älter"]
    docs = [(i * 7 % 13, t) for i, t in enumerate(texts)] + [(None, "the red dog"), (4, "red"), (5, "red")]
    items = [(1, "the red fox"), (2, "the the dog"), (3, None), (4, "nowhere"), (5, "Älter x1 fox"), (6, "the"), (1, "red")]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS rank").repartition(3),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 AS number"), k,
        items_per_block=4, postings_held=held)
    assert rows(found) == sorted(brute_force(docs, items, k), key=repr)


def test_common_words_complete_survivors_only(spark):
    """A rare word decides the ranking early; the common ones still add to what it found."""
    docs = [(i, "common often " + ("rare " * (i % 5) if i % 40 == 3 else "") + "filler " * (i % 7)) for i in range(800)]
    items = [(9, "often rare common common")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found) == sorted(brute_force(docs, items, 10), key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(none, items.where("item_id > 1")).count() == 0


def test_every_benchmark_item_is_ranked_over_all_documents(spark, small_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small_dir}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert rows(benchmark_neighbours(spark, small_dir)) == sorted(brute_force(docs, items, 10), key=repr)
