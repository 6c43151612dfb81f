"""Components and near duplicates against brute force."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import near_duplicates as operator
from tidewater.llm.components import connected_components
from tidewater.llm.near_duplicates import near_duplicates


def closure(nodes, edges):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (300, 301), (301, 300)]
    edges += [(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(40)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == closure({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("n, pairwise", [(2, 32), (5, 32), (2, 2)])
def test_near_duplicates_match_all_pairs(spark, n, pairwise):
    rng = random.Random(2)
    texts = {i: t for i, t in enumerate([None, "", "One", "one", "two", "one two", "One  TWO", " \n"])}
    for family in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([20, 60, 200]))]
        for k in range(12):
            words = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
            texts[len(texts)] = " ".join(words)
    texts[len(texts)] = texts[20]
    sets = {i: shingles(t, n) for i, t in texts.items()}
    edges = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, key int")
    got = {r.doc_id: r for r in near_duplicates(docs, n, 80, pairwise).collect()}
    least = closure(sets, edges)
    assert {i: r.component_id for i, r in got.items()} == least
    assert all(r.n_shingles == len(sets[i]) and r.kept == (least[i] == i) for i, r in got.items())


def test_a_large_family_costs_no_pairs_of_all_its_texts(spark, monkeypatch):
    """Many variants of one text, half of them too far from each other to be linked."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(400):
        words = list(base)
        for k in rng.sample(range(120), rng.randrange(1, 24)):
            words[k] = f"x{rng.randrange(60)}"
        texts[i] = " ".join(words)
    sets = {i: shingles(t, 2) for i, t in texts.items()}
    edges = [(i, j) for i in sets for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    compared, links = [], operator._links
    monkeypatch.setattr(operator, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == closure(sets, edges)
    assert sum(compared) <= operator.BANDS * len(texts)


def test_odd_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "alone"), (None, None)], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in rows) == [
        (-1, -1, True), (-1, -1, True), (-1, 3, False), (3, 3, True), (3, 3, True)]
    assert near_duplicates(docs.where("false")).count() == 0
