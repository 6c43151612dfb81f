"""Removal of copied word runs against a brute-force search."""

from __future__ import annotations

import random
import re

from tidewater.llm.copied_passages import without_copies


def plain(docs, n):
    first = {}
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    for i, w in words:
        for k in range(len(w) - n + 1):
            key = tuple(w[k:k + n])
            first[key] = min(first.get(key, 10 ** 9), 10 ** 8 if i is None else i)
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k:k + n])] < (10 ** 8 if i is None else i) for j in range(k, k + n)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


def test_copies_match_brute_force(spark):
    rng = random.Random(3)
    passages = [[f"p{k}w{rng.randrange(90)}" for _ in range(rng.choice([4, 5, 9, 40]))] for k in range(8)]
    docs = [(0, None), (1, ""), (2, "a"), (3, "é x\x1cy a\x85b " * 9), (4, "é x\x1cy a\x85b " * 8), (None, "a b c d e f g"), (90, "z a b c d e f g")]
    for i in range(5, 80):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [f"u{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(9))]
        docs.append((i, "\n ".join(words)))
    docs += [(20, dict(docs)[20]), (21, "again " * 50), (22, "again " * 7)]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, key string").repartition(5)
    rows = without_copies(table, words=5, bytes_per_block=2000).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.text) for r in rows], key=str) == plain(docs, 5)
    assert all(f.source < (r.doc_id or 10 ** 9) and f.length >= 5 for r in rows for f in r.factors)
    assert without_copies(table.where("false")).count() == 0
