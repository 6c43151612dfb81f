"""Removal of repeated byte strings against a brute-force search."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa

from tidewater.llm.queries import repeated_string_removal
from tidewater.llm.repeated_strings import without_repeats
from tidewater.llm.shared_windows import Places, _planes


def plain(docs, n):
    texts = [(i, (t or "").encode()) for i, t in docs]
    seen = Counter(t[k:k + n] for _, t in texts for k in range(len(t) - n + 1))
    out = []
    for i, t in texts:
        gone = {j for k in range(len(t) - n + 1) if seen[t[k:k + n]] > 1 for j in range(k, k + n)}
        spans = sum(j - 1 not in gone for j in gone)
        out.append((i, len(t), len(gone), spans, bytes(b for j, b in enumerate(t) if j not in gone)))
    return sorted(out, key=str)


def test_repeats_match_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(6))
    passages = [" ".join(word() for _ in range(rng.choice([2, 3, 5, 20]))) for _ in range(8)]
    docs = [(0, None), (1, ""), (2, "short"), (3, "ab" * 40), (4, "z" * 21), (5, "z" * 19), (None, "x" + passages[3])]
    for i in range(6, 90):
        docs.append((i, "".join(rng.choice(passages) if rng.random() < 0.4 else word() for _ in range(rng.randrange(1, 7)))))
    docs += [docs[20], docs[20], (21, docs[25][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_spans int").repartition(5)
    rows = without_repeats(table, length=20, inner=7, bytes_per_block=2000).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in rows], key=str) == plain(docs, 20)
    assert without_repeats(table.where("false")).count() == 0


def test_repeated_runs_of_words_match_brute_force(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefé") for _ in range(rng.randrange(1, 9)))
    passages = [[word() for _ in range(rng.choice([5, 6, 7, 15]))] for _ in range(8)]
    longest = max(passages, key=len)
    docs = [(0, None), (1, ""), (2, " \n"), (3, " " + " ".join(longest) + "\n"), (4, "a " * 9), (None, "\t".join(longest))]
    for i in range(5, 80):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [word()] for _ in range(rng.randrange(1, 9))]
        docs.append((i, "".join(w + rng.choice([" ", "  ", "\n"]) for p in parts for w in p)))
    docs.append(docs[20])
    split = {t: re.findall(r"[^ \t\n]+", t or "") for _, t in docs}
    seen = Counter(tuple(split[t][k:k + 6]) for _, t in docs for k in range(len(split[t]) - 5))
    left = []
    for i, t in docs:
        gone = {j for k in range(len(split[t]) - 5) if seen[tuple(split[t][k:k + 6])] > 1 for j in range(k, k + 6)}
        left.append((i, [w for j, w in enumerate(split[t]) if j not in gone]))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    rows = without_repeats(table, bytes_per_block=2000, words=6).collect()
    assert sorted([(r.doc_id, bytes(r.text).decode().split()) for r in rows], key=str) == sorted(left, key=str)
    assert next(r for r in rows if r.doc_id == 3).n_removed == len(docs[3][1].encode())


def test_short_passages_are_counted_but_stay(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    short, long = prose(51) + " ", prose(80) + " "
    docs = [(1, prose(70) + " " + short + prose(9)), (2, short + prose(70)), (3, long + prose(60)), (4, prose(60) + " " + long), (5, prose(90)), (6, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_removed, r.n_in_runs) for r in repeated_string_removal(spark, str(tmp_path)).collect()}
    assert {i: n for i, (_, n) in found.items()} == {1: 306, 2: 306, 3: 480, 4: 480, 5: 0, 6: 0}
    assert {i for i, (n, _) in found.items() if n} == {3, 4}


def test_unique_texts_write_few_bytes_besides_themselves(spark, tmp_path):
    rng = random.Random(16)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-_"
    docs = [(i, " ".join("".join(rng.choices(letters, k=5)) for _ in range(1000))) for i in range(1000)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    folders = [str(f) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shuffled = lambda: {p: p.stat().st_size for folder in folders for p in Path(folder).rglob("shuffle_*.data")}
    before = shuffled()
    without_repeats(spark.read.parquet(f"{tmp_path}/documents"), words=51).write.format("noop").mode("overwrite").save()
    written = sum(size for path, size in shuffled().items() if path not in before)
    assert 0 < written < 1.6 * 6_000_000


def test_places_take_little_more_memory_than_they_fill():
    n = 1 << 19
    row = {"keys": np.array([7], np.int64).tobytes(), "counts": np.array([n], "<u4").tobytes(),
           "at": _planes(np.ones(n, "<u4"), 4), "sources": _planes(np.zeros(n, "<i8"), 8)}
    rows = pa.Table.from_pylist([row])
    tracemalloc.start()
    at, _ = Places(rows, sources=False)(7)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert at.tolist() == list(range(1, n + 1))
    assert peak < 60 * n
