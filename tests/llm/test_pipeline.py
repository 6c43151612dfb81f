"""Benchmark search against known leaks, and the whole pipeline on the smallest tables."""

from __future__ import annotations

import random

import corpus_pipeline
from tidewater.llm.contamination import common_length, find_items, Items
from tidewater.llm.tables import read


def test_common_subsequence():
    def plain(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
        return row[-1]

    rng = random.Random(5)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(30))] for _ in range(2))
        assert common_length(Items._masks(a), len(a), b) == plain(a, b)


def test_copied_and_reworded_items_are_found(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(rng.choice([12, 40, 70]))] for _ in range(30)]
    docs, leaks = [(900, None, 1), (901, "", 1), (None, "the of", 1)], {}
    for i in range(120):
        body = [word() for _ in range(rng.randrange(300))]
        if i % 3 == 0:
            k = rng.randrange(30)
            copy = [w if rng.random() < 0.9 or i % 2 else "new" for w in items[k]]
            at = rng.randrange(len(body) + 1)
            body[at:at] = [w.upper() for w in copy]
            leaks[i] = str(k)
        docs.append((i, " ".join(body), 1))
    table = spark.createDataFrame(docs, "doc_id long, text string, items int")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, " ")], "item_id long, text string")
    rows = find_items(table, bench).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r["items"] for r in rows if r["items"]} == {i: [k] for i, k in leaks.items()}
    parts = find_items(table, bench, most=9)
    assert parts.dtypes == find_items(table, bench).dtypes
    assert sorted(map(tuple, parts.collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert find_items(table.where("false"), bench).count() == 0
    assert {tuple(r["items"]) for r in find_items(table, bench.where("false")).collect()} == {()}


def test_pipeline_keeps_the_documents_columns(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.dtypes == docs.dtypes, name
    assert 0 < kept.count() <= before
    assert stage(spark, docs.where("false"), small_dir).count() == 0
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.groupBy("doc_id").count().count() > 0.4 * before


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")


def _prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_shared_passage_of_51_words_is_cut(spark):
    rng = random.Random(9)
    passage = _prose(rng, 51)
    assert len(passage) < 310
    own = [_prose(rng, 80) for _ in range(4)]
    docs = _documents(spark, [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}")])
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left == {1: f"{own[0]} {own[1]}", 2: f"{own[2]} {own[3]}"}


def test_one_row_of_each_group_of_copies_outlives_both_stages(spark):
    rng = random.Random(10)
    a, b, c, d, e, f = (_prose(rng, 100) for _ in range(6))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, b), (None, c), (3, c), (4, c), (5, d), (5, d + " more"), (6, e), (6, f), (7, e), (8, ""), (9, None)]
    docs = _documents(spark, rows).repartition(4)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, kept, "").collect()]
    assert len(left) == 8
    assert {(1, a), (None, b), (3, c), (6, e), (6, f), (8, "")} < set(left)
    assert len({(5, d), (5, d + " more")} & set(left)) == 1
