"""Record highs, top-two and retract changelogs: fixtures and folding laws."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.plans.scores import (
    student_avg_changelog_of,
    student_count_changelog_of,
    student_top2_changelog_of,
    student_top2_scores_of,
)
from tidewater.plans.ticks import record_highs_of

SCHEMA = "seq long, stu_id string, name string, score double, ts_s long"


def _scores(spark, values):
    rows = [(i * 10, sid, "n", v, 0) for i, (sid, v) in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def _fold(records, value_cols):
    table = defaultdict(Counter)
    for r in records:
        key = (r.stu_id,) + tuple(getattr(r, c) for c in value_cols[:-1])
        table[key][getattr(r, value_cols[-1])] += 1 if r.is_add else -1
    return {k: +v for k, v in table.items() if +v}


def test_record_highs_start_at_zero_and_need_a_strict_rise(spark):
    df = spark.createDataFrame([(i, "s", float(v)) for i, v in enumerate([0, 5, 5, 4, 6])],
                               "seq long, k string, v double")
    got = [r.v for r in record_highs_of(df, "k", "v").orderBy("seq").collect()]
    assert got == [5.0, 6.0]


def test_top2_pads_with_zero_and_skips_non_positive(spark):
    df = _scores(spark, [("x", -3.0), ("y", 75.3), ("y", 75.3), ("y", 10.0), ("z", None)])
    got = sorted((r.stu_id, r.rank, r.score) for r in student_top2_scores_of(df).collect())
    assert got == [("x", 1, 0.0), ("x", 2, 0.0), ("y", 1, 75.3), ("y", 2, 75.3), ("z", 1, 0.0), ("z", 2, 0.0)]
    unpadded = student_top2_scores_of(df, pad=None).collect()
    assert sorted((r.stu_id, r.score) for r in unpadded) == [("y", 75.3), ("y", 75.3)]


def test_count_changelog_fixture(spark):
    df = _scores(spark, [("a", 1.0), ("a", None), ("b", 2.0), ("a", 3.0)])
    got = sorted((r.seq, r.is_add, r.stu_id, r.cnt) for r in student_count_changelog_of(df).collect())
    assert got == [(0, True, "a", 1), (10, False, "a", 1), (10, True, "a", 2), (20, True, "b", 1),
                   (30, False, "a", 2), (30, True, "a", 3)]


def test_unchanged_mean_emits_nothing(spark):
    df = _scores(spark, [("a", 80.0), ("a", 90.0), ("a", 85.0)])
    got = sorted((r.seq, r.is_add, r.avg_score) for r in student_avg_changelog_of(df).collect())
    assert got == [(0, True, 80.0), (10, False, 80.0), (10, True, 85.0)]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 12.5, 40.0, 40.0, 77.7, 99.9]))),
                min_size=1, max_size=40))
def test_changelogs_fold_to_final_results(spark, values):
    df = _scores(spark, values)
    scored = [(k, v) for k, v in values if v is not None]
    # Mean: the last addition per student is the final mean.
    last = {}
    for r in sorted(student_avg_changelog_of(df).collect(), key=lambda r: (r.seq, r.is_add)):
        if r.is_add:
            last[r.stu_id] = r.avg_score
    for k in {k for k, _ in scored}:
        xs = [v for kk, v in scored if kk == k]
        assert abs(last[k] - sum(xs) / len(xs)) < 1e-9
    # Top two: folding adds and retractions leaves the final top-two table.
    folded = _fold(student_top2_changelog_of(df).collect(), ["rank", "score"])
    final = {}
    for k in {k for k, _ in scored}:
        pos = sorted((v for kk, v in scored if kk == k and v > 0), reverse=True) + [0.0, 0.0]
        final[(k, 1)] = Counter({pos[0]: 1})
        final[(k, 2)] = Counter({pos[1]: 1})
    assert folded == final
