"""Hand-made edge cases for candles, ratios, ties, integer means and pivots."""

from __future__ import annotations

import os

from tidewater.catalog import jobs
from tidewater.plans.ticks import minute_candles_of
from tidewater.sources.tables import PAGE_HITS, SHOP_ACTIONS, TICKS


def test_candle_ties_and_labels(spark):
    # (second, price) in arrival order: equal times open with the first arrival and close with the last.
    rows = [(i, "X", s * 1000, p) for i, (s, p) in enumerate([(0, 10.0), (0, 11.0), (30, 8.0), (59, 12.0),
                                                              (59, 9.0), (60, 7.0)])]
    got = sorted(tuple(r) for r in minute_candles_of(spark.createDataFrame(rows, TICKS)).collect())
    assert got == [("1970-01-01 08:01:00", "X", 10.0, 12.0, 8.0, 9.0),
                   ("1970-01-01 08:02:00", "X", 7.0, 7.0, 7.0, 7.0)]


def test_pv_uv_ratio_in_one_window(spark, scratch_dir):
    rows = [(1, "a", "./x", 1_000), (2, "a", "./y", 1_500), (3, "b", "./x", 1_700)]
    spark.createDataFrame(rows, PAGE_HITS).write.parquet(os.path.join(scratch_dir, "page_hits.parquet"))
    got = {r.window_start.timestamp(): r.pv_per_uv for r in jobs()["sliding_pv_uv_ratio"](spark, scratch_dir).collect()}
    assert set(got.values()) == {1.5}
    hourly = jobs()["hourly_pv_uv"](spark, scratch_dir).first()
    assert (hourly.pv, hourly.uv, hourly.pv_per_uv) == (3, 2, 1.5)


def test_integer_mean_truncates_toward_zero(spark, scratch_dir):
    rows = [(1, "m", "./x", -3), (2, "m", "./x", -4), (3, "n", None, 7)]
    spark.createDataFrame(rows, PAGE_HITS).write.parquet(os.path.join(scratch_dir, "page_hits.parquet"))
    got = {r.user_name: r.avg_ts for r in jobs()["user_weighted_avg_time"](spark, scratch_dir).collect()}
    assert got == {"m": -3, "n": 7}
    counts = {r.user_name: r.url_count for r in jobs()["user_url_counts"](spark, scratch_dir).collect()}
    assert counts == {"m": 2, "n": 0}


def test_zero_weights_give_null(spark):
    from decimal import Decimal

    from tidewater.functions.registry import register_weighted_avg

    fn = register_weighted_avg(spark)
    df = spark.createDataFrame([("k", Decimal(5), 0)], "k string, s decimal(38,0), w long")
    df.createOrReplaceTempView("partials")
    assert spark.sql(f"SELECT {fn}(s, w) AS v FROM partials GROUP BY k").first().v is None


def test_user_with_only_other_types_gets_zeros(spark, scratch_dir):
    rows = [(7, 1, 1, "share", 100), (7, 1, 1, None, 101), (8, 2, 1, "buy", 102), (8, 2, 1, "Buy", 103)]
    spark.createDataFrame(rows, SHOP_ACTIONS).write.parquet(os.path.join(scratch_dir, "shop_actions.parquet"))
    got = {r.user_id: tuple(r)[1:] for r in jobs()["user_behavior_totals"](spark, scratch_dir).collect()}
    assert got == {7: (0, 0, 0, 0), 8: (0, 1, 0, 0)}
    ranking = [(r.rank, r.behavior_type, r.cnt) for r in jobs()["behavior_type_ranking"](spark, scratch_dir).orderBy("rank").collect()]
    assert ranking == [(1, "Buy", 1), (2, "buy", 1), (3, "share", 1), (4, None, 1)]


def test_best_score_tie_goes_to_the_first_arrival(spark, scratch_dir):
    from tidewater.sources.tables import COURSE_SCORES

    rows = [(1, "s", "x", 80, 100), (2, "s", "y", 80, 101)]
    spark.createDataFrame(rows, COURSE_SCORES).write.parquet(os.path.join(scratch_dir, "course_scores.parquet"))
    best = jobs()["windowed_best_score"](spark, scratch_dir).first()
    assert (best.course, best.seq) == ("x", 1)


def test_window_close_watermark_survives_a_far_future_time(spark, scratch_dir):
    from tests.helpers import assert_same_rows, duck
    from tidewater.plans import reference_sql

    # Clicks made up for the test; the fourth carries a corrupt time far in the future.
    rows = [(1, "a", "./x", 1_000), (2, "b", "./x", 12_000), (3, "a", "./y", 30_000),
            (4, "c", "./z", 10**15), (5, "a", "./x", 31_000)]
    spark.createDataFrame(rows, PAGE_HITS).write.parquet(os.path.join(scratch_dir, "page_hits.parquet"))
    got = jobs()["window_activity_with_watermark"](spark, scratch_dir)
    assert_same_rows(got, duck(reference_sql("window_activity_with_watermark"), scratch_dir))
