"""Running aggregates and lateness against brute force, including a hot key and nulls."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.lateness import lateness_status
from tidewater.operators.ordered import Agg, prior_max, running
from tidewater.operators.windows import with_tumbling


def _brute(rows, inclusive):
    out = {}
    for seq, key, value in rows:
        earlier = [v for s, k, v in rows if k == key and (s < seq or (inclusive and s == seq))]
        present = [v for v in earlier if v is not None]
        out[seq] = (max(present) if present else None, len(earlier), sum(present) if present else None)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=60),
       st.booleans())
def test_running_matches_brute_force(spark, items, inclusive):
    # Sparse, shuffled arrival numbers; key "a" is hot.
    seqs = random.Random(len(items)).sample(range(0, 10 * len(items) + 10), len(items))
    rows = [(s, k, v) for s, (k, v) in zip(seqs, items)]
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(3)
    got = running(
        df, "seq",
        [Agg("mx", "max", F.col("v")), Agg("n", "count", F.lit(1)), Agg("s", "sum", F.col("v"))],
        keys=["k"], inclusive=inclusive,
    ).collect()
    expected = _brute(rows, inclusive)
    for r in got:
        assert (r.mx, r.n, r.s) == expected[r.seq]


def test_prior_max_without_key_is_the_stream_high_water_mark(spark):
    rows = [(i * 7, t) for i, t in enumerate([5, 3, 9, 1, 12, 2, 12, 0])]
    df = spark.createDataFrame(rows, "seq long, ts long")
    got = {r.seq: r.prior_max for r in prior_max(df, "seq", "ts").collect()}
    assert [got[s] for s, _ in rows] == [None, 5, 5, 9, 9, 12, 12, 12]


def test_lateness_boundaries(spark):
    # One key, 10 s windows, 5 s delay, 60 s allowed lateness.
    times = [1, 14, 9, 15, 3, 74, 4, 75, 5, 10]
    expected = ["on_time", "on_time", "on_time", "on_time", "late",
                "on_time", "late", "on_time", "dropped", "late"]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(times)], "seq long, ts long")
    marked = with_tumbling(prior_max(df, "seq", "ts"), "ts", 10)
    status = marked.select("seq", lateness_status(F.col("prior_max"), F.col("window_end"), 5, 60).alias("s"))
    got = [r.s for r in status.orderBy("seq").collect()]
    assert got == expected


def test_composite_order_needs_a_block(spark):
    df = spark.createDataFrame([("f", 1, 0)], "file string, line_no long, pos int")
    try:
        running(df, ["file", "line_no"], [Agg("n", "count", F.lit(1))])
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_moving_frame_matches_plain_window_across_blocks(spark):
    from pyspark.sql import Window

    from tidewater.operators.moving import moving_count_avg

    rng = random.Random(3)
    # A hot key "h" spread over many blocks, a rare key and null values.
    rows = [(i, "h" if rng.random() < 0.8 else "r", rng.randrange(0, 200),
             None if rng.random() < 0.1 else float(rng.randrange(0, 100))) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, ts long, v double")
    got = moving_count_avg(df, ["k"], ["ts", "seq"], "v", F.floor(F.col("ts") / 7), 2, "n", "a")
    frame = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(-2, 0)
    expected = df.select("seq", F.count(F.lit(1)).over(frame).alias("n"), F.avg("v").over(frame).alias("a"))
    exp = {r.seq: (r.n, r.a) for r in expected.collect()}
    for r in got.collect():
        n, a = exp[r.seq]
        assert r.n == n
        assert (r.a is None and a is None) or abs(r.a - a) < 1e-9


def test_a_key_with_a_third_of_the_rows_is_spread_over_blocks(spark):
    from tidewater.operators.ordered import arrival_blocks

    rows = [(i * 3, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, k string")
    block = arrival_blocks(df, "seq", rows_per_block=100)
    sizes = df.withColumn("b", block).groupBy("k", "b").count()
    hot = [r["count"] for r in sizes.where("k = 'hot'").collect()]
    assert len(hot) >= 10
    assert max(hot) <= 100
    got = running(df, "seq", [Agg("n", "count", F.lit(1))], keys=["k"], block=block)
    hot_counts = sorted(r.n for r in got.where("k = 'hot'").collect())
    assert hot_counts == list(range(1, 1001))
