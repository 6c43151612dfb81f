"""Stream jobs with exact lateness: any cut of the input gives the rows worked out by hand or by the batch jobs."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tidewater.plans import clicks, scores
from tidewater.sources.tables import PAGE_HITS, STUDENT_SCORES, TICKS
from tidewater.streaming import click_windows
from tidewater.streaming.arrivals import Arrivals
from tidewater.streaming.candles import candle_stream, close_candles
from tidewater.streaming.moving_frames import MovingScores
from tidewater.streaming.replay import file_stream
from tidewater.streaming.sinks import ParquetBatchStore

# Clicks made up for the test: (seq, user, url, ts_ms), some late, some with blanks or without a URL.
HITS = [
    (1, "a", "./home", 1_000), (2, "b", " ./home", 14_999), (3, "a", "./home", 16_000), (4, "b", None, 90_000),
    (5, "a", "./home", 21_000), (6, "c", "./home", 9_000), (7, "c", "./home", 2_000), (8, "a", "./cart", 86_000),
    (9, "b", "./home", 12_000), (10, "b", "./home", 4_000), (11, "c", "./cart", 160_000), (12, "a", "./home", 24_000),
]

CUTS = {"one batch": [12], "row by row": [1] * 12, "uneven": [3, 1, 6, 2]}


def arrive(spark, rows, schema, cuts, folder, run):
    """Run a stream job after each part of ``rows``."""
    source, at = os.path.join(folder, "source"), 0
    for size in cuts:
        part = rows[at:at + size]
        random.Random(at).shuffle(part)
        spark.createDataFrame(part, schema).coalesce(2).write.mode("append").parquet(source)
        run(file_stream(spark, source, schema), os.path.join(folder, "checkpoint")).awaitTermination()
        at += size


@pytest.mark.parametrize("cuts", CUTS.values(), ids=CUTS)
def test_late_clicks_correct_counts_or_go_to_the_side_output(spark, scratch_dir, cuts):
    job = click_windows.LateUrlCounts(os.path.join(scratch_dir, "out"))
    arrive(spark, HITS, PAGE_HITS, cuts, scratch_dir, job.start)
    emitted = sorted(tuple(r) for r in job.emissions(spark).collect())
    assert emitted == [
        ("./cart", 85_000, 95_000, 1, 1), ("./cart", 155_000, 165_000, 1, 1),
        ("./home", -5_000, 5_000, 1, 1), ("./home", -5_000, 5_000, 2, 2),
        ("./home", 5_000, 15_000, 1, 1), ("./home", 5_000, 15_000, 2, 2),
        ("./home", 15_000, 25_000, 1, 2),
    ]
    assert sorted(tuple(r) for r in job.late_rows(spark).collect()) == [
        (9, "b", "./home", 12_000), (10, "b", "./home", 4_000), (12, "a", "./home", 24_000)]
    # The batch jobs say the same.
    hits = spark.createDataFrame(HITS, PAGE_HITS)
    assert_same_rows(job.emissions(spark), clicks.late_url_emissions_of(hits))
    assert_same_rows(job.late_rows(spark), clicks.late_url_counts_of(hits)[1])


@pytest.mark.parametrize("cuts", [CUTS["one batch"], CUTS["uneven"]], ids=["one batch", "uneven"])
@pytest.mark.parametrize("shared", [False, True], ids=["row", "delivery"])
def test_windows_report_the_watermark_that_closed_them(spark, scratch_dir, cuts, shared):
    output = os.path.join(scratch_dir, "out")
    job, arrivals = click_windows.activity(), Arrivals(output, "delivery" if shared else "seq", shared=shared)
    # Rows 1-4, 5-8 and 9-12 are delivered together; the cuts part deliveries too.
    rows = [(*h, (h[0] - 1) // 4) for h in HITS]
    schema = spark.createDataFrame([], PAGE_HITS).withColumn("delivery", F.lit(0).cast("long")).schema
    schema["delivery"].nullable = True
    arrive(spark, rows, schema, cuts, scratch_dir, lambda s, c: job.start(s, output, c, arrivals))
    found = sorted(tuple(r) for r in click_windows.activity_rows(job, spark, output, arrivals).collect())
    if shared:
        assert found == [
            ("a", 0, 10_000, 1, 84_999), ("a", 10_000, 20_000, 1, 84_999), ("a", 80_000, 90_000, 1, 154_999),
            ("b", 10_000, 20_000, 1, 84_999), ("b", 90_000, 100_000, 1, 154_999), ("c", 160_000, 170_000, 1, None)]
    else:
        assert found == [
            ("a", 0, 10_000, 1, 10_999), ("a", 10_000, 20_000, 1, 84_999), ("a", 80_000, 90_000, 1, 154_999),
            ("b", 10_000, 20_000, 1, 84_999), ("b", 90_000, 100_000, 1, 154_999), ("c", 160_000, 170_000, 1, None)]
        spark.createDataFrame(HITS, PAGE_HITS).write.parquet(os.path.join(scratch_dir, "tables", "page_hits.parquet"))
        batch = clicks.window_activity_with_watermark(spark, os.path.join(scratch_dir, "tables"))
        assert found == sorted(tuple(r) for r in batch.collect())


@pytest.mark.parametrize("cuts", [CUTS["one batch"], CUTS["uneven"]], ids=["one batch", "uneven"])
def test_sliding_windows_and_rankings_equal_the_batch_jobs(spark, scratch_dir, cuts):
    tables = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(HITS, PAGE_HITS).write.parquet(os.path.join(tables, "page_hits.parquet"))
    seconds = F.floor(F.col("ts_ms") / 1000).cast("long") * 1000
    for name, job, batch, prepare, time in (
        ("ratio", click_windows.views_per_visitor(), clicks.sliding_pv_uv_ratio, lambda s: s, "ts_ms"),
        ("users", click_windows.top_users(), clicks.hourly_top2_users, lambda s: s.withColumn("et_ms", seconds), "et_ms"),
    ):
        output = os.path.join(scratch_dir, name, "out")
        arrivals = Arrivals(output, event_time=time)
        arrive(spark, HITS, PAGE_HITS, cuts, os.path.join(scratch_dir, name),
               lambda s, c: job.start(prepare(s), output, c, arrivals))
        assert_same_rows(job.result(spark, output, arrivals), batch(spark, tables))


def plain_frames(rows, delay=3):
    """Counts and means of three records, straight from the definition."""
    latest, kept, found = None, {}, []
    for seq, student, _, score, ts in sorted(rows):
        if latest is None or ts >= latest - delay:
            kept.setdefault(student, []).append((ts, seq, score))
        latest = ts if latest is None else max(latest, ts)
    for student, records in kept.items():
        records.sort(key=lambda r: r[:2])
        for i, (ts, seq, _) in enumerate(records):
            frame = [s for _, _, s in records[max(0, i - 2):i + 1]]
            known = [s for s in frame if s is not None]
            found.append((seq, student, ts, len(frame), sum(known) / len(known) if known else None))
    return sorted(found)


@pytest.mark.parametrize("cuts", [CUTS["one batch"], CUTS["uneven"]], ids=["one batch", "uneven"])
def test_moving_scores_wait_for_earlier_records(spark, scratch_dir, cuts):
    # Scores made up for the test: out of order by up to three seconds, one too late, ties and nulls.
    times = [100, 103, 101, 100, 104, 102, 99, 104, 110, 107, 107, 120]
    values = [50.0, None, 70.0, 80.0, 20.0, 10.0, 99.0, None, 40.0, 60.0, 30.0, 90.0]
    rows = [(i * 10, "S1" if i % 3 else "S2", "n", v, t) for i, (v, t) in enumerate(zip(values, times))]
    job = MovingScores(os.path.join(scratch_dir, "out"))
    arrive(spark, rows, STUDENT_SCORES, cuts, scratch_dir, job.start)
    found = job.result(spark).select("seq", "stu_id", F.unix_seconds("ts"), "cnt", "avg_score")
    assert_same_rows(found, spark.createDataFrame(plain_frames(rows), found.schema))


def test_the_last_candle_is_stored_when_the_feed_ends(spark, scratch_dir):
    # Ticks made up for the test: 99.0 comes after a tick closed its minute, in the same micro-batch.
    rows = [(1, "A", 10_000, 10.0), (2, "A", 60_000, 11.0), (3, "A", 20_000, 99.0), (4, "A", 70_000, None)]
    source, checkpoint = os.path.join(scratch_dir, "ticks"), os.path.join(scratch_dir, "checkpoint")
    spark.createDataFrame(rows, TICKS).coalesce(1).write.parquet(source)
    store = ParquetBatchStore(os.path.join(scratch_dir, "candles"))
    candle_stream(spark, source, store, checkpoint).awaitTermination()
    assert [(r.open_price, r.close_price) for r in store.read(spark).collect()] == [(10.0, 10.0)]
    for _ in range(2):  # repeating the end changes nothing
        close_candles(spark, store, checkpoint)
    stored = {r.stock_time: (r.open_price, r.highest_price) for r in store.read(spark).collect()}
    assert stored == {"1970-01-01 08:01:00": (10.0, 10.0), "1970-01-01 08:02:00": (11.0, 11.0)}


def test_means_are_exact_to_the_last_place(spark):
    rows = [(1, "S", "n", 1.00001, 0), (2, "S", "n", 1.00002, 0), (3, "S", "n", 1.000015, 0)]
    found = scores.student_avg_changelog_of(spark.createDataFrame(rows, STUDENT_SCORES)).orderBy("seq", "is_add")
    assert [(r.seq, r.is_add, r.avg_score) for r in found.collect()] == [
        (1, True, 1.00001), (2, False, 1.00001), (2, True, 1.000015)]
