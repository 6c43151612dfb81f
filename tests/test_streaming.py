"""Stream jobs agree with their batch forms and resume from checkpoints."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tidewater.plans.files import streaming_word_count
from tidewater.plans.ticks import minute_candles_of, record_highs_of
from tidewater.sources.files import read_bucketed_text
from tidewater.sources.tables import RAW_LINES, TICKS
from tidewater.streaming.candles import candle_stream
from tidewater.streaming.jobs import record_high_prices_stream, start_word_count
from tidewater.streaming.replay import SEAL_MS, file_stream
from tidewater.streaming.sinks import ParquetBatchStore

# Ticks made up for the test: two instruments, one late tick, one repeat, one null price.
TICK_ROWS = [
    (1, "AA", 0, 10.0), (2, "AA", 0, 11.0), (3, "BB", 5_000, 20.0), (4, "AA", 30_000, 8.0),
    (5, "AA", 59_000, 12.0), (6, "AA", 59_000, 9.0), (7, "AA", 60_000, 7.0), (8, "BB", 61_000, None),
    (9, "BB", 50_000, 21.0), (10, "BB", 125_000, 19.5), (11, "AA", 125_000, 7.25), (12, "AA", 125_000, 7.25),
]


_clock = [1_700_000_000]


def _write_rows(spark, rows, schema, folder, name):
    """One Parquet file in ``folder``, newer than every file written before (streams read by age)."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    table = pa.Table.from_pandas(spark.createDataFrame(rows, schema).toPandas(), preserve_index=False)
    pq.write_table(table.cast(_arrow_schema(spark, schema)), path)
    _clock[0] += 10
    os.utime(path, (_clock[0], _clock[0]))


def _arrow_schema(spark, schema):
    from pyspark.sql.pandas.types import to_arrow_schema

    struct = schema if not isinstance(schema, str) else spark.createDataFrame([], schema).schema
    return to_arrow_schema(struct)


def _one_file_per_row(spark, rows, schema, folder, start=0):
    for i, row in enumerate(rows, start=start):
        _write_rows(spark, [row], schema, folder, f"f{i:05d}")


def _seal(spark, folder):
    _write_rows(spark, [(10**9, "", SEAL_MS, 0.0)], TICKS, folder, "zz-seal")


def test_candle_stream_equals_batch(spark, scratch_dir):
    source = os.path.join(scratch_dir, "ticks")
    _one_file_per_row(spark, TICK_ROWS, TICKS, source)
    _seal(spark, source)
    store = ParquetBatchStore(os.path.join(scratch_dir, "candles"))
    query = candle_stream(spark, source, store, os.path.join(scratch_dir, "ckpt"), files_per_trigger=1,
                          print_label=None)
    query.awaitTermination()
    streamed = store.read(spark).drop("batch_id")
    batch = minute_candles_of(spark.createDataFrame(TICK_ROWS, TICKS))
    assert_same_rows(streamed, batch)
    # Tick 9 (ts 50 s) arrives after tick 7 closed the first minute, so it is dropped.
    bb = {r.stock_time: r.open_price for r in streamed.where("stock_id = 'BB'").collect()}
    assert bb == {"1970-01-01 08:01:00": 20.0, "1970-01-01 08:03:00": 19.5}


def test_candle_stream_resumes_without_duplicates(spark, scratch_dir):
    source = os.path.join(scratch_dir, "ticks")
    ckpt = os.path.join(scratch_dir, "ckpt")
    store = ParquetBatchStore(os.path.join(scratch_dir, "candles"))
    _one_file_per_row(spark, TICK_ROWS[:6], TICKS, source)
    candle_stream(spark, source, store, ckpt, files_per_trigger=1, print_label=None).awaitTermination()
    _one_file_per_row(spark, TICK_ROWS[6:], TICKS, source, start=6)
    _seal(spark, source)
    candle_stream(spark, source, store, ckpt, files_per_trigger=1, print_label=None).awaitTermination()
    streamed = store.read(spark).drop("batch_id")
    assert_same_rows(streamed, minute_candles_of(spark.createDataFrame(TICK_ROWS, TICKS)))


def test_record_high_state_survives_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "ticks")
    ckpt = os.path.join(scratch_dir, "ckpt")
    out = os.path.join(scratch_dir, "out")

    def run():
        stream = record_high_prices_stream(file_stream(spark, source, TICKS, 2))
        q = (stream.writeStream.outputMode("append").option("checkpointLocation", ckpt)
             .foreachBatch(ParquetBatchStore(out).write).trigger(availableNow=True).start())
        q.awaitTermination()

    _one_file_per_row(spark, TICK_ROWS[:5], TICKS, source)
    run()
    _one_file_per_row(spark, TICK_ROWS[5:], TICKS, source, start=5)
    run()
    streamed = spark.read.parquet(out).drop("batch_id")
    assert_same_rows(streamed, record_highs_of(spark.createDataFrame(TICK_ROWS, TICKS), "stock_id", "price"))


def test_word_count_stream_matches_batch_after_restart(spark, small_dir, scratch_dir):
    lines = spark.read.schema(RAW_LINES).parquet(os.path.join(small_dir, "raw_lines.parquet")).where(
        F.col("file").startswith("words/"))
    source = os.path.join(scratch_dir, "lines")
    out = os.path.join(scratch_dir, "counts")
    ckpt = os.path.join(scratch_dir, "ckpt")
    ordered = lines.orderBy("file", "line_no").collect()
    half = len(ordered) // 2
    for part, chunk in (("a", ordered[:half]), ("b", ordered[half:])):
        _write_rows(spark, chunk, RAW_LINES, source, part)
        start_word_count(spark, source, out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out).select("file", "line_no", F.col("pos").cast("int"), "word", "running_count")
    expected = streaming_word_count(spark, small_dir)
    assert_same_rows(streamed, expected)


def test_candle_upsert_stream_converges_to_the_candle_table(spark, scratch_dir):
    from tidewater.plans.ticks import candle_table_of
    from tidewater.streaming.upsert import candle_upsert_stream, read_candle_table

    source = os.path.join(scratch_dir, "ticks")
    rows = list(reversed(TICK_ROWS))  # late ticks first: nothing may be dropped
    for i in range(0, len(rows), 4):
        _write_rows(spark, rows[i:i + 4], TICKS, source, f"f{i:05d}")
    table = os.path.join(scratch_dir, "table")
    candle_upsert_stream(spark, source, table, os.path.join(scratch_dir, "ckpt"), files_per_trigger=1).awaitTermination()
    assert_same_rows(read_candle_table(spark, table), candle_table_of(spark.createDataFrame(TICK_ROWS, TICKS)))


def test_student_filter_stream_is_append_only(spark, small_dir, scratch_dir):
    from tidewater.plans.scores import student_id_filter_stream
    from tidewater.sources.tables import STUDENT_SCORES
    from tidewater.streaming.jobs import student_filter_stream

    rows = spark.read.schema(STUDENT_SCORES).parquet(os.path.join(small_dir, "student_scores.parquet")).collect()
    source = os.path.join(scratch_dir, "scores")
    for i in range(0, len(rows), max(1, len(rows) // 3)):
        _write_rows(spark, rows[i:i + max(1, len(rows) // 3)], STUDENT_SCORES, source, f"f{i:06d}")
    stu_id = rows[0].stu_id
    stream = student_filter_stream(file_stream(spark, source, STUDENT_SCORES, 1), stu_id)
    out = os.path.join(scratch_dir, "out")
    (stream.writeStream.outputMode("append").option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
     .foreachBatch(ParquetBatchStore(out).write).trigger(availableNow=True).start().awaitTermination())
    assert_same_rows(spark.read.parquet(out).drop("batch_id"), student_id_filter_stream(spark, small_dir, stu_id))


def test_hourly_text_stream_commits_every_line(spark, small_dir, scratch_dir):
    from tidewater.plans.clicks import hourly_text_lines_of
    from tidewater.sources.tables import PAGE_HITS
    from tidewater.streaming.jobs import start_hourly_text

    hits = spark.read.schema(PAGE_HITS).parquet(os.path.join(small_dir, "page_hits.parquet"))
    source = os.path.join(scratch_dir, "hits")
    _write_rows(spark, hits.collect(), PAGE_HITS, source, "all")
    out = os.path.join(scratch_dir, "text")
    start_hourly_text(spark, source, out, os.path.join(scratch_dir, "ckpt")).awaitTermination()
    assert_same_rows(read_bucketed_text(spark, out), hourly_text_lines_of(hits))
    hours = {r.bucket for r in hourly_text_lines_of(hits).select("bucket").distinct().collect()}
    assert set(os.listdir(out)) == hours


def _run_to_folder(stream, scratch_dir, name):
    out = os.path.join(scratch_dir, name)
    (stream.writeStream.outputMode("append").option("checkpointLocation", os.path.join(scratch_dir, name + "-ckpt"))
     .foreachBatch(ParquetBatchStore(out).write).trigger(availableNow=True).start().awaitTermination())
    return out


def test_window_streams_equal_batch_with_one_row_per_trigger(spark, scratch_dir):
    from tidewater.plans.scores import tumbling_score_count_avg
    from tidewater.sources.tables import STUDENT_SCORES
    from tidewater.streaming.windows import score_count_avg_stream

    # Score records made up for the test, out of order; the 3 s delay drops the record at 119 s.
    # Spark filters late rows with the previous micro-batch's watermark, so a late record
    # comes at least two micro-batches after the one that closes its window.
    rows = [(i * 10, sid, "n", sc, ts) for i, (sid, sc, ts) in enumerate([
        ("S1", 50.0, 100), ("S1", 70.0, 104), ("S2", None, 101), ("S1", 90.0, 112), ("S2", 40.0, 103),
        ("S1", 60.0, 108), ("S2", 80.0, 125), ("S2", 30.0, 126), ("S1", 10.0, 119), ("S1", 20.0, 140)])]
    source = os.path.join(scratch_dir, "scores")
    _one_file_per_row(spark, rows, STUDENT_SCORES, source)
    _write_rows(spark, [(10**6, "zz", "n", 0.0, 10**9)], STUDENT_SCORES, source, "zz-seal")
    out = _run_to_folder(score_count_avg_stream(file_stream(spark, source, STUDENT_SCORES, 1)), scratch_dir, "w")
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(rows, STUDENT_SCORES).write.parquet(os.path.join(folder, "student_scores.parquet"))
    assert_same_rows(spark.read.parquet(out).drop("batch_id"), tumbling_score_count_avg(spark, folder))


def test_mean_changelog_stream_equals_batch_for_any_split(spark, small_dir, scratch_dir):
    from tidewater.plans.scores import student_avg_changelog_of
    from tidewater.sources.tables import STUDENT_SCORES
    from tidewater.streaming.state import mean_changelog_stream

    scores = spark.read.schema(STUDENT_SCORES).parquet(os.path.join(small_dir, "student_scores.parquet"))
    rows = scores.orderBy("seq").collect()
    source = os.path.join(scratch_dir, "scores")
    for i, cut in enumerate(range(0, len(rows), 7)):
        _write_rows(spark, rows[cut:cut + 7], STUDENT_SCORES, source, f"f{i:05d}")
    stream = mean_changelog_stream(file_stream(spark, source, STUDENT_SCORES, 3), "stu_id", "score", ["seq"])
    out = _run_to_folder(stream, scratch_dir, "log")
    assert_same_rows(spark.read.parquet(out).drop("batch_id"), student_avg_changelog_of(scores))


def test_top2_changelog_and_running_mean_streams_equal_batch(spark, small_dir, scratch_dir):
    from tidewater.plans.scores import running_course_avg, student_top2_changelog_of
    from tidewater.sources.tables import COURSE_SCORES, STUDENT_SCORES
    from tidewater.streaming.state import running_mean_stream, top2_changelog_stream

    scores = spark.read.schema(STUDENT_SCORES).parquet(os.path.join(small_dir, "student_scores.parquet"))
    rows = scores.orderBy("seq").collect()
    source = os.path.join(scratch_dir, "scores")
    for i, cut in enumerate(range(0, len(rows), 11)):
        _write_rows(spark, rows[cut:cut + 11], STUDENT_SCORES, source, f"f{i:05d}")
    stream = top2_changelog_stream(file_stream(spark, source, STUDENT_SCORES, 2), "stu_id", "score", ["seq"])
    out = _run_to_folder(stream, scratch_dir, "top2")
    assert_same_rows(spark.read.parquet(out).drop("batch_id"), student_top2_changelog_of(scores))

    courses = spark.read.schema(COURSE_SCORES).parquet(os.path.join(small_dir, "course_scores.parquet"))
    crow = courses.orderBy("seq").collect()
    csource = os.path.join(scratch_dir, "courses")
    for i, cut in enumerate(range(0, len(crow), 13)):
        _write_rows(spark, crow[cut:cut + 13], COURSE_SCORES, csource, f"f{i:05d}")
    stream = running_mean_stream(file_stream(spark, csource, COURSE_SCORES, 3), "course", "score", ["seq"])
    out = _run_to_folder(stream, scratch_dir, "means")
    assert_same_rows(spark.read.parquet(out).drop("batch_id").select("seq", "course", "running_avg"),
                     running_course_avg(spark, small_dir))


def test_late_url_stream_counts_offset_windows(spark, scratch_dir):
    from tidewater.sources.tables import PAGE_HITS
    from tidewater.streaming.windows import late_url_counts_stream

    # Clicks made up for the test; one carries a leading blank, one has no url.
    rows = [(1, "a", " ./home", 4_000), (2, "b", "./home", 6_000), (3, "a", "./home", 14_999),
            (4, "c", None, 7_000), (5, "b", "./cart", 15_000)]
    source = os.path.join(scratch_dir, "hits")
    _write_rows(spark, rows, PAGE_HITS, source, "all")
    stream = late_url_counts_stream(file_stream(spark, source, PAGE_HITS))
    out = os.path.join(scratch_dir, "out")
    (stream.writeStream.outputMode("update").option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
     .foreachBatch(ParquetBatchStore(out).write).trigger(availableNow=True).start().awaitTermination())
    got = sorted((r.url, r.window_start_ms, r.cnt) for r in spark.read.parquet(out).collect())
    assert got == [("./cart", 15_000, 1), ("./home", -5_000, 1), ("./home", 5_000, 2)]


def test_multi_interval_streams_write_one_table_per_size(spark, scratch_dir):
    from tidewater.plans.ticks import multi_interval_candles_of
    from tidewater.streaming.candles import multi_interval_candle_streams

    source = os.path.join(scratch_dir, "ticks")
    _one_file_per_row(spark, TICK_ROWS, TICKS, source)
    _seal(spark, source)
    tables = os.path.join(scratch_dir, "candles")
    for q in multi_interval_candle_streams(spark, source, tables, checkpoint_root=os.path.join(scratch_dir, "ckpt"),
                                           files_per_trigger=1):
        q.awaitTermination()
    streamed = spark.read.parquet(tables).drop("batch_id").select(
        "stock_id", F.col("interval_minutes").cast("int"), "open_price", "highest_price", "lowest_price", "close_price")
    expected = multi_interval_candles_of(spark.createDataFrame(TICK_ROWS, TICKS)).select(
        "stock_id", "interval_minutes", "open_price", "highest_price", "lowest_price", "close_price")
    assert_same_rows(streamed, expected)


def test_socket_word_count_transform_on_a_text_stream(spark, scratch_dir):
    from tidewater.streaming.jobs import socket_word_count_stream

    source = os.path.join(scratch_dir, "text")
    os.makedirs(source)
    with open(os.path.join(source, "a.txt"), "w") as fh:
        fh.write("hello Java\nHello Spark\nhello Java\n")
    lines = spark.readStream.text(source).withColumnRenamed("value", "line")
    out = _run_to_folder(socket_word_count_stream(lines), scratch_dir, "words")
    finals = {}
    for r in spark.read.parquet(out).collect():
        finals[r.word] = max(finals.get(r.word, 0), r.running_count)
    assert finals == {"hello": 2, "Java": 2, "Hello": 1, "Spark": 1}


def test_processing_time_window_stream_counts_every_click(spark, small_dir, scratch_dir):
    from tidewater.sources.tables import PAGE_HITS
    from tidewater.streaming.windows import processing_time_clicks_stream

    hits = spark.read.schema(PAGE_HITS).parquet(os.path.join(small_dir, "page_hits.parquet"))
    source = os.path.join(scratch_dir, "hits")
    _write_rows(spark, hits.collect(), PAGE_HITS, source, "all")
    out = os.path.join(scratch_dir, "out")
    (processing_time_clicks_stream(file_stream(spark, source, PAGE_HITS)).writeStream.outputMode("update")
     .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
     .foreachBatch(ParquetBatchStore(out).write).trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(out).groupBy().sum("clicks").first()[0]
    assert got == hits.count()


def test_topic_csv_filter_transform(spark, small_dir):
    from tidewater.plans.topics import topic_student_filter
    from tidewater.sources.topics import recorded_messages
    from tidewater.streaming.jobs import student_filter_messages

    messages = recorded_messages(spark, small_dir, "student-csv")
    stu_id = topic_student_filter(spark, small_dir).select("stu_id").first()
    if stu_id is None:
        return
    rendered = student_filter_messages(messages, stu_id[0])
    expected = topic_student_filter(spark, small_dir, stu_id[0]).select(
        F.concat_ws(",", "stu_id", "name", F.col("score").cast("string"), F.col("ts_s").cast("string")).alias("msg_value"))
    assert sorted(r.msg_value for r in rendered.collect()) == sorted(r.msg_value for r in expected.collect())


def test_remaining_window_streams_run_and_agree_with_batch(spark, scratch_dir):
    from tidewater.plans.clicks import minute_unique_visitors, user_click_counts_tumbling
    from tidewater.plans.scores import record_high_scores, windowed_best_score
    from tidewater.sources.tables import COURSE_SCORES, PAGE_HITS
    from tidewater.streaming.jobs import record_high_scores_stream
    from tidewater.streaming.windows import (
        best_score_lateness_stream,
        best_score_stream,
        unique_visitors_stream,
        user_clicks_stream,
    )

    # Clicks and scores made up for the test, in order (no late rows), then one far-future row each.
    clicks = [(i + 1, u, "./x", t) for i, (u, t) in enumerate(
        [("a", 1_000), ("b", 2_500), ("a", 3_900), ("a", 5_000), ("c", 61_000), ("b", 62_000), ("a", 190_000)])]
    scores = [(i + 1, s, c, sc, t) for i, (s, c, sc, t) in enumerate(
        [("s", "x", 80, 100), ("s", "y", 80, 101), ("t", "x", 55, 105), ("s", "z", 90, 112), ("t", "y", 70, 118),
         ("t", "z", None, 119), ("s", "x", 60, 500)])]
    tables = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(clicks, PAGE_HITS).write.parquet(os.path.join(tables, "page_hits.parquet"))
    spark.createDataFrame(scores, COURSE_SCORES).write.parquet(os.path.join(tables, "course_scores.parquet"))
    hit_src, score_src = os.path.join(scratch_dir, "hits"), os.path.join(scratch_dir, "scores")
    _one_file_per_row(spark, clicks, PAGE_HITS, hit_src)
    _one_file_per_row(spark, scores, COURSE_SCORES, score_src)

    def closed(df, end_col, horizon):
        return df.where(F.col(end_col) < F.lit(horizon))

    out = _run_to_folder(user_clicks_stream(file_stream(spark, hit_src, PAGE_HITS, 1)), scratch_dir, "uc")
    assert_same_rows(spark.read.parquet(out).drop("batch_id"),
                     closed(user_click_counts_tumbling(spark, tables), "window_end", "1970-01-01 00:03:00"))
    out = _run_to_folder(unique_visitors_stream(file_stream(spark, hit_src, PAGE_HITS, 1)), scratch_dir, "uv")
    assert_same_rows(spark.read.parquet(out).drop("batch_id"),
                     closed(minute_unique_visitors(spark, tables), "window_end", "1970-01-01 00:03:00"))
    out = _run_to_folder(best_score_stream(file_stream(spark, score_src, COURSE_SCORES, 1)), scratch_dir, "bs")
    assert_same_rows(spark.read.parquet(out).drop("batch_id"),
                     closed(windowed_best_score(spark, tables), "window_start", "1970-01-01 00:08:00"))
    late = _run_to_folder(best_score_lateness_stream(file_stream(spark, score_src, COURSE_SCORES, 1)), scratch_dir, "bl")
    assert spark.read.parquet(late).count() >= 3
    out = _run_to_folder(record_high_scores_stream(file_stream(spark, score_src, COURSE_SCORES, 2)), scratch_dir, "rh")
    assert_same_rows(spark.read.parquet(out).drop("batch_id").select("seq", "student", "score", "course", "ts_s"),
                     record_high_scores(spark, tables))


def test_candle_job_command_line_writes_parquet(spark, scratch_dir):
    from tidewater.streaming.candles import main

    source = os.path.join(scratch_dir, "ticks")
    _one_file_per_row(spark, TICK_ROWS, TICKS, source)
    _seal(spark, source)
    out = os.path.join(scratch_dir, "out")
    main(["--source", source, "--out", out, "--checkpoint", os.path.join(scratch_dir, "ckpt")])
    assert spark.read.parquet(out).count() > 0
