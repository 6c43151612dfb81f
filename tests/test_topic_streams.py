"""Topic jobs on recorded messages, run as streams in several parts."""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same_rows
from tidewater.plans import topics
from tidewater.plans.topics import SCORE_LINES, STUDENT_CSV, student_messages_of
from tidewater.sources.tables import TOPIC_RECORDS
from tidewater.sources.topics import recorded_messages
from tidewater.streaming.jobs import start_text_word_count, student_filter_messages
from tidewater.streaming.replay import file_stream, replay
from tidewater.streaming.sinks import BATCH_COL, ParquetBatchStore
from tidewater.streaming.topic_jobs import MatchCounter, start_student_ingest, start_topic_word_count, topic_word_totals


@pytest.fixture()
def run(spark, small_dir, scratch_dir):
    """Let one topic's messages arrive in two parts and run a stream job on each."""
    def go(topic, start):
        source, checkpoint = os.path.join(scratch_dir, "messages"), os.path.join(scratch_dir, "checkpoint")
        replay(recorded_messages(spark, small_dir, topic), "topic_offset", source,
               lambda: start(file_stream(spark, source, TOPIC_RECORDS), checkpoint))
        return os.path.join(scratch_dir, "out")
    return go


def test_words_of_a_topic(spark, small_dir, scratch_dir, run):
    out = os.path.join(scratch_dir, "out")
    run(SCORE_LINES, lambda messages, checkpoint: start_topic_word_count(messages, out, checkpoint))
    assert_same_rows(topic_word_totals(spark, out), topics.topic_word_count(spark, small_dir))


def test_matches_are_numbered_once_each(spark, small_dir, scratch_dir, run):
    store = ParquetBatchStore(os.path.join(scratch_dir, "numbers"))
    counter = MatchCounter(os.path.join(scratch_dir, "out"), store.write)
    run(SCORE_LINES, counter.start)
    found = sorted(int(r.msg_value) for r in store.read(spark).collect())
    assert found == list(range(1, topics.topic_student_line_count(spark, small_dir).count() + 1)) and len(found) > 2


def test_typed_rows_and_quarantine(spark, small_dir, scratch_dir, run):
    out = os.path.join(scratch_dir, "out")
    run(STUDENT_CSV, lambda messages, checkpoint: start_student_ingest(messages, out, checkpoint))
    good, bad = topics.parse_student_messages(recorded_messages(spark, small_dir, STUDENT_CSV))
    assert_same_rows(spark.read.parquet(f"{out}/rows").drop(BATCH_COL), good)
    assert_same_rows(spark.read.parquet(f"{out}/quarantine").drop(BATCH_COL), bad)


def test_the_filter_keeps_empty_names_and_counts_skipped_messages(spark, scratch_dir):
    # Messages made up for the test.
    values = ["S1,Ann,7.5,1", "S1,,8.0,2", "S1,Ann,x,3", None, "", "S2,Bob,1.0,4"]
    rows = [("t", 0, i, None, v, None) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, TOPIC_RECORDS)
    assert [r.name for r in student_messages_of(messages, "S1").orderBy("topic_offset").collect()] == ["Ann", ""]
    source, out = os.path.join(scratch_dir, "messages"), os.path.join(scratch_dir, "copied")
    messages.coalesce(1).write.parquet(source)
    query = (student_filter_messages(file_stream(spark, source, TOPIC_RECORDS), "S1").writeStream
             .option("checkpointLocation", os.path.join(scratch_dir, "checkpoint")).format("parquet").option("path", out)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert query.lastProgress.observedMetrics["student_messages"].skipped == 3
    assert spark.read.parquet(out).count() == 2


def test_words_of_text_files_that_arrive_one_by_one(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "text"), os.path.join(scratch_dir, "counts")
    os.makedirs(source)
    for i, text in enumerate(["one two one\n", "two one\n\n"]):
        with open(os.path.join(source, f"{i}.txt"), "w") as fh:
            fh.write(text)
        start_text_word_count(spark, source, out, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    counts = sorted((r.word, r.running_count) for r in spark.read.parquet(out).where("word != ''").collect())
    assert counts == [("one", 1), ("one", 2), ("one", 3), ("two", 1), ("two", 2)]
