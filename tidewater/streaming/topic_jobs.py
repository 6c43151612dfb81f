"""Topic jobs as streams: word counts, numbered matches, and typed ingest with a quarantine.

Each takes a stream of messages (``topic_partition``, ``topic_offset``, ``msg_value``), live
from ``sources.topics.read_topic`` or recorded, and stores every micro-batch once.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.text import word_counts
from tidewater.plans.topics import (DEFAULT_MENTION, SCORE_LINES, STUDENT_CSV, parse_score_messages, parse_student_messages,
                                   running_match_count_of, with_student_ids)
from tidewater.session import stream_checkpoint
from tidewater.sources.topics import read_topic, write_topic
from tidewater.streaming.arrivals import Carried, start_in_batches
from tidewater.streaming.sinks import BATCH_COL, ParquetBatchStore


def start_topic_word_count(messages: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Count the words of each micro-batch; ``topic_word_totals`` adds them up."""
    store = ParquetBatchStore(output)
    known = messages.where(F.col("msg_value").isNotNull())
    return start_in_batches(known, lambda batch, batch_id: store.write(word_counts(batch, "msg_value"), batch_id), store, checkpoint)


def topic_word_totals(spark: SparkSession, output: str) -> DataFrame:
    """Occurrences of every word so far."""
    counts = spark.read.parquet(output).drop(BATCH_COL)
    word, count = counts.columns
    return counts.groupBy(word).agg(F.sum(count).cast("long").alias(count))


class MatchCounter:
    """Numbers the messages that mention ``text``: 1 to N, each once, over all partitions of a topic.

    Matches are numbered within a micro-batch by ranges of offsets, in parallel; only
    their total is carried on, below ``output``.  ``publish`` gets each micro-batch's
    numbers as ``msg_value`` texts.
    """

    def __init__(self, output: str, publish: Callable[[DataFrame, int], None], text: str = DEFAULT_MENTION):
        self.publish, self.text = publish, text
        self.total = Carried(posixpath.join(output, "total"), "n long")

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (self.total.before(spark, batch_id).first() or (0,))[0]
        numbers = running_match_count_of(batch, self.text)
        self.publish(numbers.select((F.col("msg_value").cast("long") + before).cast("string").alias("msg_value")), batch_id)
        matches = batch.agg(F.count_if(F.col("msg_value").contains(self.text)))
        self.total.leave(matches.select((F.col(matches.columns[0]) + before).alias("n")), batch_id)

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return start_in_batches(messages, self.step, ParquetBatchStore(self.total.folder), checkpoint, available_now)


def start_topic_line_count(
    spark: SparkSession, servers: str, in_topic: str, out_topic: str, text: str = DEFAULT_MENTION,
    checkpoint: str | None = None, group_id: str | None = None,
) -> StreamingQuery:
    """Number the messages of a topic that mention ``text`` and publish each number as a message.

    A micro-batch that fails while it publishes is published again, with the same numbers.
    """
    checkpoint = checkpoint or stream_checkpoint(spark, "topic-line-count", f"{servers}/{out_topic}")
    counter = MatchCounter(posixpath.join(checkpoint, "matches"),
                           lambda numbers, batch_id: write_topic(numbers, servers, out_topic, checkpoint), text)
    return counter.start(read_topic(spark, servers, in_topic, group_id), checkpoint, available_now=False)


def start_student_ingest(messages: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Turn CSV messages into typed rows below ``output/rows``; others go to ``output/quarantine`` as they came."""
    rows, quarantine = (ParquetBatchStore(posixpath.join(output, name)) for name in ("rows", "quarantine"))

    def step(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_student_messages(batch)
        quarantine.write(bad, batch_id)
        rows.write(good, batch_id)

    return start_in_batches(messages, step, rows, checkpoint)


class ScoresWithIds:
    """Joins two topics: course scores and the students they belong to.

    Typed messages of both are stored as they come, below ``output``.  A student message may
    be read long after the scores that it is about, so ``result`` joins what has come so far.
    """

    def __init__(self, output: str):
        self.scores, self.students = (ParquetBatchStore(posixpath.join(output, name)) for name in ("scores", "students"))

    def step(self, batch: DataFrame, batch_id: int) -> None:
        self.students.write(parse_student_messages(batch.where(F.col("topic") == STUDENT_CSV), ("msg_ts",))[0], batch_id)
        self.scores.write(parse_score_messages(batch.where(F.col("topic") == SCORE_LINES), ("msg_ts",)), batch_id)

    def start(self, messages: DataFrame, checkpoint: str) -> StreamingQuery:
        """Read a stream of both topics' messages."""
        return start_in_batches(messages, self.step, self.scores, checkpoint)

    def result(self, spark: SparkSession) -> DataFrame:
        """Every score message so far with its student's id."""
        return with_student_ids(self.scores.read(spark).drop(BATCH_COL), self.students.read(spark).drop(BATCH_COL))
