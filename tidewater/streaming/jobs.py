"""Stream jobs built from the stateful operators: word counts, record highs, filters and text folders.

Each ``*_stream`` function turns a streaming DataFrame into the stream of
results; each ``start_*`` function wires a source, that transformation, a
checkpoint and an idempotent sink into a running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.text import tokens
from tidewater.plans.clicks import hourly_text_lines_of
from tidewater.plans.topics import student_messages_csv, student_messages_of
from tidewater.session import stream_checkpoint, use_utc
from tidewater.sources.files import write_bucketed_text
from tidewater.sources.tables import PAGE_HITS, RAW_LINES
from tidewater.streaming.replay import file_stream
from tidewater.streaming.sinks import ParquetBatchStore, refuse_foreign_output
from tidewater.streaming.state import record_highs_stream, running_count_stream


def word_count_stream(lines: DataFrame, text_col: str = "line",
                      order: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """One row per word occurrence with the running count of that word."""
    toks = tokens(lines, text_col, carry=list(order))
    return running_count_stream(toks, "word", [*order, "pos"])


def socket_word_count_stream(lines: DataFrame) -> DataFrame:
    """Running word counts over socket lines, one result per word occurrence.

    A socket delivers one ordered partition and no line numbers, so word
    occurrences are counted in the order they are delivered (a shuffle keeps
    the order of rows coming from one partition).
    """
    toks = tokens(lines, "line")
    return running_count_stream(toks, "word", [])


def start_word_count(
    spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count words of line files (``file``, ``line_no``, ``line``) as a stream that ends.

    The checkpoint records which files were consumed and each word's count,
    so a restarted job neither recounts a line nor loses one.
    """
    use_utc(spark)
    lines = file_stream(spark, source, RAW_LINES, files_per_trigger)
    counts = word_count_stream(lines)
    store, checkpoint = ParquetBatchStore(output), checkpoint or stream_checkpoint(spark, "word-count", output)
    refuse_foreign_output(spark, store.begun(spark), output, checkpoint)
    return (
        counts.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store.write)
        .trigger(availableNow=True)
        .start()
    )


def start_text_word_count(spark: SparkSession, source: str, output: str, checkpoint: str | None = None) -> StreamingQuery:
    """Count words of the text files that arrive in ``source``, one result per word occurrence."""
    use_utc(spark)
    store, checkpoint = ParquetBatchStore(output), checkpoint or stream_checkpoint(spark, "text-word-count", output)
    refuse_foreign_output(spark, store.begun(spark), output, checkpoint)
    counts = socket_word_count_stream(spark.readStream.text(source).withColumnRenamed("value", "line"))
    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(store.write)
    return writer.trigger(availableNow=True).start()


def record_high_prices_stream(ticks: DataFrame) -> DataFrame:
    """Ticks that set a new high for their instrument, best so far kept as state."""
    return record_highs_stream(ticks, "stock_id", "price", ["seq"])


def record_high_scores_stream(scores: DataFrame) -> DataFrame:
    """Score records that beat the student's best so far (from 0), best kept as state."""
    return record_highs_stream(scores.withColumn("score", F.col("score").cast("double")),
                               "student", "score", ["seq"]).withColumn(
        "score", F.col("score").cast("int"))


def student_filter_messages(messages: DataFrame, stu_id: str) -> DataFrame:
    """Valid student CSV messages of one student, rendered back as CSV message values."""
    return student_messages_csv(student_messages_of(messages, stu_id))


def start_topic_csv_filter(
    spark: SparkSession, servers: str, in_topic: str, out_topic: str, stu_id: str,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Copy one student's valid CSV messages from one topic to another."""
    from tidewater.sources.topics import read_topic, write_topic

    selected = student_filter_messages(read_topic(spark, servers, in_topic), stu_id)
    return write_topic(selected, servers, out_topic, checkpoint or stream_checkpoint(spark, "topic-csv-filter", f"{servers}/{out_topic}/{stu_id}"))


def student_filter_stream(scores: DataFrame, stu_id: str, view: str = "score_stream") -> DataFrame:
    """One student's records selected in SQL from a renamed streaming view (insert-only)."""
    renamed = scores.select(
        F.col("seq"), F.col("stu_id").alias("id"), F.col("name"), F.col("score"), F.col("ts_s").alias("ts")
    )
    renamed.createOrReplaceTempView(view)
    return scores.sparkSession.sql(
        f"SELECT seq, id AS stu_id, name, score FROM {view} WHERE id = :stu_id", args={"stu_id": stu_id}
    )


def start_hourly_text(
    spark: SparkSession, source: str, path: str, checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write every click as an ``Event(...)`` text line into hourly ``yyyy-MM-dd--HH`` folders.

    Each micro-batch adds one folder to every hour that it has clicks of; a
    repeated micro-batch adds nothing.
    """
    use_utc(spark)
    lines = hourly_text_lines_of(file_stream(spark, source, PAGE_HITS, files_per_trigger))
    checkpoint = checkpoint or stream_checkpoint(spark, "hourly-text", path)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_bucketed_text(batch, path, batch_id))
    return writer.trigger(availableNow=True).start()
