"""Stream jobs run over recorded tables, up to the end of their input.

Each job lets a table arrive in a few parts and runs the stream job on every part,
stopping in between.  Results don't depend on the parts: lateness is judged row by
row, or delivery by delivery where the feed hands over many rows at once.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import checkpoint_path, use_utc
from tidewater.sources.tables import read_table
from tidewater.streaming import click_windows
from tidewater.streaming.arrivals import Arrivals
from tidewater.streaming.moving_frames import MovingScores
from tidewater.streaming.replay import file_stream, replay
from tidewater.streaming.sinks import BATCH_COL, ParquetBatchStore
from tidewater.streaming.state import mean_changelog_stream
from tidewater.streaming.topic_jobs import ScoresWithIds

#: Deliveries in which the recorded feed handed over its clicks.
DELIVERIES = 24


def _run(rows: DataFrame, order_col: str, start, folder: str) -> None:
    """Let ``rows`` arrive below ``folder`` and run ``start(stream, checkpoint)`` on each part."""
    spark, source = rows.sparkSession, posixpath.join(folder, "source")

    def run() -> StreamingQuery:
        return start(file_stream(spark, source, rows.schema), posixpath.join(folder, "checkpoint"))

    replay(rows, order_col, source, run)


def _delivered(hits: DataFrame, deliveries: int = DELIVERIES) -> DataFrame:
    """Clicks with the number of the delivery that brought them: equal ranges of arrival numbers."""
    low, high = hits.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return hits.withColumn("delivery", F.lit(0).cast("long"))
    return hits.withColumn("delivery", F.expr(f"{deliveries} * (seq - {low}) div {high - low + 1}"))


def late_url_stream_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks that reach the stream job of the offset URL windows after their allowed lateness.

    The job counts all others per URL and window; the watermark moves with each delivery.
    """
    use_utc(spark)
    folder = checkpoint_path(spark, "late_url_stream")
    job = click_windows.LateUrlCounts(posixpath.join(folder, "out"), shared=True, arrival="delivery")
    _run(_delivered(read_table(spark, base_dir, "page_hits")), "delivery", job.start, folder)
    return job.late_rows(spark)


def window_activity_with_watermark_stream(
    spark: SparkSession, base_dir: str, size_ms: int = 10_000, delay_ms: int = 5_000,
) -> DataFrame:
    """Clicks per user and window with the watermark at which the stream job closed the window.

    The watermark moves with each delivery: the largest event time so far less the
    delay and 1 ms.  It is null for windows that only the end of input closes.
    """
    use_utc(spark)
    folder = checkpoint_path(spark, "window_activity_stream")
    output = posixpath.join(folder, "out")
    job, arrivals = click_windows.activity(size_ms, delay_ms), Arrivals(output, "delivery", shared=True)
    _run(_delivered(read_table(spark, base_dir, "page_hits")), "delivery",
         lambda stream, checkpoint: job.start(stream, output, checkpoint, arrivals), folder)
    return click_windows.activity_rows(job, spark, output, arrivals)


def live_traffic_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ten minutes, the views, distinct visitors and three busiest URLs of the past hour."""
    use_utc(spark)
    folder = checkpoint_path(spark, "traffic_board")
    output = posixpath.join(folder, "out")
    job, arrivals = click_windows.traffic_board(), Arrivals(output)
    _run(read_table(spark, base_dir, "page_hits"), "seq",
         lambda stream, checkpoint: job.start(click_windows.url_clicks(stream), output, checkpoint, arrivals), folder)
    return job.result(spark, output, arrivals)


def moving_score_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean score of each record and the two before it, with three seconds of allowed disorder."""
    use_utc(spark)
    folder = checkpoint_path(spark, "moving_scores")
    job = MovingScores(posixpath.join(folder, "out"))
    _run(read_table(spark, base_dir, "student_scores"), "seq", job.start, folder)
    return job.result(spark)


def student_avg_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per student as a retract changelog, from a stream job that keeps each student's sum."""
    use_utc(spark)
    folder = checkpoint_path(spark, "mean_changelog")
    store = ParquetBatchStore(posixpath.join(folder, "out"))

    def start(stream: DataFrame, checkpoint: str) -> StreamingQuery:
        changes = mean_changelog_stream(stream.select("seq", "stu_id", "score"), "stu_id", "score", ["seq"])
        return (changes.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .foreachBatch(store.write).trigger(availableNow=True).start())

    _run(read_table(spark, base_dir, "student_scores"), "seq", start, folder)
    return store.read(spark).drop(BATCH_COL)


def topic_scores_with_student_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each course score message with the id of its student, as the student topic last announced it."""
    use_utc(spark)
    folder = checkpoint_path(spark, "topic_scores")
    job = ScoresWithIds(posixpath.join(folder, "out"))
    _run(read_table(spark, base_dir, "topic_records"), "topic_offset", job.start, folder)
    return job.result(spark)


# Jobs of this module that take (spark, table folder).
JOBS = (
    "late_url_stream_side_output",
    "window_activity_with_watermark_stream",
    "live_traffic_board",
    "moving_score_stats_stream",
    "student_avg_changelog_stream",
    "topic_scores_with_student_ids",
)
