"""Windowed aggregations as stream queries with Spark watermarks.

Each function takes a streaming DataFrame of raw rows and returns the
streaming aggregate; run it in append mode to emit each window once, when
the watermark passes its end.  Spark moves the watermark between
micro-batches and filters late rows with the watermark of the micro-batch
before the current one.  So a row is kept when an earlier row of its own
micro-batch, or of the one just before, made it late; with one arrival per
micro-batch and late rows coming at least two micro-batches after the row
that closed their window, the results equal the batch jobs in
``tidewater.plans``, which apply the per-row rule exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import control_trim
from tidewater.streaming.replay import ms_event_time


def _timed(df: DataFrame, ts_col: str, unit_ms: int, delay: str) -> DataFrame:
    if unit_ms == 1:
        timed = ms_event_time(df, ts_col)
    else:
        timed = df.withColumn("event_time", F.timestamp_millis(F.col(ts_col) * F.lit(unit_ms)))
    return timed.withWatermark("event_time", delay)


def user_clicks_stream(hits: DataFrame, size: str = "4 seconds", delay: str = "0 seconds") -> DataFrame:
    """Clicks per user and tumbling window."""
    counts = _timed(hits, "ts_ms", 1, delay).groupBy(
        "user_name", F.window("event_time", size).alias("w")
    ).agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select("user_name", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "clicks")


def unique_visitors_stream(hits: DataFrame, size: str = "1 minute", delay: str = "0 seconds") -> DataFrame:
    """Exact distinct visitors per window: one group per (window, user), then per window.

    Streams reject ``count_distinct``; two chained aggregations in append mode
    compute it exactly.
    """
    per_user = _timed(hits, "ts_ms", 1, delay).groupBy(
        F.window("event_time", size).alias("w"), "user_name"
    ).agg(F.count(F.lit(1)).alias("n"))
    uv = per_user.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
    return uv.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv")


def score_count_avg_stream(scores: DataFrame, size: str = "10 seconds", delay: str = "3 seconds") -> DataFrame:
    """Records and mean score per student and window, with bounded disorder."""
    stats = _timed(scores, "ts_s", 1000, delay).groupBy(
        "stu_id", F.window("event_time", size).alias("w")
    ).agg(F.count(F.lit(1)).alias("cnt"), F.avg("score").alias("avg_score"))
    return stats.select("stu_id", F.col("w.end").alias("window_end"), "cnt", "avg_score")


def best_score_stream(scores: DataFrame, size: str = "10 seconds", delay: str = "0 seconds") -> DataFrame:
    """Each student's best record per window (earliest arrival wins a tie)."""
    scored = _timed(scores.where(F.col("score").isNotNull()), "ts_s", 1000, delay)
    record = F.struct("course", "score", "ts_s", "seq")
    order = F.struct(F.col("score"), (-F.col("seq")).alias("neg_seq"))
    best = scored.groupBy("student", F.window("event_time", size).alias("w")).agg(
        F.max_by(record, order).alias("b")
    )
    return best.select("student", F.col("w.start").alias("window_start"), "b.course", "b.score",
                       "b.ts_s", "b.seq")


def processing_time_clicks_stream(hits: DataFrame) -> DataFrame:
    """Clicks per user in wall-clock windows (one day shifted by -8 h); run in update mode."""
    stamped = hits.withColumn("proc_time", F.current_timestamp())
    counts = stamped.groupBy("user_name", F.window("proc_time", "1 day", "1 day", "16 hours").alias("w")).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return counts.select("user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "clicks")


def late_url_counts_stream(hits: DataFrame, delay_s: int = 5, lateness_s: int = 60) -> DataFrame:
    """URL counts in 10 s windows shifted by 5 s, kept open for the allowed lateness.

    Run in update mode: a window is re-emitted whenever a micro-batch changes
    its count, including for late rows within ``delay + lateness``; rows
    beyond that are dropped by the watermark.  Update mode also emits
    intermediate results before a window closes.
    """
    clean = hits.where(F.col("url").isNotNull()).withColumn("url", control_trim(F.col("url")))
    timed = _timed(clean, "ts_ms", 1, f"{delay_s + lateness_s} seconds")
    counts = timed.groupBy("url", F.window("event_time", "10 seconds", "10 seconds", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.select("url", "cnt", F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                         F.unix_millis(F.col("w.end")).alias("window_end_ms"))


def best_score_lateness_stream(scores: DataFrame, size: str = "10 seconds", delay_s: int = 3,
                               lateness_s: int = 30) -> DataFrame:
    """Best record per student and window, kept open for the allowed lateness; run in update mode.

    The watermark trails by ``delay + lateness``; every micro-batch that
    changes a window re-emits its best record, so late records within the
    allowed lateness produce a new emission.
    """
    scored = _timed(scores.where(F.col("score").isNotNull()), "ts_s", 1000, f"{delay_s + lateness_s} seconds")
    record = F.struct("course", "score", "ts_s", "seq")
    order = F.struct(F.col("score"), (-F.col("seq")).alias("neg_seq"))
    best = scored.groupBy("student", F.window("event_time", size).alias("w")).agg(
        F.max_by(record, order).alias("b")
    )
    return best.select("student", F.col("w.start").alias("window_start"), "b.course", "b.score", "b.ts_s")
