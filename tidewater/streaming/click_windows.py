"""Windows over clicks as stream jobs with exact lateness (see ``streaming.arrivals``).

* ``activity``: clicks per user and window, with the watermark that closed it;
* ``board``: views, distinct visitors and busiest names of sliding windows, from
  counts per slide that all windows over it share;
* ``LateUrlCounts``: counts per URL that late rows correct, and a side output for rows
  that come later still.

Each job reads a stream of clicks (``seq``, ``user_name``, ``url``, ``ts_ms``).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.strings import control_trim
from tidewater.functions.time import floor_to
from tidewater.operators.lateness import DROPPED, LATE, ON_TIME, kept_by_watermark, lateness_status, with_closing_mark
from tidewater.operators.windows import with_tumbling
from tidewater.plans.clicks import late_emissions
from tidewater.sources.commits import write_once
from tidewater.streaming.arrivals import Arrivals, Carried, WindowJob, between, start_in_batches
from tidewater.streaming.sinks import BATCH_COL, ParquetBatchStore


def activity(size: int = 10_000, delay: int = 5_000) -> WindowJob:
    """Clicks per user and tumbling window, and the largest event time that closed the window."""
    keys = ["user_name", "window_start", "window_end"]

    def partial(rows: DataFrame) -> DataFrame:
        kept = with_tumbling(rows, "ts_ms", size).where(kept_by_watermark(F.col("seen"), F.col("window_end"), delay))
        counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))
        # Event times that may close a window: the smallest of each stretch between two window ends.
        marks = rows.where("shown IS NOT NULL").groupBy(floor_to(F.col("shown") - delay, size).alias("window_end")).agg(
            F.min("shown").alias("mark"))
        return counts.withColumn("mark", F.lit(None).cast("long")).unionByName(marks, allowMissingColumns=True).withColumn(
            "last_end", F.col("window_end"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys, "last_end").agg(F.sum("clicks").cast("long").alias("clicks"), F.min("mark").alias("mark"))

    def finish(parts: DataFrame, closes) -> DataFrame:
        counts = parts.where(F.col("clicks").isNotNull() & closes(F.col("window_end"))).drop("mark", "last_end")
        return with_closing_mark(counts, parts.select("mark"), size, delay)

    return WindowJob(partial, merge, finish,
                     "user_name string, window_start long, window_end long, last_end long, clicks long, mark long", delay)


def activity_rows(job: WindowJob, spark: SparkSession, output: str, arrivals: Arrivals) -> DataFrame:
    """All windows of ``activity`` after the end of input, each with the watermark that closed it."""
    _, _, latest = arrivals.so_far(spark)
    last = F.lit(latest).cast("long")
    closed_at = F.coalesce("closed_at", F.when(F.col("window_end") <= last - F.lit(job.delay), last))
    return job.result(spark, output, arrivals).select(
        "user_name", F.col("window_start").alias("window_start_ms"), F.col("window_end").alias("window_end_ms"),
        "clicks", (closed_at - F.lit(job.delay + 1)).alias("close_watermark_ms"))


def board(size: int, slide: int, delay: int, names: tuple[str, ...], finish, event_time: str = "ts_ms",
          counted: Column | None = None) -> WindowJob:
    """Sliding windows from counts per slide and name.

    ``names`` are the columns whose values are counted, in all rows or those where
    ``counted`` is not null; ``finish`` turns the rows
    (``window_end``, ``kind`` of name, ``name``, ``rows``) of closed windows into a result.
    A late row counts only in those of its windows that are still open, so counts are
    kept by the number of windows missed; no row is copied into every window.
    """
    windows = size // slide
    keys = ["slice", "missed", "kind", "name"]

    def partial(rows: DataFrame) -> DataFrame:
        start = floor_to(F.col(event_time), slide)
        missed = F.greatest(F.floor((F.col("seen") - F.lit(delay) - start) / slide), F.lit(0))
        placed = rows.withColumns({"slice": start, "missed": F.coalesce(missed, F.lit(0)).cast("int")}).where(F.col("missed") < windows)
        kinds = [placed.groupBy("slice", "missed", F.lit(n).alias("kind"), F.col(n).alias("name")).agg(F.count(F.lit(1) if counted is None else counted).alias("rows"))
                 for n in names]
        parts = kinds[0]
        for more in kinds[1:]:
            parts = parts.unionByName(more)
        return parts.withColumn("last_end", F.col("slice") + F.lit(size))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys, "last_end").agg(F.sum("rows").cast("long").alias("rows"))

    def close(parts: DataFrame, closes) -> DataFrame:
        ends = F.sequence(F.col("missed") + 1, F.lit(windows))
        spread = parts.withColumn("window_end", F.explode(F.transform(ends, lambda k: F.col("slice") + k * F.lit(slide))))
        held = spread.where(closes(F.col("window_end")))
        return finish(held.groupBy("window_end", "kind", "name").agg(F.sum("rows").cast("long").alias("rows")))

    return WindowJob(partial, merge, close, "slice long, missed int, kind string, name string, last_end long, rows long", delay)


def traffic_board(size: int = 3_600_000, slide: int = 600_000, delay: int = 5_000, top: int = 3) -> WindowJob:
    """Views, distinct visitors and the ``top`` URLs of the past hour, every ten minutes."""
    def finish(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("window_end").agg(
            F.sum(F.when(F.col("kind") == "url", F.col("rows"))).cast("long").alias("views"),
            F.count_if(F.col("kind") == "user_name").alias("visitors"))
        rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("rows"), "name"))
        urls = counts.where("kind = 'url'").withColumn("rank", rank).where(F.col("rank") <= top)
        return urls.join(totals, "window_end").select(
            F.timestamp_millis(F.col("window_end") - F.lit(size)).alias("window_start"),
            F.timestamp_millis("window_end").alias("window_end"), "rank", F.col("name").alias("url"),
            F.col("rows").alias("hits"), "views", "visitors")

    return board(size, slide, delay, ("url", "user_name"), finish)


def views_per_visitor(size: int = 10_000, slide: int = 2_000) -> WindowJob:
    """Views, exact distinct visitors and their ratio in sliding windows, no disorder allowed."""
    def finish(counts: DataFrame) -> DataFrame:
        stats = counts.groupBy("window_end").agg(F.sum("rows").cast("long").alias("pv"), F.count(F.lit(1)).alias("uv"))
        return stats.select(F.timestamp_millis(F.col("window_end") - F.lit(size)).alias("window_start"),
                            F.timestamp_millis("window_end").alias("window_end"), "pv", "uv",
                            (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv"))

    return board(size, slide, 0, ("user_name",), finish)


def top_users(size: int = 3_600_000, delay: int = 2_000, top: int = 2) -> WindowJob:
    """The users with most URLs in each window, by the event time ``et_ms``."""
    def finish(counts: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("rows"), "name"))
        return counts.withColumn("rank", rank).where(F.col("rank") <= top).select(
            F.col("name").alias("user_name"), "rank", F.col("rows").alias("cnt"), F.timestamp_millis("window_end").alias("window_end"))

    return board(size, size, delay, ("user_name",), finish, "et_ms", F.col("url"))


def url_clicks(hits: DataFrame) -> DataFrame:
    """Clicks that have a URL, without the blanks around it."""
    return hits.where(F.col("url").isNotNull()).withColumn("url", control_trim(F.col("url")))


class LateUrlCounts:
    """Clicks per URL in offset windows that stay open for late rows.

    One stream with three outputs below ``output``: ``emissions`` has a window's count
    when the watermark closes it, and again for every late row; ``late`` is the side
    output of rows that come after the allowed lateness; ``open`` carries the
    windows that rows may still reach.
    """

    KEYS = ["url", "window_start", "window_end"]

    def __init__(self, output: str, shared: bool = False, size: int = 10_000, offset: int = 5_000, delay: int = 5_000,
                 lateness: int = 60_000, arrival: str = "seq"):
        self.output, self.size, self.offset, self.delay, self.lateness = output, size, offset, delay, lateness
        self.arrivals = Arrivals(output, arrival, shared=shared)
        self.open = Carried(posixpath.join(output, "open"),
                            "url string, window_start long, window_end long, on_time long, late long")

    def _folder(self, name: str, batch_id: int) -> str:
        return posixpath.join(self.output, name, f"{BATCH_COL}={batch_id}")

    def _emission(self, windows: DataFrame) -> DataFrame:
        return windows.where("on_time > 0").select(*self.KEYS, F.lit(1).alias("emission"), F.col("on_time").alias("cnt"))

    def step(self, batch: DataFrame, batch_id: int) -> None:
        judged = self.arrivals.judge(batch, batch_id)
        status = lateness_status(F.col("seen"), F.col("window_end"), self.delay, self.lateness)
        tagged = with_tumbling(judged.rows, "ts_ms", self.size, self.offset).withColumn("status", status).persist()
        write_once(tagged.where(F.col("status") == DROPPED).select("seq", "user_name", "url", "ts_ms"), self._folder("late", batch_id))

        before = self.open.before(batch.sparkSession, batch_id)
        counts = tagged.where(F.col("status") != DROPPED).groupBy(*self.KEYS).agg(
            F.count_if(F.col("status") == ON_TIME).alias("on_time"), F.count_if(F.col("status") == LATE).alias("late"))
        merged = before.unionByName(counts).groupBy(*self.KEYS).agg(
            F.sum("on_time").cast("long").alias("on_time"), F.sum("late").cast("long").alias("late")).persist()
        after, upto = (None if t is None else t - self.delay for t in (judged.settled_before, judged.settled))
        first = self._emission(merged.where(between(F.col("window_end"), after, upto)))
        # All rows on time are in once a window has a late one; only late rows of earlier micro-batches come before.
        known = merged.drop("late").join(before.select(*self.KEYS, "late"), self.KEYS, "left")
        again = late_emissions(tagged.where(F.col("status") == LATE), known, self.KEYS)
        write_once(first.unionByName(again), self._folder("emissions", batch_id))
        gone = between(F.col("window_end") + F.lit(self.lateness), None, upto)
        self.open.leave(merged.where(~gone), batch_id)
        tagged.unpersist()
        merged.unpersist()

    def start(self, hits: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Count the clicks of a stream; rows without a URL play no part."""
        return start_in_batches(url_clicks(hits), self.step, ParquetBatchStore(self.open.folder), checkpoint, available_now)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """The side output so far."""
        return spark.read.parquet(posixpath.join(self.output, "late")).drop(BATCH_COL)

    def emissions(self, spark: SparkSession) -> DataFrame:
        """Every emission, once the input has ended and thereby closed all windows."""
        batches, settled, _ = self.arrivals.so_far(spark)
        left = self.open.before(spark, batches)
        if settled is not None:
            left = left.where(F.col("window_end") > settled - self.delay)
        stored = spark.read.parquet(posixpath.join(self.output, "emissions")).drop(BATCH_COL)
        return stored.unionByName(self._emission(left))
