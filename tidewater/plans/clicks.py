"""Clickstream jobs over ``page_hits``: traffic per hour, windows, lateness and functions.

Arrival order is ``seq`` and event time ``ts_ms``.  Windowed jobs follow
stream semantics: a row whose window an earlier arrival has already closed
(the high-water mark minus the allowed delay reached the window end) is
dropped, exactly as a stream whose watermark moves after every row would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.registry import (
    DEFAULT_SALTS,
    register_java_hash,
    register_split_url,
    register_top_two,
    register_weighted_avg,
)
from tidewater.functions.strings import control_trim, format_record
from tidewater.functions.time import hour_bucket
from tidewater.operators.lateness import DROPPED, LATE, ON_TIME, kept_by_watermark, lateness_status, with_closing_mark
from tidewater.operators.ordered import prior_max
from tidewater.operators.ranking import rank_top
from tidewater.operators.windows import as_instants, with_sliding, with_tumbling
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

HOUR_MS = 3_600_000


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "page_hits")


def hourly_pv_uv_of(hits: DataFrame) -> DataFrame:
    """Views, exact distinct visitors and views per visitor for every UTC hour with rows."""
    hourly = with_tumbling(hits, "ts_ms", HOUR_MS).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv")
    )
    hourly = hourly.withColumn("pv_per_uv", (F.col("pv") / F.col("uv")).cast("double"))
    return as_instants(hourly, 1, "window_start", "window_end")


def hourly_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_pv_uv_of(_hits(spark, base_dir))


def approx_hourly_unique_visitors(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct visitors per UTC hour from mergeable HLL sketches (about 0.4% error)."""
    hourly = with_tumbling(_hits(spark, base_dir), "ts_ms", HOUR_MS).groupBy("window_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).cast("double").alias("uv_estimate")
    )
    return as_instants(hourly, 1, "window_start")


def user_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null URLs per user (0 when all are null)."""
    return _hits(spark, base_dir).groupBy("user_name").agg(F.count("url").alias("url_count"))


def user_weighted_avg_time(spark: SparkSession, base_dir: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Per user, ``sum(ts_ms * 1) div sum(1)`` through the registered ``weighted_avg`` aggregate.

    Native partial sums per (user, salt) come first, so the registered
    aggregate merges at most ``salts`` rows per user even for a user with a
    large share of all clicks.
    """
    hits = _hits(spark, base_dir)
    spark = hits.sparkSession
    fn = register_weighted_avg(spark)
    return spark.sql(f"""
        WITH partial AS (
            SELECT user_name, sum(CAST(ts_ms AS DECIMAL(38, 0)) * 1) AS weighted, sum(1) AS weight
            FROM {{page_hits}}
            GROUP BY user_name, pmod(hash(seq), {int(salts)})
        )
        SELECT user_name, {fn}(weighted, weight) AS avg_ts
        FROM partial GROUP BY user_name
    """, page_hits=hits)


def user_name_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the JVM string hash of its user name, via the registered ``java_hash``."""
    hits = _hits(spark, base_dir)
    fn = register_java_hash(hits.sparkSession)
    return hits.sparkSession.sql(
        f"SELECT seq, user_name, {fn}(user_name) AS name_hash FROM {{page_hits}}", page_hits=hits
    )


def split_url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click joined laterally to the pieces of its URL split at ``?`` (with UTF-16 lengths)."""
    hits = _hits(spark, base_dir)
    fn = register_split_url(hits.sparkSession)
    return hits.sparkSession.sql(f"""
        SELECT h.seq, p.pos, h.user_name, h.url, p.word, p.len
        FROM (SELECT *, {fn}(url) AS pieces FROM {{page_hits}} WHERE url IS NOT NULL) h,
             LATERAL inline(h.pieces) p
    """, page_hits=hits)


def hourly_text_lines_of(hits: DataFrame) -> DataFrame:
    """Every click as ``Event(user,url,ts)`` with its UTC hour folder ``yyyy-MM-dd--HH``."""
    return hits.select(
        hour_bucket(F.col("ts_ms")).alias("bucket"),
        format_record("Event", F.col("user_name"), F.col("url"), F.col("ts_ms")).alias("line"),
    )


def hourly_text_file_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_text_lines_of(_hits(spark, base_dir))


def page_hits_dedup_of(hits: DataFrame) -> DataFrame:
    """First arrival of every distinct click (user, url, time; null urls equal).

    One aggregate: repeated deliveries collapse map-side, whatever their number.
    """
    first = hits.groupBy("user_name", "url", "ts_ms").agg(F.min("seq").alias("seq"))
    return first.select("seq", "user_name", "url", "ts_ms")


def page_hits_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_hits_dedup_of(_hits(spark, base_dir))


def hourly_top_urls(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most visited URLs of every UTC hour (ties by URL, code-point order)."""
    hits = _hits(spark, base_dir).where(F.col("url").isNotNull())
    counts = with_tumbling(hits, "ts_ms", HOUR_MS).groupBy("window_start", "url").agg(
        F.count(F.lit(1)).alias("hits")
    )
    ranked = rank_top(counts, ["window_start"], [F.col("hits").desc(), F.col("url").asc()], n)
    ranked = as_instants(ranked, 1, "window_start")
    return ranked.select("window_start", "rank", "url", "hits")


def url_path_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits and distinct users per URL path (before any ``?``, control characters trimmed)."""
    hits = _hits(spark, base_dir).where(F.col("url").isNotNull())
    path = control_trim(F.substring_index(F.col("url"), "?", 1))
    return hits.groupBy(path.alias("path")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_name").alias("users")
    )


def _kept_tumbling(hits: DataFrame, size_ms: int, delay_ms: int = 0, ts: str = "ts_ms") -> DataFrame:
    marked = prior_max(hits, "seq", ts)
    windowed = with_tumbling(marked, ts, size_ms)
    return windowed.where(kept_by_watermark(F.col("prior_max"), F.col("window_end"), delay_ms))


def user_click_counts_tumbling(spark: SparkSession, base_dir: str, size_ms: int = 4000) -> DataFrame:
    """Clicks per user in tumbling windows, no disorder allowed."""
    kept = _kept_tumbling(_hits(spark, base_dir), size_ms)
    counts = kept.groupBy("user_name", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return as_instants(counts, 1, "window_start", "window_end")


def minute_unique_visitors(spark: SparkSession, base_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Exact distinct visitors per window over the whole stream, no disorder allowed.

    Distinct visitors are counted in two levels (window and user, then
    window), which is what a stream job must do too and spreads a busy window
    over many tasks.
    """
    kept = _kept_tumbling(_hits(spark, base_dir), size_ms)
    per_user = kept.groupBy("window_start", "window_end", "user_name").agg(F.count(F.lit(1)).alias("n"))
    uv = per_user.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("uv"))
    return as_instants(uv, 1, "window_start", "window_end")


def window_activity_with_watermark(
    spark: SparkSession, base_dir: str, size_ms: int = 10_000, delay_ms: int = 5_000
) -> DataFrame:
    """Clicks per user and window with the watermark at which the window closed.

    The watermark after a row is the high-water mark so far minus the delay
    and 1 ms; it closes the window ending at ``e`` when it reaches ``e - 1``.
    """
    hits = _hits(spark, base_dir).select("seq", "user_name", "ts_ms")
    marked = prior_max(hits, "seq", "ts_ms")
    windowed = with_tumbling(marked, "ts_ms", size_ms)
    kept = windowed.where(kept_by_watermark(F.col("prior_max"), F.col("window_end"), delay_ms))
    counts = kept.groupBy("user_name", "window_start", "window_end").agg(F.count(F.lit(1)).alias("clicks"))
    # The smallest high-water mark that closes a window: each row's own, or the largest before it.
    seen = marked.select(F.greatest("prior_max", "ts_ms"))
    return with_closing_mark(counts, seen, size_ms, delay_ms).select(
        "user_name", F.col("window_start").alias("window_start_ms"), F.col("window_end").alias("window_end_ms"),
        "clicks", (F.col("closed_at") - F.lit(delay_ms + 1)).alias("close_watermark_ms"))


def sliding_url_counts(
    spark: SparkSession, base_dir: str, size_ms: int = 10_000, slide_ms: int = 5_000
) -> DataFrame:
    """Clicks per URL in sliding windows; the drop rule is tested per window."""
    hits = _hits(spark, base_dir).where(F.col("url").isNotNull())
    marked = prior_max(hits, "seq", "ts_ms")
    windows = with_sliding(marked, "ts_ms", size_ms, slide_ms)
    kept = windows.where(kept_by_watermark(F.col("prior_max"), F.col("window_end")))
    counts = kept.groupBy("url", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        "url", "cnt", F.col("window_start").alias("window_start_ms"),
        F.col("window_end").alias("window_end_ms"),
    )


def sliding_pv_uv_ratio(
    spark: SparkSession, base_dir: str, size_ms: int = 10_000, slide_ms: int = 2_000
) -> DataFrame:
    """Views per distinct visitor in sliding windows, per-window drop rule."""
    marked = prior_max(_hits(spark, base_dir), "seq", "ts_ms")
    windows = with_sliding(marked, "ts_ms", size_ms, slide_ms)
    kept = windows.where(kept_by_watermark(F.col("prior_max"), F.col("window_end")))
    per_user = kept.groupBy("window_start", "window_end", "user_name").agg(F.count(F.lit(1)).alias("n"))
    stats = per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("long").alias("pv"), F.count(F.lit(1)).alias("uv")
    )
    stats = stats.withColumn("pv_per_uv", (F.col("pv") / F.col("uv")).cast("double"))
    return as_instants(stats, 1, "window_start", "window_end")


def late_url_counts_of(
    hits: DataFrame, size_ms: int = 10_000, offset_ms: int = 5_000, delay_ms: int = 5_000,
    lateness_ms: int = 60_000,
) -> tuple[DataFrame, DataFrame]:
    """URL counts in offset windows with allowed lateness, plus the side output of dropped rows.

    The counts are each window's last emission: on-time and late rows.  Rows
    beyond the allowed lateness go to the side output unchanged.
    """
    clean = hits.where(F.col("url").isNotNull()).withColumn("url", control_trim(F.col("url")))
    marked = prior_max(clean, "seq", "ts_ms")
    windowed = with_tumbling(marked, "ts_ms", size_ms, offset_ms)
    status = lateness_status(F.col("prior_max"), F.col("window_end"), delay_ms, lateness_ms)
    tagged = windowed.withColumn("status", status)
    counted = tagged.where(F.col("status") != DROPPED)
    counts = counted.groupBy("url", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
    counts = counts.select(
        "url", "cnt", F.col("window_start").alias("window_start_ms"),
        F.col("window_end").alias("window_end_ms"),
    )
    side = tagged.where(F.col("status") == DROPPED).select("seq", "user_name", "url", "ts_ms")
    return counts, side


def late_url_counts_with_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    counts, _ = late_url_counts_of(_hits(spark, base_dir))
    return counts


def late_url_emissions_of(
    hits: DataFrame, size_ms: int = 10_000, offset_ms: int = 5_000, delay_ms: int = 5_000,
    lateness_ms: int = 60_000,
) -> DataFrame:
    """Every emission of the late URL counts: the on-time result, then one per late row.

    Emission 1 is the count of a window's on-time rows (when it has any); each
    late row, in arrival order, re-emits the window with its count so far.  On-
    time rows of a window all arrive before its first late row, so only the
    few late rows are put in order.
    """
    clean = hits.where(F.col("url").isNotNull()).withColumn("url", control_trim(F.col("url")))
    windowed = with_tumbling(prior_max(clean, "seq", "ts_ms"), "ts_ms", size_ms, offset_ms)
    tagged = windowed.withColumn("status", lateness_status(F.col("prior_max"), F.col("window_end"), delay_ms, lateness_ms))
    keys = ["url", "window_start", "window_end"]
    totals = tagged.where(F.col("status") == ON_TIME).groupBy(*keys).agg(F.count(F.lit(1)).alias("on_time"))
    first = totals.select(*keys, F.lit(1).alias("emission"), F.col("on_time").alias("cnt"))
    again = late_emissions(tagged.where(F.col("status") == LATE), totals.withColumn("late", F.lit(0).cast("long")), keys)
    return first.unionByName(again).select(
        "url", F.col("window_start").alias("window_start_ms"), F.col("window_end").alias("window_end_ms"),
        "emission", "cnt",
    )


def late_emissions(late: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """The emission that each late row of a window causes, numbered in arrival order.

    ``before`` has the window's rows that count already: ``on_time`` and ``late``.
    """
    order = F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
    known = late.select(*keys, "seq", order.alias("place")).join(before, keys, "left").fillna(0, ["on_time", "late"])
    place = F.col("late") + F.col("place")
    return known.select(*keys, (place + F.when(F.col("on_time") > 0, 1).otherwise(0)).cast("int").alias("emission"),
                        (F.col("on_time") + place).alias("cnt"))


def late_url_count_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All emissions of the offset-window URL counts with allowed lateness."""
    return late_url_emissions_of(_hits(spark, base_dir))


def report_late_url_counts(spark: SparkSession, base_dir: str) -> None:
    """Print every URL count and every row of their side output, each with a label."""
    counts, side = late_url_counts_of(_hits(spark, base_dir))
    for label, rows in (("counts", counts), ("late", side)):
        # One partition's rows at a time reach this process.
        for row in rows.toLocalIterator():
            print(label, *row, sep="\t")


def late_url_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output of the late URL counts: rows that came later than the allowed lateness."""
    _, side = late_url_counts_of(_hits(spark, base_dir))
    return side


def watermark_trace(spark: SparkSession, base_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """Every click with the watermark in force after it and its lag behind earlier clicks."""
    marked = prior_max(_hits(spark, base_dir), "seq", "ts_ms")
    prior, ts = F.col("prior_max"), F.col("ts_ms")
    return marked.select(
        "seq", "ts_ms",
        (F.greatest(prior, ts) - F.lit(delay_ms + 1)).alias("watermark_ms"),
        F.when(prior > ts, prior - ts).otherwise(F.lit(0)).cast("long").alias("lag_ms"),
    )


def hourly_top2_users(spark: SparkSession, base_dir: str, delay_s: int = 2) -> DataFrame:
    """The two most active users of every hourly window, in SQL over a declared event table.

    The table exposes event time truncated to whole seconds; rows an earlier
    arrival has pushed past the watermark (``delay_s``) are dropped.  Users are
    ranked by non-null URL count, ties by name, by the registered ``top_two``
    table function.  A native per-window limit runs first (before the
    shuffle), so the function sees at most two rows per window per task.
    """
    hits = _hits(spark, base_dir)
    spark = hits.sparkSession
    events = hits.withColumn("et_ms", F.floor(F.col("ts_ms") / 1000).cast("long") * 1000)
    marked = prior_max(events, "seq", "et_ms")
    windowed = with_tumbling(marked, "et_ms", HOUR_MS)
    kept = windowed.where(kept_by_watermark(F.col("prior_max"), F.col("window_end"), delay_s * 1000))
    kept.createOrReplaceTempView("click_events")
    top = register_top_two(spark)
    return spark.sql(f"""
        WITH counts AS (
            SELECT user_name, window_end, count(url) AS cnt
            FROM click_events GROUP BY user_name, window_end
        ), leaders AS (
            SELECT user_name, window_end, cnt FROM (
                SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, user_name) AS r
                FROM counts
            ) WHERE r <= 2
        )
        SELECT user_name, rank, cnt, timestamp_millis(window_end) AS window_end
        FROM {top}(TABLE(leaders) PARTITION BY window_end)
    """)


def processing_time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in wall-clock windows: one day shifted by -8 h, one hour every 10 minutes.

    Processing time is the time the query runs (constant within a batch);
    on a stream it advances with every micro-batch.
    """
    hits = _hits(spark, base_dir).withColumn("proc_time", F.current_timestamp())
    daily = hits.groupBy("user_name", F.window("proc_time", "1 day", "1 day", "16 hours").alias("w")).agg(
        F.count(F.lit(1)).alias("clicks")
    ).withColumn("window_kind", F.lit("day_minus_8h"))
    hourly = hits.groupBy("user_name", F.window("proc_time", "1 hour", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("clicks")
    ).withColumn("window_kind", F.lit("hour_every_10m"))
    both = daily.unionByName(hourly)
    return both.select(
        "window_kind", "user_name", F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), "clicks",
    )


# Jobs of this module that take (spark, table folder).
JOBS = (
    "hourly_pv_uv",
    "approx_hourly_unique_visitors",
    "user_url_counts",
    "user_weighted_avg_time",
    "user_name_hash",
    "split_url_parts",
    "hourly_text_file_sink",
    "page_hits_dedup",
    "hourly_top_urls",
    "url_path_counts",
    "user_click_counts_tumbling",
    "minute_unique_visitors",
    "window_activity_with_watermark",
    "sliding_url_counts",
    "sliding_pv_uv_ratio",
    "late_url_counts_with_side_output",
    "late_url_side_output",
    "late_url_count_emissions",
    "watermark_trace",
    "hourly_top2_users",
    "processing_time_windows",
)
