"""Upserted tables as merge-on-read folders of partial results.

Each micro-batch writes its partial aggregate into its own folder, once: a
replayed batch finds its committed folder and skips it, so a replay never
double counts and nothing is deleted.  Reading the table folds all partials with an
associative, commutative combine, so the result does not depend on how the
input was cut into batches or in which order they arrived.  Late input simply
lands in a later partial and corrects the folded row.

Candle partials keep the (time, arrival) position of their open and close so
that folding picks the right prices: the smallest ``struct(ts, seq, price)``
opens, the largest closes.  ``compact_candle_table`` folds partials into a
snapshot in the same format, so reads stay proportional to the table plus the
batches since the last compaction.

Layout: ``<table>/parts/part=<batch id>/`` for partials and
``<table>/snapshots/upto=<batch id>/`` for snapshots.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.windows import as_instants, with_tumbling
from tidewater.plans.ticks import MINUTE_MS
from tidewater.session import stream_checkpoint, use_utc
from tidewater.sources.commits import is_committed, write_once
from tidewater.sources.tables import TICKS
from tidewater.streaming.replay import file_stream
from tidewater.streaming.sinks import refuse_foreign_output


def partial_candles(ticks: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Per instrument and window: candle parts that can be merged with later ticks."""
    priced = with_tumbling(ticks.where(F.col("price").isNotNull()), "ts_ms", window_ms)
    point = F.struct(F.col("ts_ms").alias("ts"), F.col("seq"), F.col("price"))
    return priced.groupBy("stock_id", "window_start", "window_end").agg(
        F.min(point).alias("first"), F.max(point).alias("last"),
        F.max("price").alias("highest_price"), F.min("price").alias("lowest_price"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def fold_candles(partials: DataFrame) -> DataFrame:
    """Merge candle parts into one candle per instrument and window."""
    merged = merge_partials(partials).select(
        "stock_id", "window_start", "window_end", F.col("first.price").alias("open_price"),
        "highest_price", "lowest_price", F.col("last.price").alias("close_price"), "tick_count",
    )
    return as_instants(merged, 1, "window_start", "window_end")


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine candle parts into one part per instrument and window (still mergeable)."""
    return partials.groupBy("stock_id", "window_start", "window_end").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.max("highest_price").alias("highest_price"), F.min("lowest_price").alias("lowest_price"),
        F.sum("tick_count").cast("long").alias("tick_count"),
    )


def write_partial(partials: DataFrame, table_path: str, part: str) -> None:
    """Write one named partial of a merge-on-read table (skipped when already committed)."""
    write_once(partials, posixpath.join(table_path, part))


def batch_part(batch_id: int) -> str:
    """Folder name of a micro-batch's partial: ``part=<12-digit batch id>``."""
    return f"part={batch_id:012d}"


def _parts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(table_path, "parts"))


def _latest_snapshot(spark: SparkSession, table_path: str) -> int | None:
    snapshots = posixpath.join(table_path, "snapshots")
    try:
        row = spark.read.parquet(snapshots).agg(F.max("upto").alias("upto")).first()
    except Exception as err:  # no snapshot written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return None
        raise
    return None if row is None or row["upto"] is None else int(row["upto"])


def read_candle_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current candle table: the latest snapshot folded with every newer partial."""
    upto = _latest_snapshot(spark, table_path)
    parts = _parts(spark, table_path)
    if upto is None:
        return fold_candles(parts.drop("part"))
    snapshot = spark.read.parquet(posixpath.join(table_path, "snapshots", f"upto={upto:012d}"))
    newer = parts.where(F.col("part") > F.lit(upto)).drop("part")
    return fold_candles(snapshot.unionByName(newer))


def compact_candle_table(spark: SparkSession, table_path: str, upto: int) -> None:
    """Fold the latest snapshot and all partials up to batch ``upto`` into a new snapshot.

    The snapshot keeps the mergeable part format, so later partials still
    fold onto it; readers use the newest snapshot and skip the partials it
    covers.  Partials are left in place: compaction only adds a folder, and
    compacting to the same batch again changes nothing.
    """
    previous = _latest_snapshot(spark, table_path)
    parts = _parts(spark, table_path).where(F.col("part") <= F.lit(upto))
    if previous is not None:
        parts = parts.where(F.col("part") > F.lit(previous))
        base = spark.read.parquet(posixpath.join(table_path, "snapshots", f"upto={previous:012d}"))
        parts = base.unionByName(parts.drop("part"))
    else:
        parts = parts.drop("part")
    write_once(merge_partials(parts), posixpath.join(table_path, "snapshots", f"upto={upto:012d}"))


def candle_upsert_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str | None = None,
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the one-minute candle table current from a tick stream; nothing is dropped as late."""
    use_utc(spark)
    ticks = file_stream(spark, source, TICKS, files_per_trigger)
    checkpoint = checkpoint or stream_checkpoint(spark, "candle-upsert", table_path)
    begun = is_committed(spark, posixpath.join(table_path, "parts", batch_part(0)))
    refuse_foreign_output(spark, begun, table_path, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_partial(partial_candles(batch), posixpath.join(table_path, "parts"), batch_part(batch_id))

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
