"""The candle stream: ticks in, candles out to the console and a store.

``candle_stream`` is the whole job behind one entry point.  It reads ticks as
a stream with a declared schema, allows no disorder (a tick whose window an
earlier tick has closed is dropped, in whatever micro-batch both come), builds
each candle once, when a tick reaches the end of its window, prints the new
candles and stores them idempotently.  Progress and open windows live in the
checkpoint, so a restarted job resumes where it stopped and stores every
candle exactly once.  ``close_candles`` stores the last candles when the feed has ended.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.numbers import round_half_up
from tidewater.functions.time import format_in_zone
from tidewater.operators.lateness import kept_by_watermark
from tidewater.operators.windows import with_tumbling
from tidewater.plans.ticks import CANDLE_ZONE, MINUTE_MS
from tidewater.session import stream_checkpoint, use_utc
from tidewater.sources.tables import TICKS
from tidewater.streaming.arrivals import Arrivals, WindowJob
from tidewater.streaming.replay import file_stream
from tidewater.streaming.sinks import ParquetBatchStore, print_batch


def candle_job(minutes: tuple[int, ...] = (1,), zone: str = CANDLE_ZONE) -> WindowJob:
    """Candles per instrument and window of each size, labelled by window end in ``zone``."""
    keys = ["interval_minutes", "stock_id", "window_end"]

    def partial(ticks: DataFrame) -> DataFrame:
        point = F.struct(F.col("ts_ms").alias("ts"), "seq", "price")
        sizes = []
        for size in minutes:
            windowed = with_tumbling(ticks, "ts_ms", size * MINUTE_MS)
            kept = windowed.where(kept_by_watermark(F.col("seen"), F.col("window_end")))
            sizes.append(kept.groupBy("stock_id", "window_end").agg(
                F.min(point).alias("first"), F.max(point).alias("last"), F.max("price").alias("highest"),
                F.min("price").alias("lowest")).withColumn("interval_minutes", F.lit(size)))
        parts = sizes[0]
        for more in sizes[1:]:
            parts = parts.unionByName(more)
        return parts.withColumn("last_end", F.col("window_end"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys, "last_end").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("highest").alias("highest"),
            F.min("lowest").alias("lowest"))

    def finish(parts: DataFrame, closes) -> DataFrame:
        prices = {"open_price": "first.price", "highest_price": "highest", "lowest_price": "lowest", "close_price": "last.price"}
        return parts.where(closes(F.col("window_end"))).select(
            *(["interval_minutes"] if len(minutes) > 1 else []),
            format_in_zone(F.timestamp_millis("window_end"), zone).alias("stock_time"), "stock_id",
            *[round_half_up(F.col(c)).alias(name) for name, c in prices.items()])

    point = "struct<ts: long, seq: long, price: double>"
    return WindowJob(partial, merge, finish, f"interval_minutes int, stock_id string, window_end long, last_end long, "
                     f"first {point}, last {point}, highest double, lowest double", delay=0)


class PrintedStore:
    """A store that also prints what it is given."""

    def __init__(self, store, label: str):
        self.store, self.label = store, label
        self.begun, self.location = store.begun, store.location

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.persist()
        print_batch(df, batch_id, self.label)
        self.store.write(df, batch_id)
        df.unpersist()


def _folder(checkpoint: str) -> str:
    """Where the job keeps its open windows: beside Spark's own progress."""
    return posixpath.join(checkpoint, "windows")


def candle_stream(
    spark: SparkSession,
    source: str,
    store,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    print_label: str | None = "candles",
    minutes: tuple[int, ...] = (1,),
) -> StreamingQuery:
    """Start the tick-to-candle job.

    ``source`` is a folder of tick files (declared schema), ``store`` any
    object with ``write(df, batch_id)``, ``begun(spark)`` and ``location`` (``sinks.JdbcBatchStore`` for a
    database table, ``sinks.ParquetBatchStore`` for files), ``checkpoint`` a
    folder on shared storage (default: one per store below ``spark.checkpoint.dir``).
    With several window sizes each tick is tested for each, in one pass.
    """
    use_utc(spark)
    checkpoint = checkpoint or stream_checkpoint(spark, "candles", store.location)
    priced = file_stream(spark, source, TICKS, files_per_trigger).where(F.col("price").isNotNull())
    shown = store if print_label is None else PrintedStore(store, print_label)
    output = _folder(checkpoint)
    return candle_job(minutes).start(priced, output, checkpoint, Arrivals(output), shown, available_now)


def close_candles(spark: SparkSession, store, checkpoint: str | None = None, minutes: tuple[int, ...] = (1,)) -> None:
    """Store the candles of the windows that no tick has closed: call it once, when the feed has ended for good."""
    output = _folder(checkpoint or stream_checkpoint(spark, "candles", store.location))
    store.write(candle_job(minutes).still_open(spark, output, Arrivals(output)), END_OF_INPUT)


#: Number of the write that follows the last micro-batch.
END_OF_INPUT = -1


def candles_to_database(
    spark: SparkSession, source: str, jdbc_url: str, table: str, properties: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """The candle job writing to a database table; ``stock_time`` is stored as a timestamp."""
    from tidewater.streaming.sinks import JdbcBatchStore

    store = JdbcBatchStore(jdbc_url, table, properties, prepare=stock_time_as_timestamp)
    return candle_stream(spark, source, store, checkpoint)


def stock_time_as_timestamp(candles: DataFrame) -> DataFrame:
    """Candles with ``stock_time`` parsed back from text to a timestamp for database columns."""
    return candles.withColumn("stock_time", F.to_timestamp("stock_time", "yyyy-MM-dd HH:mm:ss"))


def multi_interval_candle_streams(
    spark: SparkSession, source: str, table_root: str, minutes: tuple[int, ...] = (1, 5, 60),
    checkpoint_root: str | None = None, files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Candles of several window sizes from one stream over the tick folder, told apart by ``interval_minutes``.

    One size can drop a tick that another keeps.
    """
    checkpoint = checkpoint_root or stream_checkpoint(spark, "multi-interval-candles", table_root)
    return [candle_stream(spark, source, ParquetBatchStore(table_root), checkpoint, files_per_trigger, print_label=None,
                          minutes=minutes)]


def main(argv: list[str] | None = None) -> None:
    """Run the candle job: ``python -m tidewater.streaming.candles --source DIR --jdbc-url URL ...``."""
    import argparse
    import os

    parser = argparse.ArgumentParser(prog="tidewater.streaming.candles", description=candle_stream.__doc__)
    parser.add_argument("--source", required=True, help="folder of tick files (declared tick schema)")
    parser.add_argument("--jdbc-url", help="database URL; without it candles go to --out as Parquet")
    parser.add_argument("--table", default="candles", help="database table for the candles")
    parser.add_argument("--user", help="database user")
    parser.add_argument("--password-env", help="name of the environment variable holding the password")
    parser.add_argument("--driver", help="JDBC driver class")
    parser.add_argument("--out", help="folder for Parquet output when no database is given")
    parser.add_argument("--checkpoint", help="checkpoint folder (default: below spark.checkpoint.dir)")
    parser.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    parser.add_argument("--ended", action="store_true", help="the feed has ended: store the last candles too")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tidewater-candles").getOrCreate()
    if args.jdbc_url:
        from tidewater.streaming.sinks import JdbcBatchStore

        props = {k: v for k, v in {
            "user": args.user,
            "password": os.environ.get(args.password_env) if args.password_env else None,
            "driver": args.driver,
        }.items() if v}
        store = JdbcBatchStore(args.jdbc_url, args.table, props, prepare=stock_time_as_timestamp)
    elif args.out:
        store = ParquetBatchStore(args.out)
    else:
        parser.error("give --jdbc-url or --out")
    query = candle_stream(spark, args.source, store, args.checkpoint, available_now=not args.continuous)
    query.awaitTermination()
    if args.ended:
        close_candles(spark, store, args.checkpoint)


if __name__ == "__main__":
    main()
