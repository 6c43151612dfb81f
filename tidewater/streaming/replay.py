"""Streams over folders of Parquet files, and replays of recorded tables.

``file_stream`` reads a folder as a stream with a declared schema; each
trigger picks up new files (at most ``files_per_trigger`` of them), in file
name order.  ``write_replay`` cuts a recorded table into such files by its
arrival order, so a batch of history can be replayed through a stream job;
``seal`` adds a final far-future event so the watermark closes every window
when the input ends.
"""

from __future__ import annotations

import itertools
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Event time of the sealing row: far beyond any real event.
SEAL_MS = 4_102_444_800_000  # 2100-01-01T00:00:00Z


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def write_replay(df: DataFrame, path: str, order_col: str, rows_per_file: int) -> None:
    """Write ``df`` as files of about ``rows_per_file`` rows, named in ``order_col`` order.

    Files are written by a range partitioning on the order column, so file
    ``part-00000`` holds the earliest arrivals.
    """
    total = df.count()
    parts = max(1, -(-total // rows_per_file))
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.mode(
        "append"
    ).parquet(path)


def seal(spark: SparkSession, path: str, schema: T.StructType, values: dict) -> None:
    """Append one sealing row (``values`` for its columns, nulls elsewhere) to a stream folder."""
    row = [values.get(f.name) for f in schema.fields]
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(
        posixpath.join(path, "")
    )


def ms_event_time(df: DataFrame, ts_col: str = "ts_ms", out: str = "event_time") -> DataFrame:
    """Add a timestamp column from epoch milliseconds for ``withWatermark``."""
    return df.withColumn(out, F.timestamp_millis(F.col(ts_col)))


def replay(rows: DataFrame, order_col: str, source: str, run: Callable[[], StreamingQuery], steps: int = 2) -> None:
    """Let ``rows`` arrive in ``source`` in ``steps`` parts, in order, and ``run`` a stream job after each.

    Each run takes up what is new and stops, as a job does that a scheduler starts again and again.
    """
    low, high = rows.agg(F.min(order_col), F.max(order_col)).first()
    bounds = [low + (high - low + 1) * i // steps for i in range(steps + 1)] if low is not None else [0, 0]
    for begin, end in itertools.pairwise(bounds):
        rows.where((F.col(order_col) >= begin) & (F.col(order_col) < end)).write.mode("append").parquet(source)
        run().awaitTermination()
