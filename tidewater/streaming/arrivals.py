"""Stream jobs whose watermark follows every row, not every micro-batch.

Spark moves a stream's watermark between micro-batches, so which late rows count
depends on how the input happened to be cut.  The jobs built on this module judge
each row by the largest event time that arrived before it and therefore give
the same rows for every cut.  They run in ``foreachBatch``: a micro-batch is judged
with the usual operators, and what the next one needs is handed on in tables.

Every table version and every output of a micro-batch is written once, into a
folder named by its number.  A repeated micro-batch reads the version before it,
computes the same rows and finds them stored.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.ordered import equal_blocks, prior_max
from tidewater.sources.commits import write_once
from tidewater.streaming.sinks import BATCH_COL, ParquetBatchStore, refuse_foreign_output


class Carried:
    """A table that a stream job hands from one micro-batch to the next."""

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema

    def _version(self, batch_id: int) -> str:
        return posixpath.join(self.folder, f"{BATCH_COL}={batch_id}")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the micro-batch before ``batch_id`` left; nothing before the first."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self._version(batch_id - 1))

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Store what the next micro-batch starts from."""
        write_once(rows, self._version(batch_id))


@dataclass(frozen=True)
class Judged:
    """A micro-batch whose rows know the largest event time that came before them, as ``seen``.

    ``shown`` is what the watermark has followed once the row is read.
    All rows still to come will have seen at least ``settled``; before this
    micro-batch that was ``settled_before`` (null when nothing had come yet).
    ``latest`` is the largest event time so far.
    """

    rows: DataFrame
    settled_before: int | None
    settled: int | None
    latest: int | None


class Arrivals:
    """The largest event time of a stream so far, row by row.

    ``arrival`` numbers the rows in the order they came; micro-batches follow that
    order.  With ``shared`` several rows may have one number: they were delivered
    together, and only earlier deliveries count for them.
    """

    def __init__(self, folder: str, arrival: str = "seq", event_time: str = "ts_ms", shared: bool = False):
        self.arrival, self.event_time, self.shared = arrival, event_time, shared
        self.progress = Carried(posixpath.join(folder, "progress"), "last long, settled long, latest long")

    def judge(self, batch: DataFrame, batch_id: int) -> Judged:
        """Give every row of a micro-batch the largest event time that came before it."""
        spark = batch.sparkSession
        last, settled_before, latest_before = self.progress.before(spark, batch_id).first() or (None, None, None)
        arrival, time = F.col(self.arrival), F.col(self.event_time)
        first, newest, count, latest = batch.agg(F.min(arrival), F.max(arrival), F.count(arrival), F.max(time)).first()
        if self.shared:
            deliveries = batch.groupBy(self.arrival).agg(F.max(time).alias("seen"))
            before = Window.orderBy(self.arrival).rowsBetween(Window.unboundedPreceding, -1)
            rows = batch.join(deliveries.withColumn("seen", F.max("seen").over(before)), self.arrival)
        else:
            block = equal_blocks(spark, self.arrival, first, newest, count) if count else F.lit(0)
            rows = prior_max(batch, self.arrival, self.event_time, "seen", block=block)
        # A delivery may have begun in the micro-batch before.
        carried = F.when(arrival == F.lit(last), F.lit(settled_before)).otherwise(F.lit(latest_before))
        rows = rows.withColumn("seen", F.greatest("seen", carried.cast("long")))
        rows = rows.withColumn("shown", F.col("seen") if self.shared else F.greatest("seen", time))

        latest = max((t for t in (latest, latest_before) if t is not None), default=None)
        settled = latest
        if self.shared:
            newest = last if newest is None else newest
            settled = rows.where(arrival == F.lit(newest)).agg(F.max("seen")).first()[0] if newest != last else settled_before
        left = zip(("last", "settled", "latest"), (newest, settled, latest))
        self.progress.leave(spark.range(1, numPartitions=1).select(*[F.lit(v).cast("long").alias(n) for n, v in left]), batch_id)
        return Judged(rows, settled_before, settled, latest)

    def so_far(self, spark: SparkSession) -> tuple[int, int | None, int | None]:
        """Number of micro-batches judged, and ``settled`` and ``latest`` after them."""
        newest = F.max(F.struct(BATCH_COL, "settled", "latest")).alias("newest")
        found = spark.read.parquet(self.progress.folder).agg(newest).first().newest
        return found[BATCH_COL] + 1, found.settled, found.latest


@contextmanager
def held(batch: DataFrame):
    """Keep a micro-batch while several results are computed from it.

    Spark turns adaptive planning off in a stream's own session; the work on a
    micro-batch is ordinary batch work and gets it back for that time.
    """
    conf = batch.sparkSession.conf
    usual = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "true")
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
        conf.set("spark.sql.adaptive.enabled", usual)


def start_in_batches(
    stream: DataFrame, step: Callable[[DataFrame, int], None], store, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Run ``step`` on every micro-batch of ``stream``; what ``store`` holds must belong to ``checkpoint``."""
    refuse_foreign_output(stream.sparkSession, store.begun(stream.sparkSession), store.location, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            step(batch, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


@dataclass(frozen=True)
class WindowJob:
    """Aggregates of event-time windows, each stored once, when the watermark closes it.

    ``partial`` turns judged rows into rows that ``merge`` can combine with others of
    the same kind, leaving out what came too late; their ``last_end`` is the end of
    the last window that needs them.  ``finish`` gives the result of the
    windows whose end meets a condition.  ``delay`` is the allowed disorder.
    """

    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame, Callable[[Column], Column]], DataFrame]
    schema: str
    delay: int

    def _open(self, output: str) -> Carried:
        return Carried(posixpath.join(output, "open"), self.schema)

    def start(self, stream: DataFrame, output: str, checkpoint: str, arrivals: Arrivals, store=None,
              available_now: bool = True) -> StreamingQuery:
        """Run the job on ``stream``; closed windows go to ``store`` (default: files below ``output``)."""
        store = store or ParquetBatchStore(posixpath.join(output, "closed"))
        open_windows = self._open(output)

        def step(batch: DataFrame, batch_id: int) -> None:
            judged = arrivals.judge(batch, batch_id)
            merged = self.merge(open_windows.before(batch.sparkSession, batch_id).unionByName(self.partial(judged.rows)))
            upto = None if judged.settled is None else judged.settled - self.delay
            after = None if judged.settled_before is None else judged.settled_before - self.delay
            merged.persist()
            store.write(self.finish(merged, lambda end: between(end, after, upto)), batch_id)
            open_windows.leave(merged.where(~between(F.col("last_end"), None, upto)), batch_id)
            merged.unpersist()

        return start_in_batches(stream, step, store, checkpoint, available_now)

    def still_open(self, spark: SparkSession, output: str, arrivals: Arrivals) -> DataFrame:
        """The windows that only the end of input closes."""
        batches, settled, _ = arrivals.so_far(spark)
        after = None if settled is None else settled - self.delay
        return self.finish(self._open(output).before(spark, batches), lambda end: between(end, after, None, endless=True))

    def result(self, spark: SparkSession, output: str, arrivals: Arrivals) -> DataFrame:
        """All windows, once the input has ended."""
        stored = spark.read.parquet(posixpath.join(output, "closed")).drop(BATCH_COL)
        return stored.unionByName(self.still_open(spark, output, arrivals))


def between(end: Column, after: int | None, upto: int | None, endless: bool = False) -> Column:
    """Whether a window's end lies above ``after`` and, unless ``endless``, at or below ``upto`` (null: none has been reached)."""
    if upto is None and not endless:
        return F.lit(False)
    above = F.lit(True) if after is None else end > F.lit(after)
    return above if endless else above & (end <= F.lit(upto))
