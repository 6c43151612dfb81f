"""Moving frames over event time as a stream job: rows wait until none can come before them."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.moving import moving_count_avg
from tidewater.sources.commits import write_once
from tidewater.streaming.arrivals import Arrivals, Carried, start_in_batches
from tidewater.streaming.sinks import BATCH_COL, ParquetBatchStore


class MovingScores:
    """Count and mean score of each record and the ``preceding`` ones of its student, in event-time order.

    A record more than ``delay`` seconds behind the latest before it is dropped.  The
    others wait until all records to come are later; then they leave for
    ``output/closed``.  ``output/open`` carries the waiting records and each
    student's last ones, which the next frames reach back to.
    """

    #: Seconds of one student's records that one task puts in order.
    BLOCK = 3600

    def __init__(self, output: str, delay: int = 3, preceding: int = 2):
        self.output, self.delay, self.preceding = output, delay, preceding
        self.arrivals = Arrivals(output, event_time="ts_s")
        self.open = Carried(posixpath.join(output, "open"), "seq long, stu_id string, ts_s long, score double, left boolean")

    def _frames(self, rows: DataFrame) -> DataFrame:
        """Statistics of the rows that haven't ``left`` yet."""
        stats = moving_count_avg(rows, ["stu_id"], ["ts_s", "seq"], "score", F.floor(F.col("ts_s") / self.BLOCK), self.preceding,
                                 count_name="cnt", avg_name="avg_score")
        return stats.where("NOT left").select("seq", "stu_id", F.timestamp_seconds("ts_s").alias("ts"), "cnt", "avg_score")

    def step(self, batch: DataFrame, batch_id: int) -> None:
        judged = self.arrivals.judge(batch, batch_id)
        kept = judged.rows.where(F.col("seen").isNull() | (F.col("ts_s") >= F.col("seen") - F.lit(self.delay)))
        new = kept.select("seq", "stu_id", "ts_s", "score", F.lit(False).alias("left"))
        rows = self.open.before(batch.sparkSession, batch_id).unionByName(new).persist()
        # A record to come may be as early as this; at equal times the earlier arrival goes first.
        due = F.lit(False) if judged.settled is None else F.col("ts_s") <= judged.settled - self.delay
        write_once(self._frames(rows.where(due | F.col("left"))), posixpath.join(self.output, "closed", f"{BATCH_COL}={batch_id}"))
        newest = Window.partitionBy("stu_id").orderBy(F.desc("ts_s"), F.desc("seq"))
        reached = rows.where(due | F.col("left")).withColumn("place", F.row_number().over(newest)).where(
            F.col("place") <= self.preceding).drop("place").withColumn("left", F.lit(True))
        self.open.leave(reached.unionByName(rows.where(~due & ~F.col("left"))), batch_id)
        rows.unpersist()

    def start(self, scores: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return start_in_batches(scores, self.step, ParquetBatchStore(self.open.folder), checkpoint, available_now)

    def result(self, spark: SparkSession) -> DataFrame:
        """All frames, once the input has ended and released the records still waiting."""
        batches, _, _ = self.arrivals.so_far(spark)
        stored = spark.read.parquet(posixpath.join(self.output, "closed")).drop(BATCH_COL)
        return stored.unionByName(self._frames(self.open.before(spark, batches)))
