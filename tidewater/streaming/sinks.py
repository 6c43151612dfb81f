"""Idempotent micro-batch sinks for ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure.  Every store
here makes that harmless: output is keyed by the batch id, and a batch that
was already committed is skipped.  Nothing is ever deleted.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.commits import exists, is_committed, write_once

BATCH_COL = "batch_id"


def drain(df: DataFrame) -> None:
    """Compute a micro-batch whose rows are stored already.

    Spark commits the state of a stateful query while it computes the rows, so
    a repeated micro-batch has to run even when nothing is left to write.
    """
    df.write.format("noop").mode("overwrite").save()


def refuse_foreign_output(spark: SparkSession, begun: bool, location: str, checkpoint: str) -> None:
    """Stop a stream without progress from continuing what another stream has ``begun`` to store.

    Its micro-batches would be numbered from 0 again and taken for repeats.
    """
    if begun and not exists(spark, posixpath.join(checkpoint, "metadata")):
        raise ValueError(f"{location} was written with another checkpoint than {checkpoint}; "
                         "continue with that one or choose a new output")


class ParquetBatchStore:
    """Each micro-batch's rows in their own ``batch_id=N`` folder, written once.

    A replayed batch whose folder already holds a committed write is skipped;
    an aborted attempt left nothing visible, so the replay simply writes.
    """

    def __init__(self, path: str):
        self.path = self.location = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not write_once(df, posixpath.join(self.path, f"{BATCH_COL}={batch_id}")):
            drain(df)

    def begun(self, spark: SparkSession) -> bool:
        """Whether a stream has stored its first micro-batch here."""
        return is_committed(spark, posixpath.join(self.path, f"{BATCH_COL}=0"))

    def read(self, spark) -> DataFrame:
        return spark.read.parquet(self.path)


class JdbcBatchStore:
    """Rows inserted into a database table with a ``batch_id`` column, each batch once.

    A batch is written in one partition, hence one transaction, and skipped
    when the table already holds rows of that batch id.  ``prepare`` may turn
    the rows into the table's column types (for example text to timestamps).
    """

    def __init__(self, url: str, table: str, properties: dict | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.url = url
        self.table = table
        self.location = f"{url}/{table}"
        self.properties = dict(properties or {})
        self.prepare = prepare

    def begun(self, spark: SparkSession) -> bool:
        """Whether a stream has stored rows here."""
        return self._holds(spark, f"{BATCH_COL} >= 0")

    def _holds(self, spark: SparkSession, condition: str) -> bool:
        probe = f"(SELECT 1 AS present FROM {self.table} WHERE {condition}) committed"
        try:
            return spark.read.jdbc(self.url, probe, properties=self.properties).limit(1).count() > 0
        except Exception as err:  # a missing table means nothing was committed yet
            if any(told in str(err).lower() for told in ("not exist", "n't exist", "not found")):
                return False
            raise

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self._holds(df.sparkSession, f"{BATCH_COL} = {int(batch_id)}"):
            drain(df)
            return
        rows = self.prepare(df) if self.prepare else df
        rows = rows.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")).coalesce(1)
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.properties)


def print_batch(df: DataFrame, batch_id: int, label: str | None = None) -> None:
    """Print every row of a micro-batch, optionally labelled; one partition at a time reaches this process."""
    print(f"-- batch {batch_id}" + (f" [{label}]" if label else ""), *df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*([label] if label else []), *row, sep="\t")
