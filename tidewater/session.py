"""Session settings the library depends on.

All results are defined on UTC instants, so every job pins the session time
zone to UTC before it builds a plan.  Stream jobs and lineage cuts need a shared
folder; it is taken from ``spark.checkpoint.dir`` as the cluster configures it.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session render and truncate timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Raises when the session has none: writing stream state to a machine-local
    folder would not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (for example an object store path)"
        )
    return root


def checkpoint_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh (or named) location below the shared checkpoint folder for one job."""
    return posixpath.join(checkpoint_root(spark), job, run_id or uuid.uuid4().hex)


def stream_checkpoint(spark: SparkSession, job: str, output: str) -> str:
    """The checkpoint of the stream ``job`` that feeds ``output``: the same in every run.

    A restarted job therefore goes on after its last committed batch instead of
    numbering its batches anew, which the output would take for repeats.
    """
    return checkpoint_path(spark, job, hashlib.sha256(output.encode()).hexdigest()[:32])


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage by checkpointing it into the shared checkpoint folder.

    Used between passes of multi-pass jobs, whose later passes read an earlier
    result twice: the result is computed once, and a lost executor costs a
    re-read instead of a recomputation.  Without a configured checkpoint
    folder the lineage is kept (and the earlier pass is recomputed).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get(CHECKPOINT_CONF, None)
        if not folder:
            return df
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def recommended_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for running these jobs on ``input_bytes`` of input.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of shuffled data (adaptive execution then coalesces small ones); skewed
    join partitions are split; scans read splits of the same size.  Pass the
    result to ``SparkSession.builder.config(map=...)`` when building a session.
    """
    partitions = max(200, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
