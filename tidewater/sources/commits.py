"""Writes that never delete: each output folder is written once and committed atomically.

Spark's file committer moves a job's files into place only when the job
succeeds and then adds a ``_SUCCESS`` marker; an aborted attempt leaves only
hidden ``_temporary`` data that readers skip.  ``write_once`` skips a folder
that already holds a committed write and otherwise appends, so replaying a
micro-batch or re-running a job is idempotent without removing anything.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a successfully committed write."""
    return exists(spark, posixpath.join(folder, "_SUCCESS"))


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file at ``path``."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return False
        raise


def write_once(df: DataFrame, folder: str, fmt: str = "parquet") -> bool:
    """Write ``df`` into ``folder`` unless a committed write is there; return whether it wrote."""
    if is_committed(df.sparkSession, folder):
        return False
    df.write.mode("append").format(fmt).save(folder)
    return True
