"""Reading the text tables and sizing work by their bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the text tables below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def block_count(docs: DataFrame, bytes_per_block: int, column: str = "text") -> int:
    """How many blocks of about ``bytes_per_block`` the texts fill (1 at least)."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, -(-int(total) // bytes_per_block))
