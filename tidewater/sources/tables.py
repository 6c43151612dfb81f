"""Declared schemas of the raw event tables and a reader that enforces them.

Schemas are fixed and declared, never inferred: a file whose columns disagree
with the declaration fails the scan instead of silently changing a result.
Parquet scans keep predicate pushdown and column pruning, so jobs that touch
two columns of a table read only those two.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("stock_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("start_price", T.DoubleType()),
    T.StructField("lot_size", T.IntegerType()),
])

TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stock_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

PRICE_MOVES = T.StructType([
    T.StructField("move_id", T.LongType()),
    T.StructField("stock_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("change", T.DoubleType()),
])

SHOP_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("behavior_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])

PAGE_HITS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

COURSE_SCORES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("student", T.StringType()),
    T.StructField("course", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("ts_s", T.LongType()),
])

STUDENT_SCORES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stu_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts_s", T.LongType()),
])

RAW_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "instruments": INSTRUMENTS,
    "ticks": TICKS,
    "price_moves": PRICE_MOVES,
    "shop_actions": SHOP_ACTIONS,
    "page_hits": PAGE_HITS,
    "course_scores": COURSE_SCORES,
    "student_scores": STUDENT_SCORES,
    "raw_lines": RAW_LINES,
    "topic_records": TOPIC_RECORDS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet dataset per table)."""
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
