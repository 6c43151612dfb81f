"""Text files as lines, and line-oriented CSV.

Lines come either from files (``spark.read.text`` with the path of each line)
or from a table of already-read lines (``file``, ``line_no``, ``line``).  Folder
prefixes select one kind of file, so a job reads only the lines it needs
(the prefix filter is pushed into the Parquet scan).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.commits import write_once
from tidewater.sources.tables import read_table


def lines_of_kind(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Lines of the files under ``folder/`` from the raw line table."""
    lines = read_table(spark, base_dir, "raw_lines")
    return lines.where(F.col("file").startswith(f"{folder}/"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file, line) rows; each line without its final newline."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def strip_final_cr(col: F.Column) -> F.Column:
    """Remove one carriage return at the end of a line."""
    return F.regexp_replace(col, "\r\\z", "")


def split_csv_line(col: F.Column, sep: str = ",") -> F.Column:
    """All pieces between separators, empty ones included (no quoting)."""
    return F.split(col, "\\" + sep if sep in ".|?*+^$()[]{}\\" else sep, -1)


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless CSV with a declared schema; blanks inside fields are kept."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def append_headerless_csv(df: DataFrame, path: str) -> None:
    """Append rows to a headerless CSV folder, keeping leading and trailing blanks."""
    (
        df.write.mode("append")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def scan_headerless_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of headerless CSV files, and the quarantine of lines that don't fit ``schema``.

    A line is rejected whole when a field can't be read as its type or the number
    of fields differs; the quarantine has it as ``line``, with its ``file``.
    """
    raw = "_corrupt_record"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": raw,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    full = T.StructType([*schema.fields, T.StructField(raw, T.StringType())])
    lines = read_text_lines(spark, path).where("line != ''")
    parsed = lines.withColumn("row", F.from_csv("line", full.toDDL(), options))
    fits = F.col(f"row.{raw}").isNull()
    return parsed.where(fits).select("row.*").drop(raw), parsed.where(~fits).select("file", "line")


def write_bucketed_text(
    lines: DataFrame, path: str, batch_id: int = 0, bucket_col: str = "bucket", text_col: str = "line",
) -> None:
    """Write each line as UTF-8 text into the folder named by its bucket.

    A bucket's lines of one write lie in a folder of their own, ``<path>/<bucket>/batch_id=<n>``, which
    appears whole or not at all and is written once.  Buckets are few, as the
    hours of a day are; each is a write of its own.
    """
    lines = lines.select(bucket_col, text_col).persist()
    for (bucket,) in lines.select(bucket_col).distinct().toLocalIterator():
        held = lines.where(F.col(bucket_col).eqNullSafe(bucket)).select(text_col)
        write_once(held, posixpath.join(path, str(bucket), f"batch_id={batch_id}"), "text")
    lines.unpersist()


def read_bucketed_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all bucket folders with the ``bucket`` each lies in."""
    folders = spark.read.option("recursiveFileLookup", True).text(path)
    bucket = F.element_at(F.split("_metadata.file_path", "/"), -3)
    return folders.select(bucket.alias("bucket"), F.col("value").alias("line"))
