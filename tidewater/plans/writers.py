"""Jobs that write their results: typed tables with quarantines, cleansed and deduplicated tables, exports.

Each function reads the tables below ``base_dir``, writes Parquet (or CSV for
exports) below the given output folders and returns the number of rows
written and rejected.  Valid rows and rejects come from one parse, so every
input row lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.clicks import page_hits_dedup
from tidewater.plans.files import click_csv_table, parse_click_lines, parse_score_lines, parse_student_lines
from tidewater.plans.scores import validate_scores_of
from tidewater.plans.ticks import tick_cleanse_of
from tidewater.plans.topics import STUDENT_CSV, parse_student_messages
from tidewater.session import use_utc
from tidewater.sources.files import append_headerless_csv, lines_of_kind
from tidewater.sources.tables import read_table
from tidewater.sources.topics import recorded_messages


def _lines(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    use_utc(spark)
    return lines_of_kind(spark, base_dir, folder)


def write_with_quarantine(good: DataFrame, bad: DataFrame, out: str, quarantine: str) -> tuple[int, int]:
    """Write valid rows to ``out`` and rejects to ``quarantine``; return both counts.

    Both folders must not exist yet (existing output is never replaced).  The
    counts are read back from the written tables, so they describe what was
    committed.
    """
    spark = good.sparkSession
    good.write.mode("errorifexists").parquet(out)
    bad.write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(out).count(), spark.read.parquet(quarantine).count()


def ingest_click_lines(spark: SparkSession, base_dir: str, out: str, quarantine: str) -> tuple[int, int]:
    """Typed click table from the click files, and the quarantine of lines that do not parse."""
    good, bad = parse_click_lines(_lines(spark, base_dir, "clicks"))
    return write_with_quarantine(good, bad, out, quarantine)


def ingest_score_lines(spark: SparkSession, base_dir: str, out: str, quarantine: str) -> tuple[int, int]:
    """Typed score records from the score files, and the quarantine of malformed lines."""
    good, bad = parse_score_lines(_lines(spark, base_dir, "scores"))
    return write_with_quarantine(good, bad, out, quarantine)


def cleanse_ticks(spark: SparkSession, base_dir: str, out: str, quarantine: str) -> tuple[int, int]:
    """Clean tick table and the quarantine of removed ticks with their reasons."""
    use_utc(spark)
    clean, removed = tick_cleanse_of(read_table(spark, base_dir, "ticks"), read_table(spark, base_dir, "instruments"))
    return write_with_quarantine(clean, removed, out, quarantine)


def validate_student_scores(spark: SparkSession, base_dir: str, out: str, quarantine: str) -> int:
    """Write valid score records and quarantine those without a score; return the rejected count."""
    use_utc(spark)
    valid, rejected = validate_scores_of(read_table(spark, base_dir, "student_scores"))
    _, n_rejected = write_with_quarantine(valid, rejected, out, quarantine)
    return n_rejected


def ingest_student_messages(spark: SparkSession, base_dir: str, out: str, quarantine: str) -> tuple[int, int]:
    """Typed rows of the student CSV topic, and the quarantine of values that do not parse."""
    use_utc(spark)
    good, bad = parse_student_messages(recorded_messages(spark, base_dir, STUDENT_CSV))
    return write_with_quarantine(good, bad, out, quarantine)


def write_deduplicated_hits(spark: SparkSession, base_dir: str, out: str) -> int:
    """Write the click stream without repeated deliveries to a new folder; return the rows written."""
    page_hits_dedup(spark, base_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).count()


def export_user_clicks(spark: SparkSession, base_dir: str, out: str, user: str = "guest") -> tuple[int, int]:
    """Append one user's valid clicks (user_name, url, ts_ms) to a headerless CSV folder.

    Returns the number of exported rows and the number of rejected lines.
    """
    table, rejected = click_csv_table(_lines(spark, base_dir, "clicks"))
    selected = table.where(F.col("user_name") == user).select("user_name", "url", "ts_ms").persist()
    try:
        append_headerless_csv(selected, out)
        return selected.count(), rejected.count()
    finally:
        selected.unpersist()


def export_student_scores(spark: SparkSession, base_dir: str, out: str) -> tuple[int, int]:
    """Append stu_id and score of every valid student line to a headerless CSV folder.

    Returns the number of exported rows and the number of rejected lines.
    """
    table, rejected = parse_student_lines(_lines(spark, base_dir, "students"))
    rows = table.select("stu_id", "score").persist()
    try:
        append_headerless_csv(rows, out)
        return rows.count(), rejected.count()
    finally:
        rows.unpersist()
