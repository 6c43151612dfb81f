"""Jobs over text files: word counts, parsing with quarantine, searches, grade sums, exports.

Input is the raw line table (``file``, ``line_no``, ``line``) -- lines exactly as
read from disk, carriage returns and blanks included -- restricted to one
folder of files per job.  Parsers never fail the job on a bad line: valid
lines become typed rows, the rest go to a quarantine with the raw line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.strings import control_trim
from tidewater.operators.text import running_word_counts, word_counts
from tidewater.session import use_utc
from tidewater.sources.files import lines_of_kind, split_csv_line, strip_final_cr

# Text shapes accepted as numbers.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

DEFAULT_SEARCH = "Compilers"
DEFAULT_USER = "guest"


def _lines(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    use_utc(spark)
    return lines_of_kind(spark, base_dir, folder)


def _number(text: F.Column, shape: str, kind: str) -> F.Column:
    """``text`` as ``kind`` when it has the given shape and fits; otherwise null."""
    return F.when(text.rlike(shape), text.try_cast(kind))


# ---------------------------------------------------------------- words


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word in the files under ``words/``."""
    return word_counts(_lines(spark, base_dir, "words"), "line")


def streaming_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word occurrence (file, line, position order), the running count of that word."""
    lines = _lines(spark, base_dir, "words")
    counted = running_word_counts(lines, "line", ["file", "line_no"], ["file"], "line_no")
    return counted.select("file", "line_no", F.col("pos").cast("int"), "word", "running_count")


def socket_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts over lines as a socket would deliver them (one result per occurrence).

    The batch form replays the ``words/`` files in file and line order; the
    stream form (``tidewater.streaming.jobs``) reads a socket.
    """
    return streaming_word_count(spark, base_dir)


# ---------------------------------------------------------------- clicks


def parse_click_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed clicks from ``user, url, ts`` lines, and the quarantine of lines that do not parse.

    Pieces are the texts between commas, each trimmed of characters up to
    U+0020; a valid line has exactly three, a non-empty user and url and an
    integer time.
    """
    parts = split_csv_line(F.col("line"))
    user = control_trim(F.get(parts, 0))
    url = control_trim(F.get(parts, 1))
    ts = _number(control_trim(F.get(parts, 2)), INTEGER_TEXT, "long")
    parsed = lines.select(
        "file", "line_no", "line", F.size(parts).alias("__n"),
        user.alias("user_name"), url.alias("url"), ts.alias("ts_ms"),
    )
    valid = (F.col("__n") == 3) & (F.col("user_name") != "") & (F.col("url") != "") & F.col("ts_ms").isNotNull()
    good = parsed.where(valid).select("file", "line_no", "user_name", "url", "ts_ms")
    bad = parsed.where(~valid).select("file", "line_no", "line")
    return good, bad


def click_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = parse_click_lines(_lines(spark, base_dir, "clicks"))
    return good


def click_csv_table(lines: DataFrame, name: str = "click_csv") -> tuple[DataFrame, DataFrame]:
    """Declare click lines as a CSV table ``name`` (user_name, url kept as is, ts_ms trimmed).

    Returns the table and the rejected lines.  Text fields keep their blanks;
    only the number is trimmed of blanks and tabs before it is read.
    """
    text = strip_final_cr(F.col("line"))
    parts = split_csv_line(text)
    ts_text = F.regexp_replace(F.get(parts, 2), r"^[ \t]+|[ \t]+\z", "")
    parsed = lines.select(
        "file", "line_no", "line", F.size(parts).alias("__n"),
        F.get(parts, 0).alias("user_name"), F.get(parts, 1).alias("url"),
        _number(ts_text, INTEGER_TEXT, "long").alias("ts_ms"),
    )
    valid = (F.col("__n") == 3) & F.col("ts_ms").isNotNull()
    table = parsed.where(valid).select("file", "line_no", "user_name", "url", "ts_ms")
    table.createOrReplaceTempView(name)
    return table, parsed.where(~valid).select("file", "line_no", "line")


def click_user_filter_export(spark: SparkSession, base_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """Valid click lines of one user (exact text), as appended to the CSV export."""
    table, _ = click_csv_table(_lines(spark, base_dir, "clicks"))
    return table.sparkSession.sql(
        "SELECT file, line_no, user_name, url, ts_ms FROM click_csv WHERE user_name = :user",
        args={"user": user},
    )


def file_lines_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """One keyless message per click file line, final carriage return removed."""
    lines = _lines(spark, base_dir, "clicks")
    return lines.select(strip_final_cr(F.col("line")).alias("msg_value"))


# ---------------------------------------------------------------- scores, students, grades


def score_line_search(spark: SparkSession, base_dir: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    """Score file lines containing ``text`` anywhere (case-sensitive, raw line)."""
    if not text:
        raise ValueError("search text must not be empty")
    lines = _lines(spark, base_dir, "scores")
    return lines.where(F.col("line").contains(text)).select("file", "line_no", "line")


def parse_score_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed score records from ``student course score ts`` lines, and the quarantine.

    Lines are trimmed of characters up to U+0020; separator lines (starting
    with ``-``) are skipped; valid lines have exactly four blank-separated
    fields with a digits-only score and time.
    """
    text = control_trim(F.col("line"))
    parts = F.split(text, " +", -1)
    parsed = lines.select(
        "file", "line_no", "line", text.alias("__text"), F.size(parts).alias("__n"),
        F.get(parts, 0).alias("student"), F.get(parts, 1).alias("course"),
        _number(F.get(parts, 2), DIGITS_TEXT, "int").alias("score"),
        _number(F.get(parts, 3), DIGITS_TEXT, "long").alias("ts_s"),
    ).where(~F.col("__text").startswith("-"))
    valid = (F.col("__n") == 4) & F.col("score").isNotNull() & F.col("ts_s").isNotNull()
    good = parsed.where(valid).select("file", "line_no", "student", "course", "score", "ts_s")
    bad = parsed.where(~valid).select("file", "line_no", "line")
    return good, bad


def score_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = parse_score_lines(_lines(spark, base_dir, "scores"))
    return good


def score_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed score file lines (separator lines excluded), raw."""
    _, bad = parse_score_lines(_lines(spark, base_dir, "scores"))
    return bad


def parse_student_lines(lines: DataFrame, name: str = "student_csv") -> tuple[DataFrame, DataFrame]:
    """Declare student lines ``id,name,score,ts`` as CSV table ``name``; return it and the rejects."""
    parts = split_csv_line(strip_final_cr(F.col("line")))
    parsed = lines.select(
        "file", "line_no", "line", F.size(parts).alias("__n"),
        F.get(parts, 0).alias("stu_id"), F.get(parts, 1).alias("name"),
        _number(F.get(parts, 2), DECIMAL_TEXT, "double").alias("score"),
        _number(F.get(parts, 3), INTEGER_TEXT, "long").alias("ts_s"),
    )
    valid = (F.col("__n") == 4) & F.col("score").isNotNull() & F.col("ts_s").isNotNull()
    table = parsed.where(valid).select("file", "line_no", "stu_id", "name", "score", "ts_s")
    table.createOrReplaceTempView(name)
    return table, parsed.where(~valid).select("file", "line_no", "line")


def student_count_and_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid student lines per student id (the export appends their id and score)."""
    table, _ = parse_student_lines(_lines(spark, base_dir, "students"))
    return table.groupBy("stu_id").agg(F.count(F.lit(1)).alias("cnt"))


def gpa_weighted_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of grade point times credit over grade lines with exactly two numbers.

    Numbers are read as exact decimals, so the sum does not depend on the
    order in which partial sums are combined.
    """
    lines = _lines(spark, base_dir, "grades")
    parts = F.split(control_trim(F.col("line")), "[ \t]+", -1)
    grade = _number(F.get(parts, 0), DECIMAL_TEXT, "decimal(20,6)")
    credit = _number(F.get(parts, 1), DECIMAL_TEXT, "decimal(20,6)")
    rows = lines.select(F.size(parts).alias("n"), grade.alias("g"), credit.alias("c")).where(
        (F.col("n") == 2) & F.col("g").isNotNull() & F.col("c").isNotNull()
    )
    return rows.agg(
        F.coalesce(F.sum(F.col("g") * F.col("c")), F.lit(0)).cast("double").alias("weighted_sum"),
        F.count(F.lit(1)).alias("lines_used"),
    )


# Jobs of this module that take (spark, table folder).
JOBS = (
    "batch_word_count",
    "streaming_word_count",
    "socket_word_count",
    "click_lines_ingest",
    "click_user_filter_export",
    "file_lines_to_topic",
    "score_line_search",
    "score_lines_ingest",
    "score_lines_quarantine",
    "student_count_and_export",
    "gpa_weighted_sum",
)
