"""Jobs over topic messages: word counts, running match counts and CSV message parsing.

Messages carry ``topic``, ``topic_partition``, ``topic_offset`` and a text
``msg_value``.  The functions ending in ``_of`` take any message DataFrame --
recorded (``sources.topics.recorded_messages``) or live
(``sources.topics.read_topic``) -- so the same logic runs on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.strings import control_trim
from tidewater.operators.ordered import DEFAULT_MAX_BLOCKS, Agg, running
from tidewater.operators.text import word_counts
from tidewater.plans.files import DECIMAL_TEXT, DIGITS_TEXT, INTEGER_TEXT
from tidewater.session import use_utc
from tidewater.sources.files import split_csv_line
from tidewater.sources.topics import recorded_messages

SCORE_LINES = "score-lines"
STUDENT_CSV = "student-csv"
DEFAULT_MENTION = "Lumi"
DEFAULT_TOPIC_STU_ID = "STU-1500000"
# Offsets per block of a running count over a topic: at least this many, and
# wider for large topics so the block table stays within the block cap.
MIN_OFFSETS_PER_BLOCK = 1 << 10


def _messages(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    use_utc(spark)
    return recorded_messages(spark, base_dir, topic)


def topic_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every word over the score-line topic (null values give nothing)."""
    msgs = _messages(spark, base_dir, SCORE_LINES).where(F.col("msg_value").isNotNull())
    return word_counts(msgs, "msg_value")


def running_match_count_of(messages: DataFrame, text: str) -> DataFrame:
    """One message per matching message carrying the running count 1, 2, ..., N as text.

    Messages are numbered in (partition, offset) order; any interleaving of
    partitions gives the same multiset of counts.  The count is a segmented
    scan whose blocks are offset ranges of a partition.
    """
    matched = messages.where(F.col("msg_value").contains(text)).select("topic_partition", "topic_offset")
    width = _offset_block_width(matched)
    block = F.struct(
        F.col("topic_partition"),
        F.floor(F.col("topic_offset") / F.lit(width)).cast("long").alias("__ob"),
    )
    counted = running(
        matched, ["topic_partition", "topic_offset"], [Agg("n", "count", F.lit(1))], block=block
    )
    return counted.select(F.col("n").cast("string").alias("msg_value"))


def _offset_block_width(messages: DataFrame) -> int:
    """Offsets per block so that all partitions together stay within the block cap."""
    stats = messages.agg(
        F.count_distinct("topic_partition").alias("parts"),
        F.min("topic_offset").alias("lo"), F.max("topic_offset").alias("hi"),
    ).first()
    if stats is None or stats["parts"] == 0:
        return MIN_OFFSETS_PER_BLOCK
    per_partition = max(1, DEFAULT_MAX_BLOCKS // int(stats["parts"]))
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    return max(MIN_OFFSETS_PER_BLOCK, -(-span // per_partition))


def topic_student_line_count(spark: SparkSession, base_dir: str, text: str = DEFAULT_MENTION) -> DataFrame:
    """Running counts of score-line messages mentioning ``text``, each published as a message."""
    return running_match_count_of(_messages(spark, base_dir, SCORE_LINES), text)


def parse_student_messages(messages: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed rows from ``id,name,score,ts`` messages (with columns to ``carry``) and the quarantine of the rest.

    A valid value has exactly four comma-separated fields: non-empty id and
    name, a decimal score and an integer time.  Null and empty values are
    invalid.
    """
    parts = split_csv_line(F.col("msg_value"))
    parsed = messages.select(
        *carry, "topic_partition", "topic_offset", "msg_value", F.size(parts).alias("__n"),
        F.get(parts, 0).alias("stu_id"), F.get(parts, 1).alias("name"),
        F.when(F.get(parts, 2).rlike(DECIMAL_TEXT), F.get(parts, 2).try_cast("double")).alias("score"),
        F.when(F.get(parts, 3).rlike(INTEGER_TEXT), F.get(parts, 3).try_cast("long")).alias("ts_s"),
    )
    valid = (
        F.col("msg_value").isNotNull() & (F.col("__n") == 4) & (F.col("stu_id") != "")
        & (F.col("name") != "") & F.col("score").isNotNull() & F.col("ts_s").isNotNull()
    )
    good = parsed.where(valid).select(*carry, "topic_partition", "topic_offset", "stu_id", "name", "score", "ts_s")
    bad = parsed.where(~F.coalesce(valid, F.lit(False))).select(
        "topic_partition", "topic_offset", F.col("msg_value").alias("raw_value")
    )
    return good, bad


def parse_score_messages(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the valid ``student course score ts`` messages: four fields, the last two of digits only."""
    parts = F.split(control_trim(F.col("msg_value")), " +", -1)
    numbers = {n: F.when(F.get(parts, i).rlike(DIGITS_TEXT), F.get(parts, i).try_cast(t)) for i, n, t in ((2, "score", "int"), (3, "ts_s", "long"))}
    parsed = messages.where(F.size(parts) == 4).select(
        *carry, "topic_partition", "topic_offset", F.get(parts, 0).alias("student"), F.get(parts, 1).alias("course"),
        *[c.alias(n) for n, c in numbers.items()])
    return parsed.where(F.col("score").isNotNull() & F.col("ts_s").isNotNull())


def with_student_ids(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Score messages with the id that the newest student message up to their time gives their student.

    Both sides carry ``msg_ts``.  They are laid in one order, in which each score takes
    the last student message before it; ten-minute blocks spread a busy student.
    """
    place = ["msg_ts", "topic_partition", "topic_offset"]
    told = students.select(*place, F.col("name").alias("student"), "stu_id", F.lit(0).alias("side"))
    rows = told.unionByName(scores.withColumn("side", F.lit(1)), allowMissingColumns=True)
    newest = F.when(F.col("side") == 0, F.struct(*place, "stu_id"))
    block = F.floor(F.unix_seconds("msg_ts") / 600)
    found = running(rows, ["msg_ts", "side", "topic_partition", "topic_offset"], [Agg("newest", "max", newest)], keys=["student"], block=block)
    return found.where("side = 1").select(
        "topic_partition", "topic_offset", "student", "course", "score", "ts_s", F.col("newest.stu_id").alias("stu_id"))


def topic_student_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the valid student CSV messages."""
    good, _ = parse_student_messages(_messages(spark, base_dir, STUDENT_CSV))
    return good


def student_messages_of(messages: DataFrame, stu_id: str) -> DataFrame:
    """Valid student CSV messages of one student id; the others of all students are counted.

    A message counts as valid with four fields, a decimal score and an integer
    time; id and name may be any text.  The number of other messages is observed as
    ``skipped`` under the name ``student_messages``, in batch jobs and in a stream's progress.
    """
    parts = split_csv_line(F.col("msg_value"))
    typed = messages.select(
        "topic_partition", "topic_offset", F.size(parts).alias("__n"),
        F.get(parts, 0).alias("stu_id"), F.get(parts, 1).alias("name"),
        F.when(F.get(parts, 2).rlike(DECIMAL_TEXT), F.get(parts, 2).try_cast("double")).alias("score"),
        F.when(F.get(parts, 3).rlike(INTEGER_TEXT), F.get(parts, 3).try_cast("long")).alias("ts_s"),
    )
    valid = F.coalesce((F.col("__n") == 4) & F.col("score").isNotNull() & F.col("ts_s").isNotNull(), F.lit(False))
    counted = typed.observe("student_messages", F.count_if(~valid).alias("skipped"))
    return counted.where(valid & (F.col("stu_id") == stu_id)).select(
        "topic_partition", "topic_offset", "stu_id", "name", "score", "ts_s"
    )


def topic_student_filter(spark: SparkSession, base_dir: str, stu_id: str = DEFAULT_TOPIC_STU_ID) -> DataFrame:
    """Valid student CSV messages of one student id, as copied to the output topic."""
    return student_messages_of(_messages(spark, base_dir, STUDENT_CSV), stu_id)


def student_messages_csv(rows: DataFrame) -> DataFrame:
    """Rows rendered back into ``id,name,score,ts`` CSV message values."""
    return rows.select(
        F.to_csv(F.struct("stu_id", "name", "score", "ts_s"),
                 {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
        .alias("msg_value")
    )


# Jobs of this module that take (spark, table folder).
JOBS = (
    "topic_word_count",
    "topic_student_line_count",
    "topic_student_ingest",
    "topic_student_filter",
)
