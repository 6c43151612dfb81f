"""Student score jobs: running values, record highs, windows with lateness, changelogs, grading.

``course_scores`` (student, course, integer score, event time ``ts_s``) and
``student_scores`` (student id, name, one-decimal score, ``ts_s``) arrive out
of order; ``seq`` is the arrival order.  Everything "so far" is a running
aggregate in ``seq`` order built on the segmented scan in
``tidewater.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numbers import exact_decimal, grade_band
from tidewater.functions.registry import (
    DEFAULT_SALTS,
    register_assess_score,
    register_change_score,
    register_mean,
)
from tidewater.operators.changelog import emit_changes
from tidewater.operators.lateness import LATE, ON_TIME, kept_by_watermark, lateness_status
from tidewater.operators.moving import moving_count_avg
from tidewater.operators.ordered import Agg, arrival_blocks, prior_max, running
from tidewater.operators.ranking import rank_top
from tidewater.operators.windows import as_instants, with_tumbling
from tidewater.plans.ticks import record_highs_of
from tidewater.session import materialize, use_utc
from tidewater.sources.tables import read_table

# Default search texts when a caller names none.
DEFAULT_COURSE = "Compilers"
DEFAULT_STUDENT = "Evquipel0"
DEFAULT_STU_ID = "STU-1000000"


def _course_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "course_scores")


def _student_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "student_scores")


def _scored(df: DataFrame) -> DataFrame:
    return df.where(F.col("score").isNotNull())


def _best_row() -> F.Column:
    """Orders rows by score, then earlier arrival first."""
    return F.struct(F.col("score"), (-F.col("seq")).alias("neg_seq"))


# ---------------------------------------------------------------- windows


def windowed_best_score(spark: SparkSession, base_dir: str, size_s: int = 10) -> DataFrame:
    """Each student's best record per window, late records dropped (no disorder allowed)."""
    rows = _scored(_course_scores(spark, base_dir))
    marked = prior_max(rows, "seq", "ts_s")
    windowed = with_tumbling(marked, "ts_s", size_s)
    kept = windowed.where(kept_by_watermark(F.col("prior_max"), F.col("window_end")))
    record = F.struct("course", "score", "ts_s", "seq")
    best = kept.groupBy("student", "window_start").agg(F.max_by(record, _best_row()).alias("b"))
    best = as_instants(best, 1000, "window_start")
    return best.select("student", "window_start", "b.course", "b.score", "b.ts_s", "b.seq")


def best_score_with_lateness_of(
    scores: DataFrame, size_s: int = 10, delay_s: int = 3, lateness_s: int = 30
) -> DataFrame:
    """Best record per student and window, re-emitted for every late record.

    Emission 1 holds the on-time rows; each late row (in arrival order) adds
    an emission over all rows of the window so far.  All on-time rows of a
    window arrive before its first late row (the high-water mark never
    decreases), so only the few late rows are put in order.
    """
    windowed = with_tumbling(prior_max(_scored(scores), "seq", "ts_s"), "ts_s", size_s)
    tagged = windowed.withColumn("status", lateness_status(F.col("prior_max"), F.col("window_end"), delay_s, lateness_s))
    record = F.struct(
        F.col("score"), (-F.col("seq")).alias("neg_seq"), F.col("course"), F.col("ts_s"), F.col("seq")
    )
    keys = ["student", "window_start"]
    first = tagged.where(F.col("status") == ON_TIME).groupBy(*keys).agg(F.max(record).alias("b"))
    so_far = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = tagged.where(F.col("status") == LATE).select(
        *keys, F.max(record).over(so_far).alias("late"), F.count(F.lit(1)).over(so_far).alias("place"))
    again = late.join(first, keys, "left").select(
        *keys, (F.col("place") + F.when(F.col("b").isNotNull(), 1).otherwise(0)).cast("int").alias("emission"),
        F.greatest("b", "late").alias("b"))
    emissions = first.select(*keys, F.lit(1).alias("emission"), "b").unionByName(again)
    return as_instants(emissions, 1000, "window_start").select(
        "student", "window_start", "emission", "b.course", "b.score", "b.ts_s"
    )


def best_score_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_score_with_lateness_of(_course_scores(spark, base_dir))


def course_score_late_audit(
    spark: SparkSession, base_dir: str, size_s: int = 10, delay_s: int = 3, lateness_s: int = 30
) -> DataFrame:
    """Every scored record labelled ``on_time``, ``late`` or ``dropped``."""
    rows = _scored(_course_scores(spark, base_dir))
    marked = prior_max(rows, "seq", "ts_s", out_col="prior_max_ts_s")
    windowed = with_tumbling(marked, "ts_s", size_s)
    status = lateness_status(F.col("prior_max_ts_s"), F.col("window_end"), delay_s, lateness_s)
    return windowed.select(
        "seq", "ts_s", F.col("window_end").alias("window_end_s"), "prior_max_ts_s",
        status.alias("status"),
    )


def tumbling_score_count_avg(
    spark: SparkSession, base_dir: str, size_s: int = 10, delay_s: int = 3
) -> DataFrame:
    """Records, mean score and window end per student and window, bounded disorder."""
    rows = _student_scores(spark, base_dir)
    marked = prior_max(rows, "seq", "ts_s")
    windowed = with_tumbling(marked, "ts_s", size_s)
    kept = windowed.where(kept_by_watermark(F.col("prior_max"), F.col("window_end"), delay_s))
    stats = kept.groupBy("stu_id", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("score").alias("avg_score")
    )
    stats = as_instants(stats, 1000, "window_end")
    return stats.select("stu_id", "window_end", "cnt", "avg_score")


# ---------------------------------------------------------------- running values


def record_high_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that beat the student's best so far (which starts at 0)."""
    rows = _course_scores(spark, base_dir)
    return record_highs_of(rows, "student", "score").select("seq", "student", "score", "course", "ts_s")


def _mentions(text: str) -> F.Column:
    return F.col("student").contains(text) | F.col("course").contains(text)


def running_course_enrolment(spark: SparkSession, base_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Running count per course of the records mentioning ``course``."""
    rows = _course_scores(spark, base_dir).where(_mentions(course))
    counted = running(rows, "seq", [Agg("running_count", "count", F.lit(1))], keys=["course"])
    return counted.select("seq", "course", "running_count")


def running_student_course_count(
    spark: SparkSession, base_dir: str, student: str = DEFAULT_STUDENT
) -> DataFrame:
    """Running count of all records mentioning ``student`` (one stream-wide counter)."""
    rows = _course_scores(spark, base_dir).where(_mentions(student))
    counted = running(rows, "seq", [Agg("running_count", "count", F.lit(1))])
    return counted.select("seq", "running_count")


def running_student_avg(spark: SparkSession, base_dir: str, student: str = DEFAULT_STUDENT) -> DataFrame:
    """Running mean of the scored records mentioning ``student``."""
    rows = _scored(_course_scores(spark, base_dir)).where(_mentions(student))
    summed = running(
        rows, "seq", [Agg("s", "sum", F.col("score").cast("long")), Agg("n", "count", F.lit(1))]
    )
    return summed.select("seq", (F.col("s") / F.col("n")).cast("double").alias("running_avg"))


def running_course_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean score per course over scored records."""
    rows = _scored(_course_scores(spark, base_dir))
    summed = running(
        rows, "seq", [Agg("s", "sum", F.col("score").cast("long")), Agg("n", "count", F.lit(1))],
        keys=["course"],
    )
    return summed.select("seq", "course", (F.col("s") / F.col("n")).cast("double").alias("running_avg"))


# ---------------------------------------------------------------- per course


def passing_scores(spark: SparkSession, base_dir: str, threshold: int = 60) -> DataFrame:
    """Records scoring strictly above ``threshold``."""
    rows = _course_scores(spark, base_dir).where(F.col("score") > threshold)
    return rows.select("seq", "student", "course", "score")


def course_grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per course and grade band."""
    rows = _scored(_course_scores(spark, base_dir))
    return rows.groupBy("course", grade_band(F.col("score")).alias("level")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def course_avg_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course: scored records, their distinct students and mean score (null without any)."""
    scored = F.col("score").isNotNull()
    return _course_scores(spark, base_dir).groupBy("course").agg(
        F.count("score").alias("records"),
        F.count_distinct(F.when(scored, F.col("student"))).alias("students"),
        F.avg("score").alias("avg_score"),
    )


def approx_course_score_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per course (rank error about ``1/accuracy``)."""
    rows = _scored(_course_scores(spark, base_dir))
    q = rows.groupBy("course").agg(F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"))
    return q.select("course", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------- changelogs


def student_count_changelog_of(scores: DataFrame) -> DataFrame:
    """Records per student as a retract changelog: (false, n-1), (true, n) per later record."""
    counted = running(scores, "seq", [Agg("n", "count", F.lit(1))], keys=["stu_id"])
    first = F.col("n") == 1
    return emit_changes(
        counted,
        [(F.lit(True), first, [F.col("n")])],
        [(~first, [F.col("n") - 1], [F.col("n")])],
        ["cnt"],
        ["seq", "stu_id"],
    ).select("seq", "is_add", "stu_id", F.col("cnt").cast("long"))


def student_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_count_changelog_of(_student_scores(spark, base_dir))


def student_avg_changelog_of(scores: DataFrame) -> DataFrame:
    """Mean score per student as a retract changelog; an unchanged mean emits nothing.

    Scores are summed as the decimals they are written as (up to 15 places), so
    "changed" is an exact comparison (``x * n != sum``) and each mean is the
    double nearest the true mean.
    """
    rows = _scored(scores).withColumn("x", exact_decimal(F.col("score"), 15, 25))
    summed = running(
        rows, "seq", [Agg("s", "sum", F.col("x")), Agg("n", "count", F.lit(1))], keys=["stu_id"]
    )
    s, x = F.col("s").cast("decimal(35,15)"), F.col("x")
    n, before = F.col("n").cast("decimal(12,0)"), (F.col("n") - 1).cast("decimal(12,0)")
    first = F.col("n") == 1
    new_mean = (s / n).cast("double")
    old_mean = F.when(~first, (s - x).cast("decimal(35,15)") / before).cast("double")
    changed = (~first) & (x * n != s)
    return emit_changes(
        summed,
        [(F.lit(True), first, [new_mean])],
        [(changed, [old_mean], [new_mean])],
        ["avg_score"],
        ["seq", "stu_id"],
    ).select("seq", "is_add", "stu_id", "avg_score")


def student_avg_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_avg_changelog_of(_student_scores(spark, base_dir))


def student_top2_changelog_of(scores: DataFrame) -> DataFrame:
    """Top two scores (above 0, 0.0 when empty) per student as a retract changelog.

    The second largest of a prefix is ``max_j min(v_j, max(v_1..v_{j-1}))``,
    so both ranks are running maxima: rank 1 over the scores, rank 2 over
    ``min(score, best before it)``.  Only ranks whose score changes emit.
    """
    rows = _scored(scores).withColumn(
        "pos", F.when(F.col("score") > 0, F.col("score"))
    )
    blk = arrival_blocks(rows, "seq")
    first_pass = running(
        rows, "seq", [Agg("m_before", "max", F.col("pos")), Agg("n_before", "count", F.lit(1))],
        keys=["stu_id"], inclusive=False, block=blk,
    )
    pos, m_before = F.col("pos"), F.col("m_before")
    second = F.when(pos.isNotNull() & m_before.isNotNull(), F.least(pos, m_before))
    with_second = materialize(first_pass.withColumn("second", second))
    both = running(
        with_second, "seq", [Agg("w_before", "max", F.col("second"))], keys=["stu_id"],
        inclusive=False, block=blk,
    )
    zero = F.lit(0.0)
    t1_old = F.coalesce(F.col("m_before"), zero)
    t1_new = F.greatest(t1_old, F.coalesce(pos, zero))
    t2_old = F.coalesce(F.col("w_before"), zero)
    t2_new = F.greatest(t2_old, F.coalesce(F.col("second"), zero))
    first = F.col("n_before") == 0
    return emit_changes(
        both,
        [(F.lit(True), first, [F.lit(1), t1_new]), (F.lit(True), first, [F.lit(2), t2_new])],
        [
            ((~first) & (t1_new != t1_old), [F.lit(1), t1_old], [F.lit(1), t1_new]),
            ((~first) & (t2_new != t2_old), [F.lit(2), t2_old], [F.lit(2), t2_new]),
        ],
        ["rank", "score"],
        ["seq", "stu_id"],
    ).select("seq", "is_add", F.col("rank").cast("int"), "stu_id", "score")


def student_top2_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_top2_changelog_of(_student_scores(spark, base_dir))


# ---------------------------------------------------------------- per student


def student_top2_scores_of(scores: DataFrame, n: int = 2, pad: float | None = 0.0) -> DataFrame:
    """The ``n`` highest scores above 0 per student; equal scores fill several ranks.

    With ``pad`` every student present gets exactly ``n`` rows, empty ranks
    holding ``pad``.  The per-student limit is applied before the shuffle
    (``WindowGroupLimit``), so a busy student costs ``n`` rows per task.
    """
    positive = scores.select("stu_id", F.when(F.col("score") > 0, F.col("score")).alias("score"))
    top = rank_top(positive, ["stu_id"], [F.col("score").desc_nulls_last()], n)
    if pad is None:
        return top.where(F.col("score").isNotNull()).select("stu_id", F.col("rank").cast("int"), "score")
    ranked = top.groupBy("stu_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("top"))
    slots = ranked.select("stu_id", "top", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank"))
    return slots.select("stu_id", "rank", F.coalesce(F.get("top", F.col("rank") - 1)["score"], F.lit(float(pad))).alias("score"))


def student_top2_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_top2_scores_of(_student_scores(spark, base_dir))


def student_avg_scores(spark: SparkSession, base_dir: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Final mean per student through the registered ``score_avg`` aggregate.

    Native partial sums per (student, salt) come first, so the aggregate
    merges at most ``salts`` partial rows per student.
    """
    scores = _student_scores(spark, base_dir)
    spark = scores.sparkSession
    fn = register_mean(spark)
    return spark.sql(f"""
        WITH partial AS (
            SELECT stu_id, sum(CAST(score AS DECIMAL(38, 10))) AS total, count(score) AS n
            FROM {{student_scores}} GROUP BY stu_id, pmod(hash(seq), {int(salts)})
        )
        SELECT stu_id, {fn}(total, n) AS avg_score FROM partial GROUP BY stu_id
    """, student_scores=scores)


def moving_score_stats(spark: SparkSession, base_dir: str, preceding: int = 2) -> DataFrame:
    """Count and mean score of each record and the ``preceding`` records before it per student.

    Records are ordered by event time, then arrival.  Blocks are event-time
    ranges, so a student with a large share of all records is spread over
    many tasks (see ``operators.moving``).
    """
    rows = _student_scores(spark, base_dir)
    stats = moving_count_avg(
        rows, ["stu_id"], ["ts_s", "seq"], "score", arrival_blocks(rows, "ts_s"), preceding,
        count_name="cnt", avg_name="avg_score",
    )
    return stats.select("seq", "stu_id", F.timestamp_seconds("ts_s").alias("ts"), "cnt", "avg_score")


def rescaled_scores(spark: SparkSession, base_dir: str, ratio: float = 150.0) -> DataFrame:
    """Every score rescaled to a ``ratio``-point scale by the registered ``change_score``."""
    scores = _student_scores(spark, base_dir)
    fn = register_change_score(scores.sparkSession)
    return scores.sparkSession.sql(
        f"SELECT seq, stu_id, name, score, {fn}(score, {float(ratio)}) AS changed_score FROM {{student_scores}}",
        student_scores=scores,
    )


def score_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade level and JVM hash of every non-null score via the registered ``assess_score``."""
    scores = _student_scores(spark, base_dir)
    fn = register_assess_score(scores.sparkSession, good=90, fair=80, passing=60)
    return scores.sparkSession.sql(f"""
        SELECT s.seq, s.stu_id, s.name, s.score, a.level, a.hash_code
        FROM (SELECT *, {fn}(score) AS assessed FROM {{student_scores}}) s, LATERAL inline(s.assessed) a
    """, student_scores=scores)


def validate_scores_of(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid ones (score present) and a quarantine with a reason."""
    valid = scores.where(F.col("score").isNotNull())
    rejected = scores.where(F.col("score").isNull()).withColumn("reason", F.lit("score_null"))
    return valid, rejected


def student_scores_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    valid, _ = validate_scores_of(_student_scores(spark, base_dir))
    return valid.select("seq", "stu_id", "name", "score", "ts_s")


def student_id_filter_stream(spark: SparkSession, base_dir: str, stu_id: str = DEFAULT_STU_ID) -> DataFrame:
    """One student's records, selected in SQL from a view with renamed fields."""
    scores = _student_scores(spark, base_dir)
    renamed = scores.select(
        F.col("seq"), F.col("stu_id").alias("id"), F.col("name"), F.col("score"), F.col("ts_s").alias("ts")
    )
    renamed.createOrReplaceTempView("score_stream")
    return scores.sparkSession.sql(
        "SELECT seq, id AS stu_id, name, score FROM score_stream WHERE id = :stu_id",
        args={"stu_id": stu_id},
    )


def processing_time_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with the wall-clock time at which it was processed."""
    return _student_scores(spark, base_dir).withColumn("proc_time", F.current_timestamp())


# Jobs of this module that take (spark, table folder).
JOBS = (
    "windowed_best_score",
    "best_score_with_lateness",
    "course_score_late_audit",
    "tumbling_score_count_avg",
    "record_high_scores",
    "running_course_enrolment",
    "running_student_course_count",
    "running_student_avg",
    "running_course_avg",
    "passing_scores",
    "course_grade_distribution",
    "course_avg_scores",
    "approx_course_score_quantiles",
    "student_count_changelog",
    "student_avg_changelog",
    "student_top2_changelog",
    "student_top2_scores",
    "student_avg_scores",
    "moving_score_stats",
    "rescaled_scores",
    "score_assessment",
    "student_scores_validation",
    "student_id_filter_stream",
    "processing_time_stamp",
)
