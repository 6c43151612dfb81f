"""Small sample files of each kind, parsed from raw lines and run through the jobs."""

from __future__ import annotations

import os

import pytest

from tidewater.catalog import jobs
from tidewater.plans.files import click_csv_table, parse_score_lines
from tidewater.sources.files import read_text_lines
from tidewater.sources.tables import COURSE_SCORES, PAGE_HITS, RAW_LINES

SCORE_LINES = """Ines Optics 70 1700000000
Ines Botany 90 1700000001
Omar Optics 55 1700000002
Omar Botany 75 1700000003
Ines Music 80 1700000004
Omar Music 62 1700000005
Yuki Optics 61 1700000006
Yuki Botany 96 1700000007"""

CLICK_LINES = """Ab, ./maps, 100
Bo, ./maps?zoom=4, 200
Ab, ./notes, 301
Bo, ./notes, 400
Ab, ./maps?zoom=5, 402"""

WORD_LINES = "red Fish\r\nblue fish\r\nred fish"

GRADE_LINES = "3.5 2|4 1.5|2.25\t4|5 0.5"


def _raw(spark, folder, text, crlf=True):
    lines = text.splitlines()
    rows = [(f"{folder}/sample.txt", i, line + ("\r" if crlf and i < len(lines) else ""))
            for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, RAW_LINES)


@pytest.fixture()
def score_tables(spark, scratch_dir):
    good, bad = parse_score_lines(_raw(spark, "scores", SCORE_LINES))
    assert bad.count() == 0
    scores = good.selectExpr("line_no AS seq", "student", "course", "score", "ts_s")
    spark.createDataFrame(scores.collect(), COURSE_SCORES).write.parquet(os.path.join(scratch_dir, "course_scores.parquet"))
    return scratch_dir


def test_running_values_over_sample_scores(spark, score_tables):
    from tidewater.plans.scores import running_course_enrolment, running_student_avg, running_student_course_count

    omar = [r.running_avg for r in running_student_avg(spark, score_tables, "Omar").orderBy("seq").collect()]
    assert omar == [55.0, 65.0, 64.0]
    ines = [r.running_count for r in running_student_course_count(spark, score_tables, "Ines").orderBy("seq").collect()]
    assert ines == [1, 2, 3]
    botany = [r.running_count for r in running_course_enrolment(spark, score_tables, "Botany").orderBy("seq").collect()]
    assert botany == [1, 2, 3]
    last = {}
    for r in jobs()["running_course_avg"](spark, score_tables).orderBy("seq").collect():
        last[r.course] = r.running_avg
    assert last == {"Optics": 62.0, "Botany": 87.0, "Music": 71.0}


def test_record_highs_and_passing_sample_scores(spark, score_tables):
    highs = [r.seq for r in jobs()["record_high_scores"](spark, score_tables).orderBy("seq").collect()]
    assert highs == [1, 2, 3, 4, 7, 8]
    assert jobs()["passing_scores"](spark, score_tables).count() == 7


def test_sample_clicks_through_the_csv_table(spark, scratch_dir):
    table, rejected = click_csv_table(_raw(spark, "clicks", CLICK_LINES))
    assert rejected.count() == 0
    hits = table.selectExpr("line_no AS seq", "user_name", "url", "ts_ms")
    spark.createDataFrame(hits.collect(), PAGE_HITS).write.parquet(os.path.join(scratch_dir, "page_hits.parquet"))
    avg = {r.user_name: r.avg_ts for r in jobs()["user_weighted_avg_time"](spark, scratch_dir).collect()}
    assert avg == {"Ab": 267, "Bo": 300}
    hashes = {r.user_name: r.name_hash for r in jobs()["user_name_hash"](spark, scratch_dir).collect()}
    assert hashes == {"Ab": 2113, "Bo": 2157}
    pieces = sorted(r.len for r in jobs()["split_url_parts"](spark, scratch_dir).collect())
    assert pieces == [6] * 2 + [7] * 3 + [8] * 2  # the blank before a URL is kept
    top = sorted((r.rank, r.user_name, r.cnt) for r in jobs()["hourly_top2_users"](spark, scratch_dir).collect())
    assert top == [(1, "Ab", 3), (2, "Bo", 2)]


def test_word_count_of_a_crlf_text_file(spark, scratch_dir):
    from tidewater.operators.text import word_counts

    path = os.path.join(scratch_dir, "words.txt")
    with open(path, "w", newline="") as fh:
        fh.write(WORD_LINES)
    counts = {r.word: r.cnt for r in word_counts(read_text_lines(spark, path), "line").collect()}
    assert counts == {"red": 2, "Fish": 1, "blue": 1, "fish": 2}


def test_grade_point_sum(spark, scratch_dir):
    lines = GRADE_LINES.split("|")
    rows = [("grades/sample.txt", i, line) for i, line in enumerate(lines, start=1)]
    spark.createDataFrame(rows, RAW_LINES).write.parquet(os.path.join(scratch_dir, "raw_lines.parquet"))
    result = jobs()["gpa_weighted_sum"](spark, scratch_dir).first()
    assert abs(result.weighted_sum - 24.5) < 1e-9
    assert result.lines_used == 4
