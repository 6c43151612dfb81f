"""Text functions at the very end of a string, where a line break must not count as the end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.strings import control_trim, java_split
from tidewater.plans import scores
from tidewater.plans.files import DIGITS_TEXT, INTEGER_TEXT


def one(spark, column, text):
    return spark.createDataFrame([(text,)], "x string").select(column(F.col("x"))).first()[0]


def test_trailing_line_breaks_are_text(spark):
    assert one(spark, lambda x: java_split(x, " "), "a b \r") == ["a", "b", "\r"]
    assert one(spark, lambda x: java_split(x, " "), "a b  ") == ["a", "b"]
    assert one(spark, control_trim, " a  ") == "a  "


@pytest.mark.parametrize("pattern", [DIGITS_TEXT, INTEGER_TEXT])
def test_numbers_end_where_the_text_ends(spark, pattern):
    assert one(spark, lambda x: x.rlike(pattern), "123") and not one(spark, lambda x: x.rlike(pattern), "123\r")


def test_courses_without_scores_stay(spark, scratch_dir):
    rows = [(1, "a", "x", None, 0), (2, "a", "y", 70, 0), (3, "a", "y", 80, 0), (4, "b", "y", None, 0)]
    spark.createDataFrame(rows, "seq long, student string, course string, score int, ts_s long").write.parquet(scratch_dir + "/course_scores.parquet")
    got = {tuple(r) for r in scores.course_avg_scores(spark, scratch_dir).collect()}
    assert got == {("x", 0, 0, None), ("y", 2, 1, 75.0)}
