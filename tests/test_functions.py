"""Scalar functions against known JVM results and hand-made edge cases."""

from __future__ import annotations

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import (
    control_trim,
    format_record,
    grade_band,
    java_double_hash,
    java_split,
    java_string_hash,
    rescale_score,
    round_half_up,
    utf16_length,
)


def _jvm_string_hash(s: str) -> int:
    h = 0
    for unit in struct.unpack(f">{len(s.encode('utf-16-be')) // 2}H", s.encode("utf-16-be")):
        h = (31 * h + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def _jvm_double_hash(x: float) -> int:
    bits = struct.unpack(">Q", struct.pack(">d", x))[0]
    if x != x:
        bits = 0x7FF8000000000000
    low = (bits ^ (bits >> 32)) & 0xFFFFFFFF
    return low - (1 << 32) if low >= (1 << 31) else low


def test_split_keeps_inner_and_drops_trailing_empty_pieces(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), (None,), (" a",)], "s string")
    got = [r.p for r in df.select(java_split(F.col("s"), " ").alias("p")).collect()]
    assert got == [["a", "", "b"], [""], [], None, ["", "a"]]


def test_split_on_question_marks(spark):
    df = spark.createDataFrame([("./a?b??",), ("???",), ("?x",)], "s string")
    got = [r.p for r in df.select(java_split(F.col("s"), "?").alias("p")).collect()]
    assert got == [["./a", "b"], [], ["", "x"]]


def test_string_length_and_hash_in_utf16_units(spark):
    df = spark.createDataFrame([("",), ("polygenelubricants",), ("\U0001F600",), ("Mary",)], "s string")
    rows = df.select(utf16_length(F.col("s")).alias("n"), java_string_hash(F.col("s")).alias("h")).collect()
    assert [r.n for r in rows] == [0, 18, 2, 4]
    assert [r.h for r in rows] == [0, -2147483648, 1772899, 2390779]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_string_hash_matches_jvm_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.h for r in df.select(java_string_hash(F.col("s")).alias("h")).collect()]
    assert got == [_jvm_string_hash(t) for t in texts]


def test_double_hash_of_known_values(spark):
    values = [78.9, 0.0, -1.0, float("nan"), float("inf"), 5e-324, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.h for r in df.select(java_double_hash("x").alias("h")).collect()]
    assert got[0] == -641064957
    assert got == [_jvm_double_hash(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=50))
def test_double_hash_matches_bit_pattern(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.h for r in df.select(java_double_hash("x").alias("h")).collect()]
    assert got == [_jvm_double_hash(v) for v in values]


def test_rounding_is_half_up_from_shortest_decimal(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (78.9,)], "x double")
    rows = df.select(round_half_up(F.col("x")).alias("r"), rescale_score(F.col("x")).alias("s")).collect()
    assert [r.r for r in rows] == [1.01, 2.68, 78.9]
    assert rows[2].s == 118.35


def test_grade_band_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(90.0,), (80.0,), (60.0,), (59.9,), (None,)], "x double")
    got = [r.g for r in df.select(grade_band(F.col("x")).alias("g")).collect()]
    assert got == ["Good", "Fair", "Pass", "Fail", None]


def test_control_trim_and_record_format(spark):
    df = spark.createDataFrame([(" \t./home \r", None, 5)], "u string, v string, t long")
    row = df.select(control_trim(F.col("u")).alias("u"),
                    format_record("Event", F.col("u"), F.col("v"), F.col("t")).alias("r")).first()
    assert row.u == "./home"
    assert row.r == "Event( \t./home \r,null,5)"


def test_require_not_null_fails_on_null(spark):
    import pytest

    from tidewater.functions.numbers import require_not_null

    ok = spark.createDataFrame([(1.0,)], "s double").select(require_not_null(F.col("s"), "score").alias("s"))
    assert ok.first().s == 1.0
    bad = spark.createDataFrame([(None,)], "s double").select(require_not_null(F.col("s"), "score").alias("s"))
    with pytest.raises(Exception, match="score must not be null"):
        bad.collect()


def test_apply_per_window_equals_native_count(spark):
    import pandas as pd

    from tidewater.operators.windows import apply_per_window

    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 4), ("a", 12)], "k string, ts long")

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "window_start": [pdf.window_start.iloc[0]],
                             "n": [len(pdf)]})

    got = apply_per_window(df, ["k"], "ts", 10, summarise, "k string, window_start long, n long").collect()
    assert sorted((r.k, r.window_start, r.n) for r in got) == [("a", 0, 2), ("a", 10, 1), ("b", 0, 1)]
