"""Writer jobs put every input row in exactly one output and report the counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewater.plans import writers
from tidewater.sources.files import read_headerless_csv
from tidewater.sources.tables import read_table


def test_ingests_split_every_line_once(spark, small_dir, scratch_dir):
    lines = read_table(spark, small_dir, "raw_lines")
    n_clicks = lines.where(F.col("file").startswith("clicks/")).count()
    good, bad = writers.ingest_click_lines(spark, small_dir, os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "cq"))
    assert good + bad == n_clicks and good > 0
    n_scores = lines.where(F.col("file").startswith("scores/")).count()
    good, bad = writers.ingest_score_lines(spark, small_dir, os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "sq"))
    separators = spark.read.parquet(os.path.join(small_dir, "raw_lines.parquet")).where(
        F.col("file").startswith("scores/") & F.regexp_replace("line", r"^[\x00-\x20]+", "").startswith("-")).count()
    assert good + bad + separators == n_scores


def test_cleanse_and_validation_counts(spark, small_dir, scratch_dir):
    ticks = read_table(spark, small_dir, "ticks").count()
    clean, removed = writers.cleanse_ticks(spark, small_dir, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "tq"))
    assert clean + removed == ticks
    rejected = writers.validate_student_scores(spark, small_dir, os.path.join(scratch_dir, "v"), os.path.join(scratch_dir, "vq"))
    assert rejected == read_table(spark, small_dir, "student_scores").where("score IS NULL").count()
    reasons = {r.reason for r in spark.read.parquet(os.path.join(scratch_dir, "vq")).collect()}
    assert reasons <= {"score_null"}


def test_exports_append_headerless_csv(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "students")
    exported, _ = writers.export_student_scores(spark, small_dir, out)
    exported_again, _ = writers.export_student_scores(spark, small_dir, out)
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("stu_id", T.StringType()), T.StructField("score", T.DoubleType())])
    back = read_headerless_csv(spark, out, schema)
    assert back.count() == exported + exported_again


def test_command_line_writes_a_new_folder(spark, small_dir, scratch_dir, monkeypatch):
    import pytest

    from tidewater.__main__ import main

    out = os.path.join(scratch_dir, "ranking")
    monkeypatch.setattr("sys.argv", ["tidewater", "behavior_type_ranking", small_dir, "--out", out])
    main()
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main()
