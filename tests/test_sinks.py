"""File sinks: headerless CSV keeps blanks, hourly text folders hold every line once."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tests.helpers import assert_same_rows
from tidewater.plans.clicks import hourly_text_lines_of
from tidewater.sources.files import append_headerless_csv, read_bucketed_text, read_headerless_csv, scan_headerless_csv, write_bucketed_text
from tidewater.sources.tables import PAGE_HITS, read_table

CLICK_CSV = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])


def test_csv_export_round_trip_keeps_blanks(spark, scratch_dir):
    # Clicks made up for the test; the url keeps its leading blank.
    rows = [("Mary", " ./home", 1000), ("Mary", " ./cart", 4000), ("Bob", "./prod?id=1", 2000)]
    path = os.path.join(scratch_dir, "export")
    append_headerless_csv(spark.createDataFrame(rows, CLICK_CSV), path)
    append_headerless_csv(spark.createDataFrame(rows[:1], CLICK_CSV), path)
    back = read_headerless_csv(spark, path, CLICK_CSV)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows + rows[:1])


def test_hourly_text_folders(spark, small_dir, scratch_dir):
    hits = read_table(spark, small_dir, "page_hits")
    lines = hourly_text_lines_of(hits)
    path = os.path.join(scratch_dir, "text")
    for _ in range(2):  # a repeated write adds nothing
        write_bucketed_text(lines, path)
    assert sorted(os.listdir(path)) == sorted(r.bucket for r in lines.select("bucket").distinct().collect())
    assert_same_rows(read_bucketed_text(spark, path), lines)
    assert hits.schema == PAGE_HITS


def test_csv_lines_that_do_not_fit_go_to_the_quarantine(spark, scratch_dir):
    # Lines made up for the test: a letter in the time, a field too few, one too many, and blanks in a number.
    lines = ["Mary,./home,1000", "Bob,./cart,2x00", "Cary,./home", "Dan,./home,1,2", " Eve , ./a ,5"]
    path = os.path.join(scratch_dir, "clicks.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines))
    rows, rejected = scan_headerless_csv(spark, path, CLICK_CSV)
    assert sorted(tuple(r) for r in rows.collect()) == [(" Eve ", " ./a ", 5), ("Mary", "./home", 1000)]
    assert sorted(r.line for r in rejected.collect()) == sorted(lines[1:4])
    assert rows.select("user_name").count() == 2 and rejected.select("line").count() == 3
