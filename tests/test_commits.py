"""Write-once folders, idempotent compaction and replay files."""

from __future__ import annotations

import os

from tests.helpers import assert_same_rows
from tidewater.plans.ticks import candle_table_of
from tidewater.sources.commits import is_committed, write_once
from tidewater.sources.tables import TICKS, read_table
from tidewater.streaming.replay import write_replay
from tidewater.streaming.upsert import (
    batch_part,
    compact_candle_table,
    partial_candles,
    read_candle_table,
    write_partial,
)


def test_write_once_skips_a_committed_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "once")
    assert not is_committed(spark, folder)
    assert write_once(spark.range(3), folder)
    assert is_committed(spark, folder)
    assert not write_once(spark.range(10), folder)
    assert spark.read.parquet(folder).count() == 3


def test_compacting_twice_changes_nothing(spark, small_dir, scratch_dir):
    ticks = read_table(spark, small_dir, "ticks")
    rows = ticks.orderBy("seq").collect()
    table = os.path.join(scratch_dir, "candles")
    half = len(rows) // 2
    write_partial(partial_candles(spark.createDataFrame(rows[:half], TICKS)), os.path.join(table, "parts"), batch_part(0))
    write_partial(partial_candles(spark.createDataFrame(rows[half:], TICKS)), os.path.join(table, "parts"), batch_part(1))
    compact_candle_table(spark, table, upto=0)
    compact_candle_table(spark, table, upto=0)
    assert_same_rows(read_candle_table(spark, table), candle_table_of(ticks))
    compact_candle_table(spark, table, upto=1)
    assert_same_rows(read_candle_table(spark, table), candle_table_of(ticks))


def test_replay_files_hold_every_row(spark, small_dir, scratch_dir):
    ticks = read_table(spark, small_dir, "ticks")
    folder = os.path.join(scratch_dir, "replay")
    write_replay(ticks, folder, "seq", rows_per_file=500)
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) >= ticks.count() // 500
    assert_same_rows(spark.read.schema(TICKS).parquet(folder), ticks)
