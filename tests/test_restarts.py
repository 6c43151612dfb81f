"""Restarted streams take up new input, repeat a stored micro-batch unharmed and never skip rows."""

from __future__ import annotations

import os

import pytest

from tidewater.sources.tables import RAW_LINES, TICKS
from tidewater.streaming.jobs import start_word_count
from tidewater.streaming.sinks import ParquetBatchStore
from tidewater.streaming.candles import candle_stream
from tidewater.streaming.upsert import candle_upsert_stream


def test_new_ticks_reach_the_outputs(spark, scratch_dir):
    source, table, folder = (f"{scratch_dir}/{x}" for x in ("ticks", "table", "candles"))
    store = ParquetBatchStore(folder)
    for seq, ts in ((1, 60_000), (2, 600_000), (3, 6_000_000)):
        spark.createDataFrame([(seq, "A", ts, 10.0)], TICKS).coalesce(1).write.mode("append").parquet(source)
        candle_upsert_stream(spark, source, table).awaitTermination()
        candle_stream(spark, source, store, print_label=None).awaitTermination()
    parts = spark.read.parquet(f"{table}/parts")
    assert sorted(r.last.seq for r in parts.collect()) == [1, 2, 3]
    assert spark.read.parquet(folder).count() == 2


def _lose_last_commit(checkpoint):
    """Leave the checkpoint as a job does that dies between storing a micro-batch and reporting it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_a_stored_batch_may_be_repeated(spark, scratch_dir):
    lines, out, counts = (f"{scratch_dir}/{x}" for x in ("lines", "out", "counts-checkpoint"))
    ticks, candles, checkpoint = (f"{scratch_dir}/{x}" for x in ("ticks", "candles", "candles-checkpoint"))
    store = ParquetBatchStore(candles)
    for i in range(3):
        spark.createDataFrame([("words/a", i, "one two one")], RAW_LINES).coalesce(1).write.mode("append").parquet(lines)
        spark.createDataFrame([(i, "A", i * 60_000, 10.0 + i)], TICKS).coalesce(1).write.mode("append").parquet(ticks)
        start_word_count(spark, lines, out, counts).awaitTermination()
        candle_stream(spark, ticks, store, checkpoint, print_label=None).awaitTermination()
        _lose_last_commit(counts)
        _lose_last_commit(checkpoint)
    found = spark.read.parquet(out).collect()
    assert sorted(r.running_count for r in found if r.word == "one") == [1, 2, 3, 4, 5, 6]
    assert sorted(r.open_price for r in store.read(spark).collect()) == [10.0, 11.0]


def test_a_new_checkpoint_does_not_continue_a_filled_output(spark, scratch_dir):
    source, table, folder = (f"{scratch_dir}/{x}" for x in ("ticks", "table", "candles"))
    spark.createDataFrame([(1, "A", 0, 10.0)], TICKS).coalesce(1).write.parquet(source)
    candle_upsert_stream(spark, source, table, f"{scratch_dir}/first").awaitTermination()
    candle_stream(spark, source, ParquetBatchStore(folder), f"{scratch_dir}/second", print_label=None).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        candle_upsert_stream(spark, source, table, f"{scratch_dir}/third")
    with pytest.raises(ValueError, match="another checkpoint"):
        candle_stream(spark, source, ParquetBatchStore(folder), f"{scratch_dir}/third", print_label=None)
