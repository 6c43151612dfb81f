"""Merge-on-read tables: any batching, order or replay gives the same table."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tidewater.plans.shop import load_day, read_user_totals, user_totals_merge
from tidewater.plans.ticks import candle_table_of
from tidewater.sources.tables import TICKS, read_table
from tidewater.streaming.upsert import (
    batch_part,
    compact_candle_table,
    partial_candles,
    read_candle_table,
    write_partial,
)


def test_candle_table_is_independent_of_batches_and_replays(spark, small_dir, scratch_dir):
    ticks = read_table(spark, small_dir, "ticks")
    rows = ticks.collect()
    rng = random.Random(5)
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, len(rows)), 4))
    table = os.path.join(scratch_dir, "candles")
    parts = os.path.join(table, "parts")
    bounds = list(zip([0, *cuts], [*cuts, len(rows)]))
    for i, (a, b) in enumerate(bounds):
        write_partial(partial_candles(spark.createDataFrame(rows[a:b], TICKS)), parts, batch_part(i))
        if i == 1:
            compact_candle_table(spark, table, upto=1)
        if i == 3:
            compact_candle_table(spark, table, upto=3)
    # The second batch runs again after a failure: its committed partial is kept as it is.
    write_partial(partial_candles(spark.createDataFrame(rows[cuts[0]:cuts[1]], TICKS)), parts, batch_part(1))
    assert_same_rows(read_candle_table(spark, table), candle_table_of(ticks))


def test_user_totals_reloading_a_day_replaces_it(spark, small_dir, scratch_dir):
    actions = read_table(spark, small_dir, "shop_actions")
    days = [r.d for r in actions.select(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("d"))
            .distinct().collect()]
    random.Random(2).shuffle(days)
    table = os.path.join(scratch_dir, "totals")
    for day in days + days[:2]:
        load_day(actions, day, table)
    assert_same_rows(read_user_totals(spark, table), user_totals_merge(spark, small_dir))
