"""The heavy-hitter summary keeps its error bound on skewed data."""

from __future__ import annotations

import random
from collections import Counter

from tidewater.operators.sketches import frequent_items


def test_frequent_items_bound_on_skewed_stream(spark):
    rng = random.Random(7)
    items = [1] * 3000 + [2] * 800 + [3] * 120 + [rng.randrange(10, 5000) for _ in range(6000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "item long").repartition(5)
    capacity = 50
    got = {r.item_id: r.est_views for r in frequent_items(df, "item", 0.01, capacity=capacity).collect()}
    exact = Counter(items)
    total = len(items)
    slack = total / (capacity + 1)
    for item, count in exact.items():
        if count >= 0.01 * total:
            assert item in got
    for item, est in got.items():
        assert exact[item] - slack <= est <= exact[item]
        assert exact[item] >= (0.01 - 1 / (capacity + 1)) * total
