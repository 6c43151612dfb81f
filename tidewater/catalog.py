"""Every job by name, and a command line to run one.

``python -m tidewater NAME TABLE_DIR [--out PATH] [--show N]`` runs job NAME over the
tables in TABLE_DIR and shows or writes (Parquet) its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import clicks, files, insights, scores, shop, streams, ticks, topics

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """All jobs over a folder of tables, keyed by name."""
    table: dict[str, Job] = {}
    for module in (ticks, shop, clicks, scores, files, topics, insights, streams):
        for name in getattr(module, "JOBS", ()):
            table[name] = getattr(module, name)
    return table
