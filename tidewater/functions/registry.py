"""Functions registered by name for SQL: scalar, table and aggregate.

Scalar and table functions are SQL functions whose bodies are native
expressions, so calling them from SQL costs nothing over writing the
expression inline.  Aggregates cannot be SQL functions; they are pandas
grouped-aggregate functions that merge *partial* results: callers first
pre-aggregate with native ``sum``/``count`` per (key, salt), so a registered
aggregate never receives more than ``salts`` rows per group however hot the
key is.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tidewater.functions.numbers import double_hash_sql

# Number of partial rows per group handed to a registered aggregate.
DEFAULT_SALTS = 64


def register_java_hash(spark: SparkSession, name: str = "java_hash") -> str:
    """``name(s STRING) -> INT``: the JVM ``String.hashCode`` of ``s``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
        "RETURN CASE WHEN s IS NULL THEN NULL ELSE cast(reflect('java.util.Objects', 'hashCode', s) AS INT) END"
    )
    return name


def register_change_score(spark: SparkSession, name: str = "change_score") -> str:
    """``name(score DOUBLE, ratio DOUBLE) -> DOUBLE``: ``score / 100 * ratio``, half-up to 2 places."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(score DOUBLE, ratio DOUBLE) RETURNS DOUBLE "
        "RETURN round(score / 100 * ratio, 2)"
    )
    return name


def register_assess_score(
    spark: SparkSession, name: str = "assess_score", good: float = 90, fair: float = 80,
    passing: float = 60,
) -> str:
    """Row function ``name(score DOUBLE) -> ARRAY<STRUCT<level STRING, hash_code INT>>``.

    Computed in a projection and joined laterally with ``LATERAL inline(...)`` of
    that column: exactly one
    row per non-null score -- its grade band (bounds inclusive) and the JVM
    ``Double.hashCode`` of the score -- and none for a null score.  As a
    generator it runs inside the scan's stage, with no join or shuffle.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(score DOUBLE) "
        "RETURNS ARRAY<STRUCT<level: STRING, hash_code: INT>> RETURN "
        "CASE WHEN score IS NULL THEN array() ELSE array(named_struct("
        f"'level', CASE WHEN score >= {good} THEN 'Good' WHEN score >= {fair} THEN 'Fair' "
        f"WHEN score >= {passing} THEN 'Pass' ELSE 'Fail' END, "
        f"'hash_code', {double_hash_sql('score')})) END"
    )
    return name


def register_split_url(spark: SparkSession, name: str = "split_url") -> str:
    """Row function ``name(url STRING) -> ARRAY<STRUCT<pos INT, word STRING, len INT>>``.

    Computed in a projection and joined laterally with ``LATERAL inline(...)``.  Splits at every ``?``
    like the JVM's ``String.split`` (trailing empty pieces dropped); ``pos`` is
    0-based and ``len`` counts UTF-16 code units.
    """
    pieces = (
        "CASE WHEN url = '' THEN array('') "
        "WHEN regexp_replace(url, '[?]+(?![^?]|[?])', '') = '' THEN cast(array() AS array<string>) "
        "ELSE split(regexp_replace(url, '[?]+(?![^?]|[?])', ''), '[?]', -1) END"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(url STRING) "
        "RETURNS ARRAY<STRUCT<pos: INT, word: STRING, len: INT>> RETURN "
        f"transform({pieces}, (w, i) -> named_struct('pos', i, 'word', w, "
        "'len', cast(octet_length(encode(w, 'UTF-16BE')) div 2 AS INT)))"
    )
    return name


@pandas_udf(T.LongType())
def _weighted_avg_merge(weighted: pd.Series, weights: pd.Series) -> int:
    total_w = sum(int(w) for w in weights if w is not None and not pd.isna(w))
    if total_w == 0:
        return None
    total = sum(Decimal(v) for v in weighted if v is not None and not pd.isna(v))
    quotient = abs(total) // abs(total_w)
    return int(quotient if (total >= 0) == (total_w > 0) else -quotient)


@pandas_udf(T.DoubleType())
def _mean_merge(sums: pd.Series, counts: pd.Series) -> float:
    n = sum(int(c) for c in counts if c is not None and not pd.isna(c))
    if n == 0:
        return None
    total = sum(Decimal(v) for v in sums if v is not None and not pd.isna(v))
    return float(total / n)


def register_weighted_avg(spark: SparkSession, name: str = "weighted_avg") -> str:
    """Aggregate ``name(partial_weighted_sum DECIMAL, partial_weight BIGINT) -> BIGINT``.

    Merges partials into ``sum(value * weight) div sum(weight)``, truncating
    toward zero, exact at any magnitude; null when the weights sum to zero.
    """
    spark.udf.register(name, _weighted_avg_merge)
    return name


def register_mean(spark: SparkSession, name: str = "score_avg") -> str:
    """Aggregate ``name(partial_sum DECIMAL, partial_count BIGINT) -> DOUBLE``: exact mean of partials."""
    spark.udf.register(name, _mean_merge)
    return name


class TopTwo:
    """Table function over one partition of rows: the two best (``cnt`` desc, ``user_name`` asc).

    Keeps two rows of state whatever the partition size and emits them, ranked
    1 and 2, when the partition ends; one row when the partition has one.
    """

    def __init__(self):
        self.best: list[tuple] = []

    def eval(self, row):
        entry = (-int(row["cnt"]), row["user_name"], row["window_end"], int(row["cnt"]))
        self.best = sorted(self.best + [entry], key=lambda e: (e[0], e[1] is None, e[1] or ""))[:2]

    def terminate(self):
        for rank, (_, user, window_end, cnt) in enumerate(self.best, start=1):
            yield user, rank, cnt, window_end


def register_top_two(spark: SparkSession, name: str = "top_two") -> str:
    """Register ``TopTwo`` as table function ``name`` for ``TABLE(...) PARTITION BY`` calls.

    Input rows need ``user_name``, ``cnt`` and ``window_end``; output is
    ``(user_name, rank, cnt, window_end)``.
    """
    from pyspark.sql.functions import udtf

    fn = udtf(TopTwo, returnType="user_name string, rank int, cnt bigint, window_end bigint")
    spark.udtf.register(name, fn)
    return name
