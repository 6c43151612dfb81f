"""Numeric functions: exact decimals, half-up rounding, JVM double hash, grading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_decimal(col: Column, scale: int = 10, precision: int = 38) -> Column:
    """A double as the decimal it was written as (rounded at ``scale`` places).

    Sums of these are exact and independent of the order in which partial sums
    are combined, which running totals over blocks rely on.
    """
    return col.cast(f"decimal({precision},{scale})")


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round half-up from the shortest decimal form of a double (1.005 -> 1.01)."""
    return F.round(col, places)


def rescale_score(score: Column, ratio: float = 150.0) -> Column:
    """``(score / 100) * ratio`` in double arithmetic, in that order, rounded half-up to 2 places."""
    return F.round((score / F.lit(100.0)) * F.lit(float(ratio)), 2)


def double_hash_sql(x: str) -> str:
    """SQL text of the JVM ``Double.hashCode`` of the double expression ``x`` (null stays null).

    Calls the JVM method itself: the low 32 bits of ``bits ^ (bits >>> 32)``
    of the IEEE-754 pattern, NaN canonicalised.
    """
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE "
            f"CAST(reflect('java.lang.Double', 'hashCode', CAST({x} AS DOUBLE)) AS INT) END")


def java_double_hash(column: str) -> Column:
    """The JVM ``Double.hashCode`` of the named column: low 32 bits of ``bits ^ (bits >>> 32)``."""
    return F.expr(double_hash_sql(f"`{column}`"))


def grade_band(score: Column, good: float = 90, fair: float = 80, passing: float = 60) -> Column:
    """``Good`` from ``good``, ``Fair`` from ``fair``, ``Pass`` from ``passing``, else ``Fail``.

    Bounds are inclusive; a null score gives null.
    """
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= good, "Good")
        .when(score >= fair, "Fair")
        .when(score >= passing, "Pass")
        .otherwise("Fail")
    )


def require_not_null(col: Column, name: str) -> Column:
    """``col`` unchanged, failing the job on a null (a column declared NOT NULL)."""
    return F.when(col.isNull(), F.raise_error(F.lit(f"{name} must not be null"))).otherwise(col)
