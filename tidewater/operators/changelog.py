"""Retract changelogs: results as (is_add, row) records.

A continuously updated aggregate reports each change of a key's result as a
retraction of the old row (``is_add = false``) followed by the addition of the
new one; a key's first result is an addition only, and an unchanged result
emits nothing.  Given running values per input row (from
``operators.ordered.running``), the changelog is a bounded ``explode`` of at
most two records per changed output -- no shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Entry = tuple[Column, Column, Sequence[Column]]
Change = tuple[Column, Sequence[Column], Sequence[Column]]


def emit_changes(
    df: DataFrame,
    firsts: Sequence[Entry],
    changes: Sequence[Change],
    value_names: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Explode each input row into its changelog records.

    ``firsts`` are ``(is_add, condition, values)`` records emitted when their
    condition holds (a key's first result).  ``changes`` are
    ``(condition, old_values, new_values)``: when the condition holds the row
    emits ``(false, old)`` then ``(true, new)``.  ``carry`` columns are copied
    to every record.
    """

    def record(is_add: Column, values: Sequence[Column]) -> Column:
        fields = [is_add.alias("is_add")] + [v.alias(n) for v, n in zip(values, value_names)]
        return F.struct(*fields)

    records: list[Column] = []
    for is_add, cond, values in firsts:
        records.append(F.when(cond, record(is_add, values)))
    for cond, old, new in changes:
        records.append(F.when(cond, record(F.lit(False), old)))
        records.append(F.when(cond, record(F.lit(True), new)))
    present = F.filter(F.array(*records), lambda r: r.isNotNull())
    exploded = df.select(*carry, F.explode(present).alias("__rec"))
    return exploded.select(*carry, "__rec.*")
