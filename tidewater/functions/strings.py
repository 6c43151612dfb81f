"""String functions with JVM semantics, as native Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what the JVM's String.trim removes.
_CONTROL_CLASS = "[\\x{0000}-\\x{0020}]"


def control_trim(col: Column) -> Column:
    """Strip characters up to U+0020 (blanks, tabs, CR, LF, ...) from both ends."""
    return F.regexp_replace(col, f"^{_CONTROL_CLASS}+|{_CONTROL_CLASS}+\\z", "")


def java_split(col: Column, delimiter: str, regex: bool = False) -> Column:
    """Split like the JVM's ``String.split``: trailing empty pieces are dropped.

    Inner and leading empty pieces stay.  An empty string gives one empty
    piece; a non-empty string made only of delimiters gives no pieces.  Null
    stays null.  ``delimiter`` is a literal unless ``regex`` is set.
    """
    pattern = delimiter if regex else re.escape(delimiter)
    stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as the JVM counts ``String.length``."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def java_string_hash(col: Column) -> Column:
    """The JVM ``String.hashCode``: h = 31*h + unit over UTF-16 units, 32-bit wrap."""
    return F.when(col.isNotNull(), F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), col).cast("int"))


def format_record(name: str, *cols: Column) -> Column:
    """Render fields as ``Name(a,b,c)``; a null field prints as ``null``."""
    parts = [F.coalesce(c.cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit(f"{name}("), F.concat_ws(",", *parts), F.lit(")"))
