"""Words of text lines: tokenising, counting and running counts.

Lines split at every single blank (U+0020) like the JVM's ``String.split``:
case, punctuation, tabs and emoji stay inside words, inner and leading empty
words stay, trailing ones go.  Counting is a partial/final aggregate, so very
common words (the empty word included) combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import java_split
from tidewater.operators.ordered import Agg, running

# Lines per block of the running word count: bounds one (word, block) window.
LINES_PER_BLOCK = 4096


def tokens(lines: DataFrame, text_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence with its 0-based position ``pos`` in the line."""
    return lines.select(*carry, F.posexplode(java_split(F.col(text_col), " ")).alias("pos", "word"))


def word_counts(lines: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of every distinct word (exact text)."""
    words = lines.select(F.explode(java_split(F.col(text_col), " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(
    lines: DataFrame, text_col: str, order_cols: Sequence[str], block_cols: Sequence[str],
    line_col: str, lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Per word occurrence, the number of occurrences of that word so far.

    Occurrences are ordered by ``order_cols`` then position in the line.  The
    running count is a keyed segmented scan whose blocks are ranges of lines
    (``block_cols`` plus ``line_col div lines_per_block``), so a frequent word
    is counted by many tasks.
    """
    toks = tokens(lines, text_col, carry=list(order_cols))
    block = F.struct(
        *[F.col(c) for c in block_cols],
        F.floor(F.col(line_col) / F.lit(lines_per_block)).cast("long").alias("__lb"),
    )
    return running(
        toks, [*order_cols, "pos"], [Agg("running_count", "count", F.lit(1))], keys=["word"],
        block=block,
    )
