"""Token counts of whole texts from two tables of pre-token lengths.

A byte-level vocabulary never joins a blank and the word after it to what comes
before, so a text's count is the sum over the pieces between such cuts.  Most
pieces of natural text are among a few ten thousand; their lengths are sent to
every executor once.  Each worker encodes the other pieces itself and remembers
them, so no piece is ever shuffled.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import slices

#: A blank before a character that is neither white space nor U+180E, which vocabularies' rules take for a blank.
_CUT = re.compile(r" (?=[^\s᠎])")


def stretches(text: str, most: int) -> Iterator[str]:
    """Parts of about ``most`` characters that tokens never span; without a cut in reach a part is longer."""
    start = 0
    while start + most < len(text):
        cut = _CUT.search(text, start + most)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class TokenCounter:
    """Counts tokens as the vocabulary at ``path`` gives them by default.

    ``frequent`` maps pieces (a word without the blank before it) to lengths.
    Other pieces are remembered, ``remember`` of them at most at a time.  A special
    token's name inside a text is that one token.
    """

    def __init__(self, path: str, frequent: dict[str, int] | None = None, remember: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent, self.remember, self.cache = frequent or {}, remember, {}

    def encoded(self, pieces: list[str]) -> list[int]:
        """Lengths of pieces as the vocabulary's own library encodes them."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _stretch(self, text: str) -> int:
        """Tokens of text without a special token's name."""
        head, *pieces = _CUT.split(text)
        found = list(map(self.frequent.get, pieces))
        total = sum(filter(None, found))
        missed = [p for p, n in zip(pieces, found) if n is None]
        new = list(set(missed).difference(self.cache))
        if len(self.cache) + len(new) > self.remember:
            self.cache, new = {}, list(set(missed))
        self.cache.update(zip(new, self.encoded([" " + p for p in new])))
        return total + sum(map(self.cache.__getitem__, missed)) + (self.encoded([head])[0] if head else 0)

    def __call__(self, text: str | None, most: int = 1 << 20) -> int:
        """Tokens of a text (null: none), taken in parts of about ``most`` characters."""
        if not text:
            return 0
        if any(s in text for s in self.special):
            named = "|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True))
            parts = re.split(named, text)
            return len(parts) - 1 + sum(self(p, most) for p in parts)
        return sum(map(self._stretch, stretches(text, most)))


@functools.lru_cache(maxsize=1)
def _counter(path: str, table) -> TokenCounter:
    """This worker's counter, shared by the tasks that it runs one after the other."""
    return TokenCounter(path, table.value)


def frequent_lengths(docs: DataFrame, path: str, texts: int = 1000, characters: int = 8000,
                     size: int = 50_000) -> dict[str, int]:
    """Lengths of the ``size`` most frequent pieces in the beginnings of a few texts.

    The table only saves time: what it lacks is encoded where it occurs.
    ``texts`` times ``characters`` bounds what this process reads.
    """
    begun = docs.select(F.substring("text", 1, characters).alias("text")).limit(texts).collect()
    seen = Counter(itertools.chain.from_iterable(_CUT.split(r.text)[1:] for r in begun if r.text))
    pieces = [p for p, _ in seen.most_common(size)]
    return dict(zip(pieces, TokenCounter(path).encoded([" " + p for p in pieces]))) if pieces else {}


def count_tokens(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (above ``limit``).

    A null or empty text has 0 bytes and 0 tokens.  Repeated rows and null keys
    stay rows of their own; other columns are left out.  A long text is counted in
    parts, so it takes no more memory than its characters.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, path))

    def count(batches):
        for batch in batches:
            texts = batch.column("text")
            for i, j in slices(texts):
                counter = _counter(path, table)
                yield pa.record_batch(
                    [batch.column("doc_id").slice(i, j - i), batch.column("n_bytes").slice(i, j - i),
                     pa.array([counter(t.as_py()) for t in texts.slice(i, j - i)], pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    key = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
