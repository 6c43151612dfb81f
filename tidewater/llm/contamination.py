"""Finds benchmark items in documents, reworded ones too, by latent semantic search.

Items and passages of documents become TF-IDF vectors over the benchmark's own
words, weighted by how rare each is in the whole corpus.  A randomised SVD of
the items gives a small latent space; passages near an item there are
candidates.  A candidate counts only if the item's words appear in the document
in nearly the same order (longest common subsequence), the item's end, where
its answer stands, included.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

from .tokens import slices
from .words import words_of

#: Words in a block; a passage is two neighbouring blocks, so every place lies well inside one.
BLOCK = 16


def common_length(order: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and a sequence given as bit masks per word."""
    full = free = (1 << length) - 1
    for w in words:
        if w in order:
            hit = free & order[w]
            free = ((free + hit) | (free - hit)) & full
    return length - free.bit_count()


class Items:
    """Benchmark items: their vocabulary, word order and, after ``fit``, latent vectors."""

    def __init__(self, texts: list[str | None]):
        found = words_of(pa.array(texts, pa.string()), lower=True)
        self.codes = [found.code[a:b].tolist() for a, b in zip(found.first, found.first[1:])]
        self.lengths = np.diff(found.first)
        self.vocabulary = np.unique(found.code)
        self.owner, self.term = found.text, np.searchsorted(self.vocabulary, found.code)

    @staticmethod
    def _end(codes: list[int]) -> int:
        return max(min(3, len(codes)), len(codes) // 4)

    @staticmethod
    def _masks(codes: list[int]) -> dict[int, int]:
        masks: dict[int, int] = {}
        for i, c in enumerate(codes):
            masks[c] = masks.get(c, 0) | 1 << i
        return masks

    def lookup(self, codes: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary; its size for a word that isn't there."""
        at = np.searchsorted(self.vocabulary, codes)
        return np.where(self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == codes, at, len(self.vocabulary))

    def _tables(self, weight: np.ndarray, rows: int = 128):
        """The items' TF-IDF vectors of length one, some at a time: all at once would take items times words."""
        for i in range(0, len(self.lengths), rows):
            table = np.zeros((min(rows, len(self.lengths) - i), len(weight)))
            a, b = np.searchsorted(self.owner, [i, i + rows])
            np.add.at(table, (self.owner[a:b] - i, self.term[a:b]), weight[self.term[a:b]])
            yield table / (np.linalg.norm(table, axis=1, keepdims=True) + 1e-12)

    def fit(self, counts: np.ndarray, total: int, rank: int) -> None:
        """``counts`` of the vocabulary in a corpus of ``total`` words."""
        weight = np.log((total + 2) / (counts + 1))
        # Words that fill any text say nothing about an item, unless it has hardly others.
        common = set(self.vocabulary[counts > total / 200].tolist())
        telling = [[w for w in c if w not in common] for c in self.codes]
        self.whole = [len(t) < 5 for t in telling]
        self.codes = [c if w else t for w, t, c in zip(self.whole, telling, self.codes)]
        self.order = [self._masks(c) for c in self.codes]
        self.ends = [(self._masks(c[-self._end(c):]), self._end(c)) for c in self.codes]
        start = np.random.default_rng(0).normal(size=(len(weight), min(rank, len(self.codes), len(weight))))
        sketch = sum(t.T @ (t @ start) for t in self._tables(weight))
        middle = np.linalg.qr(sketch)[0]
        basis = np.linalg.qr(sum(t.T @ (t @ middle) for t in self._tables(weight)))[0]
        self.latent = np.vstack([basis * weight[:, None], np.zeros(basis.shape[1])]).astype(np.float32)
        vectors = np.vstack([t @ basis for t in self._tables(weight)])
        self.vectors = (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12)).T.astype(np.float32)

    def holds(self, item: int, words: list[int], share: float) -> bool:
        n = len(self.codes[item])
        if common_length(self.order[item], n, words) < (n if self.whole[item] else share * n):
            return False
        order, end = self.ends[item]
        return 2 * common_length(order, end, words) >= end

    def search(self, texts, near: float, share: float) -> list[set[int]]:
        """The items in each text of an Arrow string array."""
        words = words_of(texts, lower=True)
        out = [set() for _ in range(len(texts))]
        terms = self.lookup(words.code)
        inside = np.arange(len(terms)) - words.first[words.text]
        starts = np.flatnonzero(inside % BLOCK == 0)
        for i in range(0, len(starts), 2048):
            part = starts[i:i + 2049]
            last = starts[i + 2049] if i + 2049 < len(starts) else len(terms)
            sums = np.add.reduceat(self.latent[terms[part[0]:last]], part - part[0])
            owner = words.text[part]
            sums[:-1][owner[1:] == owner[:-1]] += sums[1:][owner[1:] == owner[:-1]]
            part, sums = part[:2048], sums[:2048]
            sums /= np.linalg.norm(sums, axis=1, keepdims=True) + 1e-6
            for b, item in zip(*np.nonzero(sums @ self.vectors >= near)):
                text, n = words.text[part[b]], self.lengths[item]
                if item not in out[text]:
                    low = max(words.first[text], part[b] - n)
                    high = min(words.first[text + 1], part[b] + 2 * BLOCK + n)
                    if self.holds(item, words.code[low:high].tolist(), share):
                        out[text].add(int(item))
        return out


def _find(docs: DataFrame, rows: list, near: float, share: float, rank: int) -> DataFrame:
    """``docs`` with the ``items`` found among ``rows`` of the benchmark."""
    names = [r.item_id for r in rows]
    items = Items([r.text for r in rows])
    if not len(items.vocabulary):
        return docs.withColumn("items", F.array().cast("array<string>"))

    def count(batches):
        total = np.zeros(len(items.vocabulary) + 1, np.int64)
        for batch in batches:
            for i, j in slices(batch.column("text")):
                codes = words_of(batch.column("text").slice(i, j - i), lower=True).code
                total += np.bincount(items.lookup(codes), minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(items.vocabulary) + 1, np.int64)
    for r in counted:
        counts[r.term] = r.n
    items.fit(counts[:-1], int(counts.sum()), rank)

    def search(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                found = [sorted({names[k] for k in s if names[k] is not None}) for s in items.search(part.column("text"), near, share)]
                yield part.append_column("items", pa.array(found, pa.list_(pa.string())))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(search, f"{types}, items array<string>")


def find_items(docs: DataFrame, benchmark: DataFrame, near: float = 0.55, share: float = 0.6, rank: int = 128,
               most: int = 2000, most_bytes: int = 2 << 20) -> DataFrame:
    """``docs`` with ``items``: the ``item_id`` (as text) of every benchmark item that a document holds.

    An item is held if ``share`` of its telling words, and half of its last quarter,
    come in order in one place of the document; an item with under five telling
    words must be there in full.  Null and empty texts hold and
    are nothing.  A benchmark of more than ``most`` items or ``most_bytes`` of text
    is searched in blocks of about that size, each with a latent space of its own,
    so memory doesn't grow with it.  A column ``items`` of ``docs`` is replaced.
    """
    docs = docs.drop("items")
    rows = benchmark.where(F.length(F.trim("text")) > 0).select(F.col("item_id").cast("string"), "text")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(-(-size.n // most), -(-(size.bytes or 0) // most_bytes))
    if blocks < 2:
        return _find(docs, rows.collect(), near, share, rank)
    # What a text holds depends on nothing else, so its hash leads the items back to all its rows.
    texts = docs.select(F.xxhash64("text").alias("_text"), "text")
    dealt = rows.distinct().withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = [materialize(_find(texts, dealt.where(F.col("block") == k).collect(), near, share, rank)
                         .select("_text", F.explode("items").alias("item")).distinct()) for k in range(blocks)]
    items = reduce(DataFrame.unionByName, found).groupBy("_text").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return docs.withColumn("_text", F.xxhash64("text")).join(items, "_text", "left").select(
        *(F.col(f"`{c}`") for c in docs.columns), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
