"""Ranked search for the documents that match a set of items best.

Every task searches its own documents for all items, term by term with the rarest
first, and sends only each item's best documents on.  A document gets an
accumulator when one of an item's terms first meets it.  Once the terms still to
come cannot lift a new document to the last place of the ranking, no more
accumulators are made, and the common terms only complete those that exist.

The weight of a term and the length of a document are rated over all documents,
in whole numbers, so a score does not depend on how documents are spread.
"""

from __future__ import annotations

import itertools
import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import slices

#: Bytes as parts of terms: digits, letters (A-Z as a-z) and all of other alphabets; the rest separates terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order (null: none)."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, all their terms, and the number of documents with each searched term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        """How much a term tells documents apart, in thousandths."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding[term] + 1)))


def _texts(batches) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Keys and texts of about a megabyte at a time."""
    for batch in batches:
        for i, j in slices(batch.column("text")):
            part = batch.slice(i, j - i)
            yield part.column("doc_id"), part.column("text").to_pylist()


def gather_statistics(docs: DataFrame, searched: set[bytes]) -> Statistics:
    """Count all of ``docs`` for the ``searched`` terms; each task sends one row per term."""
    def count(batches):
        documents = total = 0
        holding = Counter()
        for _, texts in _texts(batches):
            for found in map(terms, texts):
                documents += bool(found)
                total += len(found)
                holding.update(searched.intersection(found))
        yield pa.record_batch([pa.array([None, *holding], pa.binary()), pa.array([documents, *holding.values()], pa.int64()),
                               pa.array([total] + [0] * len(holding), pa.int64())], ["term", "documents", "terms"])

    rows = docs.select("doc_id", "text").mapInArrow(count, "term binary, documents long, terms long")
    counts = rows.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    holding = {None if r.term is None else bytes(r.term): r.documents for r in counts}
    return Statistics(holding.pop(None, 0), sum(r.terms for r in counts), holding)


class Postings:
    """Documents of one task by term, with what each occurrence adds for one mention in an item."""

    def __init__(self, statistics: Statistics):
        self.statistics = statistics
        self.weights = {t: statistics.weight(t) for t in statistics.holding}
        self.number = {t: i for i, t in enumerate(statistics.holding)}
        self.keys, self.lengths = [], []  # of each document
        self.distinct, self.term, self.times = array("i"), array("i"), array("i")

    def add(self, keys: pa.Array, texts: list[str | None]) -> None:
        """Take in documents; ones without a searched term can't be found and leave nothing."""
        number = self.number
        for key, found in zip(keys.to_pylist(), map(terms, texts)):
            counts = Counter(filter(number.__contains__, found))
            if counts:
                self.keys.append(key)
                self.lengths.append(len(found))
                self.distinct.append(len(counts))
                self.term.extend(map(number.__getitem__, counts))
                self.times.extend(counts.values())

    def lists(self) -> dict[bytes, tuple[np.ndarray, np.ndarray]]:
        """Of each term: its documents, ascending, and what it adds to the score of each."""
        s = self.statistics
        term, tf = np.array(self.term), np.array(self.times, np.int64)
        doc = np.repeat(np.arange(len(self.keys)), self.distinct)
        m = [25 + 75 * n * s.documents // s.terms for n in self.lengths]  # Python integers can't overflow
        order = np.lexsort((doc, term))
        term, doc, tf = term[order], doc[order], tf[order]
        added = 1_000_000_000 * tf // (1000 * tf + 8 * np.array(m, np.int64)[doc])
        names = list(self.number)
        first = np.flatnonzero(np.diff(term, prepend=-1))
        return {names[term[i]]: (doc[i:j], self.weights[names[term[i]]] * added[i:j])
                for i, j in itertools.pairwise([*first, len(term)])}


def best_documents(item: Counter, lists: dict, weights: dict[bytes, int], holding: dict[bytes, int],
                   scores: np.ndarray, k: int, floor: int = 0) -> np.ndarray:
    """Documents that may be among an item's ``k`` best; their exact sums are left in ``scores``.

    ``scores`` holds a zero for every document when called.  ``floor`` is a score
    that ``k`` documents elsewhere reach already.
    """
    order = sorted((t for t in item if t in lists and weights[t] > 0), key=lambda t: (holding[t], t))
    most = [int(item[t] * lists[t][1].max()) for t in order]
    rest = sum(most)
    live = np.zeros(0, np.int64)
    open_ = True
    for term, bound in zip(order, most):
        docs, added = lists[term]
        if open_:
            new = docs[scores[docs] == 0]
            scores[docs] += item[term] * added
            live = np.concatenate([live, new[scores[new] > 0]])
            rest -= bound
            if len(live) >= k:
                floor = max(floor, int(np.partition(scores[live], -k)[-k]))
            open_ = rest >= floor  # at equal scores the key decides, so a new document could still win
        else:
            at = np.minimum(np.searchsorted(docs, live), len(docs) - 1)
            held = docs[at] == live
            scores[live[held]] += item[term] * added[at[held]]
    return live


def _search_block(docs: DataFrame, items: list[tuple], k: int, postings_held: int) -> DataFrame:
    """Each item's best documents of every task; ``items`` holds (id, text)."""
    wanted = [Counter(terms(text)) for _, text in items]
    statistics = gather_statistics(docs, set().union(*wanted))
    ids = [i for i, _ in items]

    def search(batches):
        best = [[] for _ in wanted]  # (-score, whether the key is set, key), best first

        def merge(held: Postings):
            if not held.keys:
                return
            lists = held.lists()
            scores = np.zeros(len(held.keys), np.int64)
            for item, top in zip(wanted, best):
                floor = -top[-1][0] if len(top) == k else 0
                live = best_documents(item, lists, held.weights, statistics.holding, scores, k, floor)
                if len(live) > k:  # keep all that tie with the last place
                    least = np.partition(scores[live], -k)[-k]
                    chosen = live[scores[live] >= least]
                else:
                    chosen = live
                top += [(-int(scores[d]), held.keys[d] is not None, held.keys[d] or 0) for d in chosen]
                top.sort()
                del top[k:]
                scores[live] = 0

        held = Postings(statistics)
        for keys, texts in _texts(batches):
            held.add(keys, texts)
            if len(held.term) >= postings_held:
                merge(held)
                held = Postings(statistics)
        merge(held)
        found = [(n, key if known else None, -score) for n, top in enumerate(best) for score, known, key in top]
        number, key, score = zip(*found) if found else ((), (), ())
        yield pa.record_batch([pa.array(number, pa.int32()), pa.array(key, pa.int64()), pa.array(score, pa.int64())],
                              ["number", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "number int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc("doc_id")))
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), "number int, item_id long")
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.join(names, "number").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, items_per_block: int = 2000,
           postings_held: int = 2_000_000) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) that match each of ``items`` (``item_id``, ``text``) best.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by
    ascending ``doc_id``, nulls first.  Only scores above 0 count, so items or
    documents without a term (null or empty texts among them) have no rows, and an
    item that matches few documents has fewer than ``k``.  Repeated documents
    take a place each; repeated items are ranked each on its own.  Other columns are
    left out.  Items go through this process ``items_per_block`` at a time, and
    each block reads the documents twice; a task holds about ``postings_held`` matches of
    terms and documents at once.
    """
    rows = items.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    blocks = iter(lambda: [tuple(r) for r in itertools.islice(rows, items_per_block)], [])
    found = [_search_block(docs, block, k, postings_held) for block in blocks]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result
