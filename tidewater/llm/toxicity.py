"""Toxicity from a learned lexicon, misspellings and the words around each term.

The lexicon holds words and word stems that toxic training documents use far
more than others.  It is a trie; a Levenshtein automaton of one edit runs down
it together with each word, so ``idi0t`` still meets its term.  A hit counts
for less between quotation marks than among other hits: a classifier learns how
much from the same training rows.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .classifier import Logistic
from .tokens import slices

_NO_LETTERS = re.compile(r"[\W_]+")
_QUOTE = re.compile("[\"“”„«»]")
END = "$"


def _entries(text: str | None) -> set[str]:
    """The words of a text (closed by ``END``) and their stems of four to ten letters."""
    words = {_NO_LETTERS.sub("", w) for w in set((text or "").lower().split())}
    return {w + END for w in words if 4 <= len(w) <= 20} | {w[:n] for w in words for n in range(4, min(len(w), 10) + 1)}


def learn_terms(rows: DataFrame, most: int = 5000, evidence: float = 25.0) -> list[str]:
    """Terms that mark ``label`` 1 among ``rows`` (``text``, ``label``); stems have no ``END``.

    A term's log-likelihood ratio must reach ``evidence``; at most ``most`` terms are read.
    """
    def count(batches):
        for batch in batches:
            texts, labels = batch.column("text"), batch.column("label").to_pylist()
            for i, j in slices(texts):
                seen = (Counter(), Counter())
                for text, label in zip(texts.slice(i, j - i).to_pylist(), labels[i:j]):
                    seen[label].update(_entries(text))
                terms = list(seen[0] | seen[1])
                yield pa.record_batch([pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)],
                                      ["term", "clean", "toxic"])

    total = rows.agg(F.count_if(F.col("label") == 0).alias("all_clean"), F.count_if(F.col("label") == 1).alias("all_toxic")).first()
    if not total.all_clean or not total.all_toxic:
        return []
    counts = rows.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = total.all_toxic / (total.all_toxic + total.all_clean)
    n = F.col("clean") + F.col("toxic")
    part = lambda k, p: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (n * p))).otherwise(0.0)
    ratio = 2 * (part("toxic", share) + part("clean", 1 - share))
    found = counts.where((F.col("toxic") > 10 * F.col("clean")) & (ratio >= evidence)).orderBy(F.desc(ratio), "term").limit(most)
    toxic = {r.term: r.toxic for r in found.collect()}
    longer = Counter()
    for t, k in toxic.items():
        longer[t[:-1]] = max(longer[t[:-1]], k)
    # The longest form that loses no documents, and nothing that a kept stem covers.
    full = {t for t, k in toxic.items() if longer[t] < 0.9 * k}
    return sorted(t for t in full if not any(t[:n] in full for n in range(4, len(t))))


class Lexicon:
    """A trie of terms that finds words within one edit."""

    def __init__(self, terms: list[str], remember: int = 300_000):
        self.root: dict = {}
        self.known: dict[str, int] = {}
        self.remember = remember
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = len(term.rstrip(END))

    def _walk(self, node: dict, word: str, i: int, edits: int) -> int:
        """1 for an exact term, 2 for one with an edit, else 0; terms under five letters allow none."""
        if "" in node and (edits or node[""] > 4):
            return 2 - edits
        rest = i < len(word)
        found = self._walk(node[word[i]], word, i + 1, edits) if rest and word[i] in node else 0
        if found or not edits:
            return found
        for letter, child in node.items():
            if letter and letter != END and (rest and word[i] != END and self._walk(child, word, i + 1, 0) or self._walk(child, word, i, 0)):
                return 2
        return self._walk(node, word, i + 1, 0) if rest and word[i] != END else 0

    def __getitem__(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > self.remember:
                self.known.clear()
            letters = _NO_LETTERS.sub("", word)
            # A misspelling keeps the first letter.
            start = self.root.get(letters[:1])
            found = self.known[word] = self._walk(start, letters + END, 1, 1) if start and letters else 0
        return found

    def features(self, text: str | None, window: int = 6) -> list[float]:
        """Hits as they stand, misspelled, quoted and near other hits, and their density."""
        words = (text or "").lower().split()
        hits = [(i, k) for i, k in enumerate(map(self.__getitem__, words)) if k]
        quoted = near = 0
        for n, (i, _) in enumerate(hits):
            before, after = words[max(0, i - window):i + 1], words[i:i + window + 1]
            quoted += bool(_QUOTE.search(" ".join(before)) and _QUOTE.search(" ".join(after)))
            near += n > 0 and i - hits[n - 1][0] <= window
        exact = sum(k == 1 for _, k in hits)
        return [*np.log1p([exact, len(hits) - exact, quoted, near]), len(hits) / (len(words) + 20)]


class ToxicityModel:
    """Fitted on ``rows`` (``text``, ``label``), a bounded sample of labelled documents."""

    def __init__(self, rows: DataFrame):
        self.terms = learn_terms(rows)
        terms = self.terms

        def measure(batches):
            lexicon = Lexicon(terms)
            for batch in batches:
                found = [lexicon.features(t) for t in batch.column("text").to_pylist()]
                yield pa.record_batch([pa.array(found, pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

        sample = rows.mapInArrow(measure, "x array<double>, label int").collect()
        self.classifier = Logistic(np.array([r.x for r in sample]).reshape(-1, 5), np.array([r.label for r in sample], float))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score`` (0 to 1, replacing a column of that name); null and empty texts have no hits."""
        terms, classifier = self.terms, self.classifier

        def judge(batches):
            lexicon = Lexicon(terms)
            for batch in batches:
                for i, j in slices(batch.column("text")):
                    part = batch.slice(i, j - i)
                    x = np.array([lexicon.features(t) for t in part.column("text").to_pylist()]).reshape(-1, 5)
                    yield part.append_column("score", pa.array(classifier(x)))

        docs = docs.drop("score")
        return docs.mapInArrow(judge, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
