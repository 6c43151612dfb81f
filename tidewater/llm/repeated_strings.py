"""Removes long byte strings that occur more than once anywhere in a corpus.

Two equal strings of ``length`` bytes also agree on the smallest hash among
their shorter substrings, so texts are cut into runs of neighbouring strings
with the same smallest hash, and only runs that share it can repeat:

1.  Runs that are equal as a whole repeat as a whole; most copies end here.
2.  Runs that share the hash but differ lie at the edge of a repeated passage.
    Their strings are compared one by one through the exchange of hashes.
3.  Everything else is unique and is never looked at again.

Runs of words are found in the same way, as strings whose letters are words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

from .shared_windows import PACKET, PACKET_ARROW, Places, found_windows, packets, row_key, with_answers
from .tables import block_count
from .tokens import slices
from .words import _BYTE, _SPACE, Rolling, text_bytes, words_of


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that begin at ``first``, each with its range's place."""
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(len(owner)) + (first - np.cumsum(count) + count)[owner]


def _letters(texts, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all bytes or words of an Arrow string array, and where each text's begin (and the last end)."""
    if words:
        found = words_of(texts)
        return found.code, found.first
    data, offsets = text_bytes(texts)
    return _BYTE[data], offsets


#: Bytes of text searched at once; the arrays for them take about a hundred times as much.
SLICE = 1 << 18


def _bounds(data: np.ndarray, words: bool) -> np.ndarray:
    """Where each letter of a text begins (and the last ends) in its bytes; white space belongs to the word before it."""
    if not words:
        return np.arange(len(data) + 1)
    blank = np.append(True, _SPACE[data])
    start = np.flatnonzero(blank[:-1] & ~blank[1:])
    return np.concatenate([[0], start[1:], [len(data)]])


def runs(letters: np.ndarray, offsets: np.ndarray, length: int, inner: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same smallest inner hash.

    Returns each run's text, the place of its first string, their number, that
    hash, the hash of the whole, and whether the smallest hash comes twice in it,
    so that strings of the run may equal each other.
    """
    if len(letters) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    rolling = Rolling(letters)
    at = np.arange(len(letters) - inner + 1)
    width = length - inner + 1
    hashes = rolling(at, at + inner)
    least = _sliding_least(hashes, width)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = offsets[owner + 1] - at[:len(least)] >= length
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    bounds = np.append(np.flatnonzero(new | ~inside), len(least))
    count = bounds[np.searchsorted(bounds, first, side="right")] - first
    # Places whose hash is the least of some string, and of them those followed by an equal one.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(~_sliding_least(~np.concatenate([edge, least, edge]), width) == hashes)
    again = np.flatnonzero(hashes[chosen[1:]] == hashes[chosen[:-1]])
    after = np.searchsorted(chosen[again], first)
    second = np.append(chosen[again + 1], len(letters) + length)[after]
    return (owner[first], first - offsets[owner[first]], count, least[first], rolling(first, first + count + length - 1),
            second < first + count + width - 1)


def _repeats(rows: DataFrame, blocks: int, length: int, inner: int, words: bool) -> DataFrame:
    """Where strings of ``length`` letters repeat in ``rows`` (``key``, ``text``), packed by the part that keys fall into."""
    def find(batches):
        for batch in batches:
            for i, j in slices(batch.column("text"), SLICE):
                part = batch.slice(i, j - i)
                owner, at, count, least, whole, loops = runs(*_letters(part.column("text"), words), length, inner)
                yield pa.record_batch([part.column("key").take(pa.array(owner)), pa.array(at.astype(np.int32)), pa.array(count.astype(np.int32)),
                                       pa.array(least.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(loops)], ["key", "at", "count", "least", "whole", "loops"])

    def ask(texts, asked):
        order = np.argsort(asked.column("key").to_numpy(), kind="stable")
        known, places, counts = (asked.column(c).to_numpy()[order].astype(np.int64) for c in ("key", "at", "count"))
        out = []
        for batch in texts.combine_chunks().to_batches():
            for i, j in slices(batch.column("text"), SLICE):
                part = batch.slice(i, j - i)
                keys = part.column("key").to_numpy()
                low = np.searchsorted(known, keys)
                owner, run = _ranges(low, np.searchsorted(known, keys, side="right") - low)
                each, at = _ranges(places[run], counts[run])
                if len(each):
                    letters, offsets = _letters(part.column("text"), words)
                    owner = owner[each]
                    codes = Rolling(letters)(offsets[owner] + at, offsets[owner] + at + length)
                    out.append(packets(codes, owner, at, keys, np.zeros(len(keys), np.int64), blocks, False))
        return pa.Table.from_batches(out, PACKET_ARROW)

    found = rows.select("key", "text").mapInArrow(find, "key long, at int, count int, least long, whole long, loops boolean")
    # Most hashes come once. Their runs are left out here, so that few are stored and compared as a whole.
    weight = F.sum(F.when(F.col("loops"), 2).otherwise(1))
    near = materialize(found.join(found.groupBy("least").agg(weight.alias("all")).where("all > 1"), "least"))
    kinds = near.groupBy("least", "whole").agg(F.count(F.lit(1)).alias("copies"), weight.alias("own"), F.min("key").alias("one"), F.max("loops").alias("loops"))
    # Of equal runs, one asks for all when the hash has other runs too or comes twice in the run.
    marked = materialize(near.drop("loops").join(kinds, ["least", "whole"]).select(
        "key", "at", "count", (F.col("copies") > 1).alias("repeats"), (((F.col("all") > F.col("own")) | F.col("loops")) & (F.col("key") == F.col("one"))).alias("asks")))
    asks = marked.where("asks").select("key", "at", "count", F.pmod("key", F.lit(blocks)).cast("int").alias("part"))
    # All steps deal out the texts alike, so Spark shuffles them once.
    opened = found_windows(with_answers(rows, asks, blocks, ask, PACKET), blocks, False)
    whole = marked.where("repeats").groupBy(F.pmod("key", F.lit(blocks)).cast("int").alias("part")).agg(
        F.collect_list(F.struct("key", "at", "count")).alias("runs"))
    return opened.unionByName(whole, allowMissingColumns=True).withColumn("words", F.lit(words))


def without_repeats(docs: DataFrame, length: int = 400, inner: int = 128, bytes_per_block: int = 16 << 20, words: int = 0,
                    cut_runs: bool = True) -> DataFrame:
    """``docs`` with ``text`` as the bytes left (binary), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``n_in_runs``.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another; strings are judged on the input
    and lie in one text.  With ``words``, runs of so many words that occur
    elsewhere go too, however short, with the white space after each word; it
    may differ between the copies.  ``n_in_runs`` counts the bytes of such runs
    (0 without ``words``); unless ``cut_runs``, they are only counted.  A null
    text counts as an empty one.  Other columns pass through; columns with the
    new names are replaced.
    """
    added = ["text", "n_bytes", "n_removed", "n_spans", "n_in_runs"]
    columns = [c for c in docs.columns if c not in added]
    lengths = {False: length} | ({True: words} if words else {})

    def remove(texts, answers):
        known, out = [], []
        for kind, n in lengths.items():
            own = answers.filter(pc.equal(answers.column("words"), kind))
            whole = own.column("runs").combine_chunks().flatten()
            keys, places, counts = (whole.field(c).to_numpy(zero_copy_only=False) for c in ("key", "at", "count"))
            order = np.argsort(keys, kind="stable")
            known.append((kind, n, Places(own, sources=False), keys[order], places[order], counts[order]))
        kinds = [pa.binary()] + [pa.int64()] * 4
        # A part's texts are opened a few at a time, since they take several times their bytes then.
        for i, j in slices(texts.column("text")):
            part, left = texts.slice(i, j - i), []
            for text, key in zip(part.column("text").to_pylist(), part.column("key").to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                gone, in_runs = np.zeros(len(data), bool), 0
                for kind, n, found, keys, places, counts in known:
                    own = slice(np.searchsorted(keys, key), np.searchsorted(keys, key, side="right"))
                    at, _ = found(key)
                    if len(at) or own.start < own.stop:
                        bounds = _bounds(data, kind)
                        steps = np.zeros(len(data) + 1, np.int64)
                        # Rows equal in id and text have their runs listed once for each.
                        np.add.at(steps, bounds[places[own]], 1)
                        np.subtract.at(steps, bounds[places[own] + counts[own] + n - 1], 1)
                        steps[bounds[at]] += 1
                        steps[bounds[at + n]] -= 1
                        covered = np.cumsum(steps)[:-1] > 0
                        if kind:
                            in_runs = int(covered.sum())
                        if cut_runs or not kind:
                            gone |= covered
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                left.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans, in_runs))
            out.append(pa.table([*(part.column(f"_{c}") for c in range(len(columns))), *(pa.array([r[c] for r in left], k) for c, k in enumerate(kinds))],
                                [*columns, *added]))
        return pa.concat_tables(out) if out else pa.table([*(texts.column(f"_{c}") for c in range(len(columns))), *(pa.array([], k) for k in kinds)], [*columns, *added])

    # The documents' own columns travel under other names, so none can clash.
    rows = docs.select(row_key().alias("key"), "text", *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns)))
    blocks = block_count(docs, bytes_per_block)
    answers = _repeats(rows, blocks, length, inner, False)
    if words:
        answers = answers.unionByName(_repeats(rows, blocks, words, -(-words // 3), True))
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return with_answers(rows, answers, blocks, remove,
                        (types + ", " if types else "") + "text binary, n_bytes long, n_removed long, n_spans long, n_in_runs long")


def digest(docs: DataFrame) -> DataFrame:
    """Counts and the SHA-256 of what is left of each text."""
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"), "n_in_runs")
