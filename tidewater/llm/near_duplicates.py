"""Near duplicates by MinHash: banded signatures, links confirmed on whole sets.

1.  Each document becomes the set of its distinct word shingles.  Documents with
    equal sets are one class from here on, however many copies there are.
2.  Minima of universal hash functions form a signature; classes that agree in
    a whole band of it meet in a bucket.
3.  In a bucket every class is compared with one hub, not with every other
    class.  Links that hold on the full sets are joined to components.
4.  Buckets that still hold several components are gone through once more, for
    links between components only.  Each goes to a task as a whole, large ones
    in blocks; there short sketches rule out nearly all pairs that aren't linked,
    and no link is lost.

A hub's comparisons are spread over several tasks when it has many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

from .components import connected_components
from .tokens import slices
from .words import mix, words_of

BANDS, ROWS = 24, 5
_U = np.uint64
#: Odd multipliers and offsets of the universal hash functions.
_FACTORS = mix(np.arange(1000, 1000 + BANDS * ROWS)) | _U(1)
_OFFSETS = mix(np.arange(5000, 5000 + BANDS * ROWS))


def shingle_sets(texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one after the other and sorted, and where each text's begin."""
    words = words_of(texts, lower=True)
    at, code = words.windows(n)
    owner = words.text[at]
    counts = np.diff(words.first)
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        whole = np.bitwise_xor.reduce(mix(words.code[words.first[i]:words.first[i + 1]] + np.arange(1, counts[i] + 1, dtype=_U)))
        owner, code = np.append(owner, i), np.append(code, whole)
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signatures(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A bucket for each band of every (nonempty) set."""
    buckets = np.zeros((len(starts), BANDS), _U)
    for k in range(BANDS * ROWS):
        least = np.minimum.reduceat((codes * _FACTORS[k] + _OFFSETS[k]) >> _U(20), starts)
        buckets[:, k // ROWS] = mix(buckets[:, k // ROWS] + least + _U(k))
    return buckets


def _describe(docs: DataFrame, n: int, sets: bool) -> DataFrame:
    """``doc_id``, set size and ``key`` (equal for equal sets) with the buckets or, if ``sets``, the set."""
    def describe(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                codes, first = shingle_sets(part.column("text"), n)
                size = np.diff(first)
                full = np.flatnonzero(size)
                key = np.zeros(len(size), np.int64)
                if len(full):
                    key[full] = mix(np.add.reduceat(mix(codes), first[full]) + size[full].astype(_U)).view(np.int64)
                if sets:
                    # 32 bits tell the shingles of two documents apart.
                    small = (codes >> _U(32)).astype("<u4")
                    last = pa.array([small[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
                else:
                    bands = np.zeros((len(size), BANDS), np.int64)
                    if len(full):
                        bands[full] = _signatures(codes, first[full]).view(np.int64)
                    last = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
                yield pa.record_batch([part.column("doc_id"), pa.array(size), pa.array(key), last],
                                      ["doc_id", "n_shingles", "key", "codes" if sets else "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, key long, " + ("codes binary" if sets else "buckets array<long>"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int, most: int = 2000) -> DataFrame:
    """The ``pairs`` (``a``, ``b``: keys) whose sets overlap in at least ``percent`` of their union.

    ``sets`` has one row per key.  Each pair is compared where its ``b`` is; a
    ``b`` with over ``most`` partners is sent to several tasks.
    """
    def compare(batches):
        hub, hub_set = None, None
        for batch in batches:
            found = []
            for place, key, own, codes in zip(*(batch.column(c).to_pylist() for c in ("hub", "key", "own")), batch.column("codes")):
                codes = np.frombuffer(codes.as_buffer(), "<u4")
                if own:
                    hub, hub_set = place, codes
                elif hub == place:
                    at = np.searchsorted(hub_set, codes)
                    both = int((hub_set[np.minimum(at, len(hub_set) - 1)] == codes).sum())
                    if 100 * both >= percent * (len(codes) + len(hub_set) - both):
                        found.append((key, hub))
            yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts"))
    asked = pairs.join(parts, "b").select(F.col("a").alias("key"), F.col("b").alias("hub"),
                                          F.pmod(F.xxhash64("a"), "parts").cast("int").alias("part"), F.lit(False).alias("own"))
    hubs = parts.select(F.col("b").alias("key"), F.col("b").alias("hub"),
                        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("own"))
    rows = asked.unionByName(hubs).join(sets, "key")
    return (rows.repartition("hub", "part").sortWithinPartitions("hub", "part", F.desc("own"))
            .select("hub", "key", "own", "codes").mapInArrow(compare, "a long, b long"))


def _sketches(codes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A row of bits for each set: whether an odd number of its codes fall on each.

    Two rows differ in no more bits than the sets differ in codes.
    """
    words = 1 << int(np.ceil(np.log2(max(1, size.mean() / 4))))
    out = np.zeros(len(size) * words, _U)
    at = np.repeat(np.arange(len(size)) * words, size) + (codes >> 6) % words
    np.bitwise_xor.at(out, at, _U(1) << (codes & 63).astype(_U))
    return out.reshape(len(size), words)


def joining_links(component: np.ndarray, second: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (as places in ``sets``) that join all components with any link between them, and no more than that takes.

    If some sets are of the ``second`` block and some not, only pairs across count.
    """
    size = np.array([len(s) for s in sets])
    sketch = _sketches(np.concatenate(sets), size)
    names, label, count = np.unique(component, return_inverse=True, return_counts=True)
    sides = [np.flatnonzero(~second), np.flatnonzero(second)]
    if not len(sides[0]) or not len(sides[1]):
        sides = [np.arange(len(sets))] * 2
    found = []
    # Pairs inside the largest component need no look, so one end of each other pair lies outside it.
    for x in np.flatnonzero(label != count.argmax()):
        others = sides[0 if second[x] else 1]
        differ = np.bitwise_count(sketch[others] ^ sketch[x]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(((100 + percent) * differ <= (100 - percent) * (size[others] + size[x])) & (label[others] != label[x]))
        near = others[near[np.argsort(differ[near], kind="stable")]]
        while len(near):
            y, near = near[0], near[1:]
            at = np.searchsorted(sets[x], sets[y])
            both = int((sets[x][np.minimum(at, size[x] - 1)] == sets[y]).sum())
            if 100 * both >= percent * (size[x] + size[y] - both):
                found.append((x, y))
                label[label == label[y]] = label[x]
                near = near[label[near] != label[x]]
    return found


def _links_apart(met: DataFrame, joined: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links (``a``, ``b``) between components of ``joined`` whose classes ``met`` in a bucket.

    Buckets of over ``block`` shingles are cut into blocks, and every two blocks meet.
    """
    def compare(batches):
        def links(rows):
            keys = rows.column("key").to_numpy()
            codes = [np.frombuffer(c.as_buffer(), "<u4") for c in rows.column("codes")]
            found = joining_links(rows.column("component").to_numpy(), rows.column("second").to_numpy(), codes, percent)
            return pa.record_batch([pa.array([keys[f[i]] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        held = []
        for batch in batches:
            place = batch.column("place").to_numpy()
            ends = [0, *(np.flatnonzero(place[1:] != place[:-1]) + 1), len(place)]
            for i, j in zip(ends, ends[1:]):
                if held and i < j and held[-1].column("place")[0].as_py() != place[i]:
                    yield links(pa.Table.from_batches(held))
                    held = []
                if i < j:
                    held.append(batch.slice(i, j - i))
        if held:
            yield links(pa.Table.from_batches(held))

    apart = met.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
    mixed = apart.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.least(F.count(F.lit(1)), F.ceil(F.sum("n_shingles") / block)).cast("int").alias("blocks")).where("low < high")
    own, other = F.pmod(F.xxhash64("key"), "blocks").cast("int"), F.col("other")
    dealt = (apart.join(mixed.select("bucket", "blocks"), "bucket").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "component", F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias("place"), (own > other).alias("second")))
    return (dealt.join(sets, "key").repartition("place").sortWithinPartitions("place")
            .select("place", "key", "component", "second", "codes").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, block: int = 1 << 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if ``100 * shared shingles >= percent * all shingles``
    of the two; ``component_id`` is the smallest ``doc_id`` that links lead to,
    and the document with that id is kept.  A text of fewer than ``shingle``
    words is one shingle; a null or empty one has none, is linked with nothing
    and kept.  Of rows with the same ``doc_id`` and set all are kept or none.
    At most two blocks of about ``block`` shingles are compared at once in a task.
    A null ``doc_id`` takes part; alone, its component is null.
    """
    rows = materialize(_describe(docs, shingle, sets=False))
    classes = rows.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    met = classes.select("key", "n_shingles", F.explode("buckets").alias("bucket"))
    hubs = met.groupBy("bucket").agg(F.min("key").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(met.join(hubs, "bucket"))

    # One set for each class that met another, from the document with its smallest id.
    wanted = met.select("key").distinct().join(classes.select("key", "first_doc"), "key").withColumn(
        "first_doc", F.coalesce("first_doc", F.lit(-1)))
    sets = _describe(docs, shingle, sets=True).select("key", "codes", F.coalesce("doc_id", F.lit(-1)).alias("first_doc"))
    sets = materialize(sets.join(wanted, ["key", "first_doc"]).dropDuplicates(["key", "first_doc"]).select("key", "codes"))

    links = materialize(_links(met.where("key <> hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct(), sets, percent))
    joined = materialize(connected_components(links).withColumnRenamed("node", "key"))
    more = _links_apart(met.where("key <> hub AND n > 2"), joined, sets, percent, block)
    links = materialize(joined.select(F.col("key").alias("a"), F.col("component").alias("b")).unionByName(more))
    joined = materialize(connected_components(links).withColumnRenamed("node", "key"))
    least = joined.join(classes.select("key", "first_doc"), "key").groupBy("component").agg(F.min("first_doc").alias("component_id"))
    linked = joined.join(least, "component").select("key", "component_id")
    found = classes.join(linked, "key", "left").select("key", F.coalesce("component_id", "first_doc").alias("component_id"))
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    whole = rows.where("n_shingles > 0").join(found, "key").select("doc_id", "n_shingles", "component_id").unionByName(alone)
    return whole.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
