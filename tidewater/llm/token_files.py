"""Flat token files that a trainer can map into memory.

A folder holds one file per partition, in ascending order of ``doc_id``.  A
file is the unsigned 16-bit ids of all its documents, one after the other,
each document closed by the end id 0; then, as 64-bit integers, the documents'
offsets (one more than documents), their keys and their number.

    | ids ... | offsets[n + 1] | keys[n] | n |

``TokenFile`` maps one file.  Positions in the whole corpus are a file's own
positions plus the number of ids in all files before it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import encoder, slices

#: The end id as bytes: Spark's text writer puts it after every record.
_END = "\0\0"


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, files: int | None = None) -> None:
    """Encode ``docs`` (``doc_id`` long, ``text``) into token files in ``folder``.

    A null or empty text is a document of the end id alone.  Repeated keys keep
    all their rows; null keys come first and read back as null.  Keys lie
    between -2**46 and 2**46.  ``folder`` must not exist.  Without a number of
    ``files``, adaptive execution sizes them like any shuffle's partitions.
    """
    def encode(batches):
        keys, lengths = [], []
        for batch in batches:
            texts = batch.column("text")
            keys += batch.column("doc_id").to_pylist()
            for i, j in slices(texts, 4 << 20):
                ids = [np.frombuffer(x, "<u4") for x in encoder(vocabulary)(texts.slice(i, j - i))]
                if any(len(x) and x.max() > 0xFFFF for x in ids):
                    raise ValueError("the vocabulary has ids above 65535")
                lengths += [len(x) + 1 for x in ids]
                yield pa.record_batch([pa.array([x.astype("<u2").tobytes() for x in ids], pa.binary())], ["value"])
        if keys:
            if any(k is not None and abs(k) >= 1 << 46 for k in keys):
                raise ValueError("doc_id must lie between -2**46 and 2**46")
            coded = [0 if k is None else 1 + (k << 1 if k >= 0 else (-k << 1) - 1) for k in keys]
            tail = np.concatenate([[0], np.cumsum(lengths), coded, [len(keys)]]).astype("<i8")
            # The writer's end mark is the two highest bytes of the last number.
            yield pa.record_batch([pa.array([tail.tobytes()[:-2]], pa.binary())], ["value"])

    by = [files, "doc_id"] if files else ["doc_id"]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*by)
    (rows.sortWithinPartitions("doc_id").mapInArrow(encode, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", _END).text(folder))


class TokenFile:
    """One token file: ``ids``, ``offsets`` and ``keys`` as arrays over its bytes."""

    def __init__(self, source):
        """``source``: a path, which is mapped into memory, or the file's bytes."""
        data = source if isinstance(source, (bytes, memoryview)) else np.memmap(source, np.uint8, "r")
        size = len(data)
        n = int(np.frombuffer(data, "<i8", 1, size - 8)[0])
        self.keys = np.frombuffer(data, "<i8", n, size - 8 * (n + 1))
        self.offsets = np.frombuffer(data, "<i8", n + 1, size - 8 * (2 * n + 2))
        self.ids = np.frombuffer(data, "<u2", int(self.offsets[-1]), 0)

    def __len__(self) -> int:
        return len(self.keys)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i]:self.offsets[i + 1]]

    def key(self, i: int) -> int | None:
        code = int(self.keys[i]) - 1
        return None if code < 0 else code >> 1 if code % 2 == 0 else -((code + 1) >> 1)


def read_token_files(spark: SparkSession, folder: str, checksum: bool = False) -> DataFrame:
    """Documents of the token files: ``doc_id``, ``start`` in the corpus, ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit bytes, the end id included; with
    ``checksum``, ``ids_crc32`` (long) takes their place and they don't leave
    the task that reads them.
    """
    last = pa.field("ids_crc32", pa.int64()) if checksum else pa.field("ids", pa.binary())
    value = zlib.crc32 if checksum else bytes

    def documents(batches):
        for batch in batches:
            for number, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                part = TokenFile(memoryview(content.as_buffer()))
                for i in range(0, len(part), 1000):
                    each = range(i, min(i + 1000, len(part)))
                    yield pa.record_batch([
                        pa.array([number] * len(each), pa.int32()), pa.array([part.key(k) for k in each], pa.int64()),
                        pa.array(part.offsets[i:each.stop]), pa.array(np.diff(part.offsets[i:each.stop + 1])),
                        pa.array([value(part[k].astype("<u4")) for k in each], last.type)],
                        ["file", "doc_id", "at", "n_tokens", last.name])

    def total(batches):
        for batch in batches:
            sizes = [len(TokenFile(memoryview(c.as_buffer())).ids) for c in batch.column("content")]
            yield pa.record_batch([batch.column("file"), pa.array(sizes, pa.int64())], ["file", "n"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0").select(
        F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int").alias("file"), "content")
    # One row per file: the running sum over files is small at any corpus size.
    bases = files.mapInArrow(total, "file int, n long").select(
        "file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("base"))
    rows = files.mapInArrow(documents, f"file int, doc_id long, at long, n_tokens long, {last.name} {'long' if checksum else 'binary'}")
    return rows.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", last.name)
