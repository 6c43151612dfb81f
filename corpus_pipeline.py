"""From raw documents to training sequences.

Each stage takes (spark, docs, folder of tables) and works on all that the stage
before has kept.  Every result is stored before the next stage reads it, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.contamination import find_items
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.packing import pack
from tidewater.llm.queries import toxicity_model
from tidewater.llm.repeated_strings import without_repeats
from tidewater.llm.shared_windows import row_key
from tidewater.llm.tables import read
from tidewater.llm.tokens import vocabulary_path
from tidewater.session import checkpoint_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    scored = toxicity_model(spark, base_dir).score(docs)
    return scored.where("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near copies (five-word shingles, four fifths in common).

    The row with the smallest id stays, one without an id only if no other has
    one.  Rows equal in id and text are one document and leave one row.
    """
    rows = docs.withColumn("_row", row_key())
    # Ids may be missing or shared, so the groups are made of row keys.
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    ids = rows.select("_row", "doc_id").distinct()
    first = found.join(ids, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("least")).select("least._row")
    return rows.dropDuplicates(["_row"]).join(first, "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes and the passages of over 50 words that occur elsewhere too.

    Bytes of a character that a cut has split are dropped with it; a document of
    which nothing is left goes, one that was empty before stays.
    """
    left = without_repeats(docs, words=51).where("n_removed < n_bytes OR n_bytes = 0")
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(F.make_valid_utf8(F.col("text").cast("string")), "�", "")).otherwise(
        F.col("text").cast("string"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return find_items(docs, read(spark, base_dir, "benchmark")).where(F.size("items") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of at most 2048 ids, each from one document."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, applied to ``documents``; each result is a Parquet table below the checkpoint folder."""
    docs = read(spark, base_dir, "documents")
    folder = checkpoint_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
