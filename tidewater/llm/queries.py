"""Ready-made corpus jobs: each takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_path, materialize

from . import (classifier, contamination, copied_passages, host_rules, lexical_search, near_duplicates,
               packing, repeated_strings, site_quality, token_counts, token_files, toxicity, url_rules)
from .tables import read
from .tokens import vocabulary_path


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as training sequences of at most 2048 ids, each with a checksum of its ids."""
    rows = packing.pack(read(spark, base_dir, "documents"), vocabulary_path())
    return rows.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                       "sequence_id", "offset")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as flat token files and list the documents found in them."""
    folder = checkpoint_path(spark, "token_files")
    token_files.write_token_files(read(spark, base_dir, "documents"), folder, vocabulary_path())
    return token_files.read_token_files(spark, folder, checksum=True)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether it and its source pass the rules."""
    return host_rules.judge(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


#: Sites that the crawl leaves out, and parts of them that it takes all the same.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = [url_rules.site_rule(*r) for r in SITE_RULES] + [url_rules.word_rule(w) for w in url_rules.SPAM_WORDS]
    pages = read(spark, base_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents, by two-word shingles and four fifths of their union."""
    return near_duplicates.near_duplicates(read(spark, base_dir, "documents"), shingle=2, percent=80)


def copied_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of thirteen words that an earlier document has, as counts and a digest."""
    return copied_passages.without_copies(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))


#: Labelled documents that a classifier learns from.
SAMPLE = 20_000


def _sample(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    """Labelled rows outside the held-out fifth."""
    labels = read(spark, base_dir, "labels").where(~classifier.held_out())
    return classifier.labelled_sample(read(spark, base_dir, "documents"), labels, label, SAMPLE)


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the folder's labels."""
    return toxicity.ToxicityModel(materialize(_sample(spark, base_dir, "toxic")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with the fifth that the model has not learned from marked."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return toxicity_model(spark, base_dir).score(docs).select(
        "doc_id", classifier.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document from its text and its source's sections by language."""
    found = site_quality.judge_quality(read(spark, base_dir, "documents"), _sample(spark, base_dir, "quality"))
    return found.withColumn("held_out", classifier.held_out())


def repeated_string_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur elsewhere too, as counts and a digest.

    ``n_in_runs`` counts the bytes in passages of over 50 words that occur
    elsewhere too; many are shorter than 400 bytes and stay.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_strings.digest(repeated_strings.without_repeats(docs, words=51, cut_runs=False))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "items", (F.size("items") > 0).alias("leaked"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for 512 tokens."""
    return token_counts.count_tokens(read(spark, base_dir, "documents"), vocabulary_path())


def benchmark_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.search(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
