"""Token counts against the tokenizers library, on whole texts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import token_counts
from tidewater.llm.queries import document_token_counts
from tidewater.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string"

#: Texts made up to have awkward blanks, marks, alphabets and the name of a special token.
ODD = [None, "", " ", "  a", "a  b", "a \n b ", "It's 12,5 o'clock!?", "<|endoftext|>", "x  <|endoftext|> y <|endoftext|>",
       "naïve 日本語 テキスト 👩‍👩‍👧", "\t\ttab\r\n", "a᠎b ᠎c", "a  b  c", "word " * 700, "x" * 5000]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path())


def test_odd_texts_count_as_the_library_counts_them(spark, library):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "a b"), (3, "  a")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS n_bytes", "'x' AS over_limit", "2 AS n_tokens")
    found = token_counts.count_tokens(docs, vocabulary_path()).collect()
    expected = [(i, len((t or "").encode()), n, n > 512) for i, t in rows
                for n in [len(library.encode(t or "", add_special_tokens=False))]]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aB 1.'\n\té日 ᠎") | st.characters(exclude_categories=["Cs"])), st.integers(1, 9))
def test_parts_of_a_text_add_up(text, most):
    counter = token_counts.TokenCounter(vocabulary_path(), {"a": 1}, remember=3)
    assert counter(text, most) == len(counter.tokenizer.encode(text, add_special_tokens=False))


def test_long_texts_and_empty_tables(spark, library):
    long = "Some words, 12 of them... " * 60_000
    docs = spark.createDataFrame([(1, long)], SCHEMA)
    found = token_counts.count_tokens(docs, vocabulary_path()).collect()
    assert found[0].n_tokens == len(library.encode(long, add_special_tokens=False))
    assert token_counts.count_tokens(docs.where("doc_id > 1"), vocabulary_path()).count() == 0


def test_every_document_is_counted(spark, small_dir, library):
    found = {r.doc_id: r.n_tokens for r in document_token_counts(spark, small_dir).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert found == {i: len(library.encode(t, add_special_tokens=False)) for i, t in texts.items()}
