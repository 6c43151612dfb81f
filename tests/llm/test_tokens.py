"""Token ids, token files and packed sequences against the tokenizer itself."""

from __future__ import annotations

import functools
import gc
import glob
import os
import time
import weakref
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import tokens
from tidewater.llm.packing import pack, piece_lengths, write_buckets
from tidewater.llm.token_files import TokenFile, read_token_files, write_token_files
from tidewater.llm.tokens import Encoder, vocabulary_path

TEXTS = [None, "", " ", "a", "  two  blanks ", "line\n next\n\n  x \t y", "don't stop  ", "<|endoftext|> is text", "é ß 漢字 🙂",
         "!! !!", "a  b  c  d", "word " * 3000, "x" * 5000, "a", " \n", "tab\t end \r\n"]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(vocabulary_path())
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 16, t, i) for i, t in enumerate(TEXTS)] + [(3, "again", 0), (3, "again", 0), (None, "no key", 1), (-5, "below", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(4)


def test_words_are_remembered_without_changing_ids(plain):
    encode = Encoder(vocabulary_path(), remember=3)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encode(TEXTS)] == [plain(t) for t in TEXTS]


def test_words_joined_by_marks_and_line_ends_are_encoded_once(plain):
    encode = Encoder(vocabulary_path())
    library, calls = encode.tokenizer, []

    class Counted:
        model = property(lambda self: self)

        def tokenize(self, text):
            calls.append(text)
            return library.model.tokenize(text)

        def encode(self, text, **options):
            calls.append(text)
            return library.encode(text, **options)

    encode.tokenizer = Counted()
    words = [a + b for a in ("an", "thé", "or", "in") for b in ("ing", "ed", "le", "ou", "er")]
    texts = [f"So {a}.\n{b}###" for a in words for b in words]
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == [plain(t) for t in texts]
    assert len(calls) <= 2 * len(words) + 4


_encode = functools.cache(lambda: Encoder(vocabulary_path(), remember=20))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aBé 1.,'|\n\t\r×日あ ᠎\u2003“”—\u2028\x1c\x85\xa0") | st.characters(exclude_categories=["Cs", "Cn"])), max_size=5))
def test_any_texts_have_the_ids_of_the_vocabulary(plain, texts):
    assert [np.frombuffer(x, "<u4").tolist() for x in _encode()(texts)] == [plain(t) for t in texts]


def test_token_files_read_back(spark, docs, plain, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    write_token_files(docs, folder, vocabulary_path(), files=4)
    got = read_token_files(spark, folder).orderBy("start").collect()
    keys = [r.doc_id for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    want = sorted(((r.doc_id, plain(r.text) + [0]) for r in docs.collect()), key=str)
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=str) == want
    sums = read_token_files(spark, folder, checksum=True).collect()
    assert sorted(r.ids_crc32 for r in sums) == sorted(zlib.crc32(r.ids) for r in got)
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    mapped = [TokenFile(p) for p in sorted(glob.glob(folder + "/part-*")) if os.path.getsize(p)]
    assert len(mapped) > 1 and sum(len(f.ids) for f in mapped) == at


def test_empty_table(spark, docs, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    write_token_files(docs.where("false"), folder, vocabulary_path())
    assert read_token_files(spark, folder).count() == 0
    assert pack(docs.where("false"), vocabulary_path()).count() == 0


def test_pieces_cover_each_document_once(docs, plain):
    rows = pack(docs, vocabulary_path(), longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 for r in rows)
    want = sorted(zlib.crc32(np.array(plain(r.text) + [1], "<u4").tobytes()) for r in docs.collect() if r.doc_id != 3)
    parts: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id != 3:
            parts[r.doc_id] = parts.get(r.doc_id, b"") + r.ids
            assert len(parts[r.doc_id]) == 4 * (r.start + r.length)
    assert sorted(map(zlib.crc32, parts.values())) == want


def test_piece_lengths():
    assert piece_lengths(0, 8) == [] and piece_lengths(21, 8) == [8, 8, 4, 1]


def test_buckets_hold_one_length(spark, docs, scratch_dir):
    folder = os.path.join(scratch_dir, "buckets")
    write_buckets(pack(docs, vocabulary_path(), longest=64), folder)
    assert {int(p.rpartition("=")[2]) for p in glob.glob(folder + "/length=*")} <= {1 << b for b in range(7)}


def test_worker_lets_go_of_an_unused_encoder(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE", 0.5, raising=False)
    kept = weakref.ref(tokens.encoder(vocabulary_path()))
    assert tokens.encoder(vocabulary_path()) is kept()
    end = time.monotonic() + 20
    while kept() and time.monotonic() < end:
        time.sleep(0.1)
        gc.collect()
    assert kept() is None
