"""Byte-level token ids against the library's own on whole texts, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from lotpulse.llm import byte_bpe
from lotpulse.llm.arrow_rows import read_documents

ODD_TEXTS = [
    None, "", " ", "\n", "a", "it's we'll I'M 'tis ''s", "  lead", "trail  ", "a  b   c\n\n\nd \t e", "中文 字符\U0001f600",
    "x y 　z\x1c\x1d\x85", "<|endoftext|>", "a\x00b", "1234 5678.90", "!?!? ...", "é", "\r\n\r\nx",
    "word " * 30_000, "ab" * 60_000, " " * 9_000 + "x" + "\n" * 5_000, "x" + " " * 5_000 + "　y", "中" * 70_000 + " end",
]


@pytest.fixture(scope="module")
def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_encode_as_the_whole_text(library):
    rng = random.Random(3)
    parts = ["the", "'s", "'", " ", "  ", "\n", " ", "\x1c", "中", "é", "42", "...", "　", "\t"]
    for _ in range(2_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 60)))
        ids = []
        for piece, single in byte_bpe.split_text(text, size=7, long_space=3):
            ids += library._encode_single_piece(piece) if single else library.encode_ordinary(piece)
        assert ids == library.encode_ordinary(text), repr(text)


def test_ids_equal_the_library_and_decode_to_the_text(documents, small_documents, rank_path, library):
    docs = documents([*enumerate(ODD_TEXTS), (0, "again"), (None, "no id")]).unionByName(small_documents)
    encoded = byte_bpe.encode_texts(docs, rank_path, keep=("doc_id", "text"), decode=True)
    rows = encoded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.n_tokens == len(row.ids)
        assert bytes(row.decoded) == (row.text or "").encode()
    for row in byte_bpe.decode_ids(encoded, rank_path, keep=("text",)).collect():
        assert bytes(row.decoded) == (row.text or "").encode()


def test_a_million_spaces_before_a_word(documents, rank_path):
    text = "a" + " " * 1_000_000 + "word"
    row = byte_bpe.encode_texts(documents([(1, text)]), rank_path, decode=True).first()
    assert bytes(row.decoded) == text.encode()
    assert row.ids[-1] == byte_bpe._encoder(byte_bpe._read(rank_path)).encode(" word")[0]


def test_empty_tables_null_ids_and_clashing_columns(spark, documents, rank_path):
    assert byte_bpe.encode_texts(documents([]), rank_path).count() == 0
    docs = documents([(1, "a b")]).selectExpr("*", "9 as ids", "'x' as decoded")
    row = byte_bpe.encode_texts(docs, rank_path, keep=("doc_id", "ids", "decoded"), decode=True).first()
    assert row.n_tokens == 2 and bytes(row.decoded) == b"a b"
    nulls = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert bytes(byte_bpe.decode_ids(nulls, rank_path).first().decoded) == b""


def test_document_digests(spark, data_root, library):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, folder).collect()}
    rows = byte_bpe.document_byte_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
