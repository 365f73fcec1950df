"""Encoding, decoding and counting against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lotpulse.llm import bpe, token_counts

ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "Hello, World!", "it's don't we'll I'M", "café CAFÉ É ß ẞ İ", "中文字符 \U0001f600\U0001f468‍\U0001f469",
    "no\u00a0break\u2003space\u3000x\u0085y\u200bz", "<|endoftext|>", "a<|startoftext|>b <|endoftext|><|endoftext|>", "<|ENDOFTEXT|>",
    "<s> </s> <unk>", "▁ a▁b ▁▁", "x" * 3000, "ab" * 2000 + " " + "1234567890" * 300, "word  two   three    ",
    " lead", "trail ", "a\x00b\x01", "e\u0301 e\u0301\u0301", "ﬁ ½ ™ Ⅷ", "!!!???...---", "\r\nline\r\n", "\ufeffbom", "long text " * 9000,
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(4)
    pieces = ["the", "ing", "Inter", "nation", "al", " ", " ", "  ", "\n", "é", "中", "'s", "42", ".", "-", "qz", "<|endoftext|>", "\u00a0", "▁"]
    return ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def texts_of(small_documents, documents):
    rows = list(enumerate(ODD_TEXTS + random_texts(400))) + [(0, "again"), (None, "no id")]
    return documents(rows).unionByName(small_documents)


def test_ids_and_decoded_text_equal_the_library(documents, small_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    docs = texts_of(small_documents, documents)
    rows = bpe.encode_and_decode(docs, path, keep=("doc_id", "text")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, row.text
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False), row.text


def test_long_runs_are_not_kept(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.RunEncoder(file.read())
    paragraph = "中文字符没有空格" * 500
    assert encoder.encode(paragraph.encode()) == encoder.encode(paragraph.encode())
    encoder.encode(b"short words")
    assert sorted(encoder) == [b"short", b"words"]
    assert all(len(word) <= bpe.CACHED_LENGTH for word in encoder._words)


def test_counts_equal_the_library(documents, small_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = texts_of(small_documents, documents)
    for row in token_counts.count_tokens(docs, path, keep=("doc_id", "text")).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text
        assert row.n_bytes == len((row.text or "").encode())


def test_empty_tables_and_clashing_columns(documents, tokenizer_dir):
    words, pieces = (os.path.join(tokenizer_dir, f) for f in ("word_bpe_49k.json", "piece_bpe_32k.model"))
    assert bpe.encode_and_decode(documents([]), words).count() == 0
    assert token_counts.count_tokens(documents([]), pieces).count() == 0
    docs = documents([(1, "a b")]).selectExpr("*", "9 as ids", "9 as n_tokens", "9 as _text2")
    assert bpe.encode_and_decode(docs, words, keep=("doc_id", "ids", "n_tokens")).first().decoded == "a</w> b</w>"
    assert token_counts.count_tokens(docs, pieces, keep=("doc_id", "n_tokens")).first().n_tokens == 2
