"""Byte-level BPE token ids of whole texts, and the bytes that ids stand for.

The tiktoken library does the encoding, with the ranks of a local file. It matches a text
against a split pattern and merges the bytes of each match on their own. A long text is cut
beforehand, where no match can cross: before white space that follows another character.
Long runs of white space are cut out as the one match that the pattern makes of them, because
the library's pattern engine would run out of stack on them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.llm.arrow_rows import add_columns, read_documents

#: The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
LONG_SPACE = 1 << 12

# White space as the pattern's \s has it; Python's own \s holds four more characters.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")

ENCODED = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
DECODED = [T.StructField("decoded", T.BinaryType())]


def split_text(text: str, size: int = PIECE_CHARS, long_space: int = LONG_SPACE) -> Iterator[tuple[str, bool]]:
    """Pieces of a text that can be encoded apart, and whether each is a single match.

    Pieces have about ``size`` characters, more where a text has no white space to cut at.
    """
    at = 0
    if len(text) > long_space:
        for run in re.finditer(f"[{_SPACE}]{{{long_space},}}", text):
            # The last white-space character goes with the word behind it, if there is one.
            end = run.end() if run.end() == len(text) else run.end() - 1
            yield from ((piece, False) for piece in _cut(text[at:run.start()], size))
            yield text[run.start():end], True
            at = end
    yield from ((piece, False) for piece in _cut(text[at:] if at else text, size))


def _cut(text: str, size: int) -> Iterator[str]:
    at = 0
    while len(text) - at > size and (cut := _BOUNDARY.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    if at < len(text):
        yield text[at:] if at else text


class ByteEncoder:
    """Encodes texts by the ranks of a vocabulary, and joins the bytes of ids."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        pieces = [(self._whole if single else self._split).encode_ordinary(piece)
                  for piece, single in split_text(text)]
        return pieces[0] if len(pieces) == 1 else [i for piece in pieces for i in piece]

    def decode(self, ids: list[int]) -> bytes:
        return self._split.decode_bytes(ids)


@functools.lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> ByteEncoder:
    return ByteEncoder(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _id_lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.fromiter((i for ids in rows for i in ids), np.int32, int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 decode: bool = False) -> DataFrame:
    """The ``keep`` columns with ``n_tokens`` and the token ``ids`` of every whole text.

    ``decode`` adds ``decoded``, the bytes that the ids stand for, in the same pass. Null and
    empty texts have no ids. Strings that look like special tokens are ordinary text. Repeated
    rows are encoded each. A kept column with the name of a new one is left out. The rank file
    is read where this function is called and travels to the workers with the job.
    """
    rank_file = _read(rank_path)

    def start():
        encoder = _encoder(rank_file)

        def make(texts: pa.Array) -> list[pa.Array]:
            ids = [encoder.encode(t) if t else [] for t in texts.to_pylist()]
            made = [pa.array(map(len, ids), pa.int64()), _id_lists(ids)]
            return made + [pa.array(map(encoder.decode, ids), pa.binary())] if decode else made

        return make

    return add_columns(docs, text, list(keep), T.StructType(ENCODED + (DECODED if decode else [])), start)


def decode_ids(encoded: DataFrame, rank_path: str, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``decoded``, the bytes that each row's ids stand for.

    Null ids give no bytes. Ids cut out of a longer list can begin or end inside a character,
    so the bytes need not be valid UTF-8.
    """
    rank_file = _read(rank_path)
    keep = [c for c in keep if c != "decoded"]
    schema = T.StructType([encoded.schema[c] for c in keep] + DECODED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoder(rank_file).decode
        for batch in batches:
            rows = pa.array((decode(row or []) for row in batch.column(len(keep)).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], rows], schema.fieldNames())

    return encoded.select(*keep, F.col(ids).alias("_ids")).mapInArrow(run, schema)


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_texts(read_documents(spark, data_dir), path, decode=True).select(
        "doc_id", "n_tokens", F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
