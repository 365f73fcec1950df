"""Exact BPE encoding by backtracking over longest matches, and decoding by offset table.

Merging symbol pairs in rank order gives one result per word. The same result comes from
walking through the word with the longest vocabulary entries that an Aho-Corasick automaton
finds, as long as every two neighbours are compatible: encoded together, they must stay the
two tokens that they are. Where no entry fits, the walk steps back and takes a shorter one.
Each (position, entry) is tried at most once, so the time is linear in the word's length.

White space separates words for the tokenizers handled here (word-end BPE whose splitter
drops white space), so each distinct run of other characters is encoded once per worker and
looked up from then on.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lotpulse.llm.arrow_rows import add_columns, read_documents

#: Entries of each cache, and the longest key that is kept: together they bound its bytes.
CACHED_RUNS = 400_000
CACHED_LENGTH = 64
CACHED_PAIRS = 500_000
DECODE_IDS = 1 << 17

ENCODED = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
DECODED = [T.StructField("decoded", T.StringType())]

_END = "\n"  # stands for the word-end mark; byte-level symbols never hold a line feed
_NEVER = 1 << 62


class PairTable(dict):
    """Whether two tokens, side by side, are what merging gives for their joined text.

    Merging their joined text differs only if some pair across the border merges first: a
    symbol on the left edge of the border and one on the right, both still unmerged then.
    Of equal ranks the leftmost pair merges first.
    """

    def __init__(self, ranks: dict[tuple[int, int], int], parts: dict[int, tuple[int, int]]):
        super().__init__()
        self._ranks, self._parts, self._edges = ranks, parts, ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The token and its outermost parts on a side, each with the rank that merges it away."""
        found = self._edges[side].get(token)
        if found is None:
            found, inner, until = [], token, _NEVER
            while inner is not None:
                found.append((inner, until))
                halves = self._parts.get(inner)
                if halves is None:
                    break
                until, inner = self._ranks[halves], halves[side]
            self._edges[side][token] = found
        return found

    def __missing__(self, pair: tuple[int, int]) -> bool:
        ranks = self._ranks
        fits = not any((rank := ranks.get((a, b))) is not None and rank < a_until and rank <= b_until
                       for a, a_until in self._edge(pair[0], 1) for b, b_until in self._edge(pair[1], 0))
        if len(self) >= CACHED_PAIRS:
            self.clear()
        self[pair] = fits
        return fits


def _keep(cache: dict, key: str | bytes, ids: bytes) -> None:
    """Store short keys only: a text without spaces is one long run that hardly ever comes again."""
    if len(key) > CACHED_LENGTH:
        return
    if len(cache) >= CACHED_RUNS:
        cache.clear()
    cache[key] = ids


class RunEncoder(dict):
    """Token ids (little-endian unsigned 32-bit) of runs of characters without white space."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not suffix:
            raise ValueError("a BPE vocabulary with a word-end mark is needed")
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ranks = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        parts = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in merges}
        self._pairs = PairTable(ranks, parts)
        self._matches = ahocorasick.Automaton()
        self._lengths, self._words = {}, {}
        for token, number in vocab.items():
            key = token.removesuffix(suffix) + _END if token.endswith(suffix) else token
            self._matches.add_word(key, number)
            self._lengths[number] = len(key)
        self._matches.make_automaton()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize, self._split = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special_bytes = [s.encode().lower() for s in self._special]
        capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self._lowers = self._normalize.normalize_str(capitals) == capitals.lower()
        self._specials = re.compile("|".join(f"({re.escape(s)})" for s in self._special) or "(?!)")

    def word_ids(self, word: str) -> bytes:
        """Packed ids of one word; many runs differ only in case or punctuation around it."""
        found = self._words.get(word)
        if found is None:
            found = np.array(self.encode_word(word), "<u4").tobytes()
            _keep(self._words, word, found)
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of byte-level symbols."""
        text, lengths, pairs = word + _END, self._lengths, self._pairs
        options = [[] for _ in text]
        for last, token in self._matches.iter(text):
            options[last + 1 - lengths[token]].append(token)
        path, at = [], 0
        while at < len(text):
            here = options[at]
            while here:
                token = here.pop()
                if not path or pairs[path[-1], token]:
                    path.append(token)
                    at += lengths[token]
                    break
            else:
                at -= lengths[path.pop()]
        return path

    def __missing__(self, run: bytes) -> bytes:
        ids = b""
        for part in self._specials.split(run.decode()):
            if not part:
                continue
            if part in self._special:
                ids += self._special[part].to_bytes(4, "little")
                continue
            for word, _ in self._split.pre_tokenize_str(self._normalize.normalize_str(part)):
                ids += self.word_ids(word)
        _keep(self, run, ids)
        return ids

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a whole text. Where the tokenizer ignores case, runs that differ only in
        A-Z are looked up as one, unless lower case would turn them into a special token."""
        if self._lowers:
            lowered = text.lower()
            if not any(special in lowered for special in self._special_bytes):
                text = lowered
        return b"".join(map(self.__getitem__, text.split()))


class OffsetTable:
    """All token strings in one byte string, and where each begins."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"] for t in spec.get("added_tokens", [])}
        strings = [(tokens.get(i, "") + " ").encode() for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in strings])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The token strings joined by spaces, with a space at the end."""
        begins = self.offsets[ids]
        sizes = self.offsets[ids + 1] - begins
        ends = np.cumsum(sizes)
        at = np.repeat(begins - ends + sizes, sizes)
        at += np.arange(len(at))
        return self.bytes[at].tobytes()

    def decode_packed(self, packed: bytes | None) -> str:
        """The text of packed ids, taken DECODE_IDS at a time."""
        numbers = np.frombuffer(packed or b"", "<u4").astype(np.int64)
        parts = [self.decode(numbers[i:i + DECODE_IDS]) for i in range(0, len(numbers), DECODE_IDS)]
        return b"".join(parts)[:-1].decode()


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> RunEncoder:
    return RunEncoder(tokenizer_json)


@functools.lru_cache(maxsize=2)
def _table(tokenizer_json: str) -> OffsetTable:
    return OffsetTable(tokenizer_json)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encode_all(encode: Callable[[bytes], bytes], texts: pa.Array) -> list[bytes]:
    return [encode(t) if t else b"" for t in texts.cast(pa.binary()).to_pylist()]


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``n_tokens`` and ``ids`` of every whole text.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers, the form in which
    token files are read for training. Null and empty texts have none. Strings of special
    tokens inside a text become those tokens. Repeated rows are encoded each.
    """
    tokenizer_json = _read(tokenizer_path)

    def start():
        encode = _encoder(tokenizer_json).encode

        def make(texts: pa.Array) -> list[pa.Array]:
            ids = _encode_all(encode, texts)
            return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]

        return make

    return add_columns(docs, text, list(keep), T.StructType(ENCODED), start)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids: str = "ids",
               keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``decoded``: the token strings joined by spaces.

    No or null ids give an empty text.
    """
    tokenizer_json = _read(tokenizer_path)

    def start():
        table = _table(tokenizer_json)

        return lambda column: [pa.array(map(table.decode_packed, column.to_pylist()), pa.string())]

    return add_columns(encoded, ids, list(keep), T.StructType(DECODED), start)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns of ``encode_texts`` and ``decode_ids``, made in one pass over the texts."""
    tokenizer_json = _read(tokenizer_path)

    def start():
        encode, table = _encoder(tokenizer_json).encode, _table(tokenizer_json)

        def make(texts: pa.Array) -> list[pa.Array]:
            ids = _encode_all(encode, texts)
            return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(map(table.decode_packed, ids), pa.string())]

        return make

    return add_columns(docs, "text", list(keep), T.StructType(ENCODED + DECODED), start)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its packed ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(read_documents(spark, data_dir), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
