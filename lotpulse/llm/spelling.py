"""Group the spelling variants of a corpus's words around their commonest form.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Every word generates its edits as numbers only: the hash of an edited word follows from the
word's own hash, without making the text. The numbers are looked up in Bloom filters of the
vocabulary, one for each word length, in blocks of 64 bits. Only edits that a filter knows
become text and are shuffled to the vocabulary, where an exact join removes the false ones.

Each pair is generated once: by its longer word, or by the one whose replaced character comes
first. Filters are broadcast in lots of at most FILTER_WORDS blocks, so a large vocabulary is
probed in several passes instead of through crowded filters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrow_rows import row_slices
from lotpulse.llm.staging import stage
from lotpulse.llm.words import mix

#: Runs of Latin letters, with the accented ones.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form is at least this many times as common as its variant.
FORM_FACTOR = 2

#: Most 64-bit blocks broadcast at once (64 MB); a filter has a block for every two words.
FILTER_WORDS = 1 << 23
WORDS_A_BLOCK = 2
BITS_A_WORD = 5
HELD_WORDS = 1 << 18
PROBED = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def count_words(docs: DataFrame, text: str = "text", pattern: str = LETTERS, least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each word occurs in all texts, with A-Z in lower case.

    Words are the matches of ``pattern`` with at least ``least_length`` characters and
    ``least_count`` occurrences. Null and empty texts have none; repeated rows count each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = regex.compile(pattern), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for part in row_slices(batch, 0):
                for value in part.column(0).cast(pa.binary()).to_pylist():
                    if value:  # bytes have no case but that of A-Z
                        held.update(words.findall(value.lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    return (docs.select(text).mapInArrow(run, "word string, n long").where(F.length("word") >= least_length)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def code_points(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length: the places of its words, and their code points as a matrix."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, values[starts[at][:, None] + np.arange(length)]


def _powers(n: int) -> np.ndarray:
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(points: np.ndarray) -> np.ndarray:
    """The sum of each word's code points times powers of an odd base."""
    return (points * _powers(points.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def places_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter, and the bits that it sets there."""
    mixed = mix(hashes)
    place = ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS_A_WORD):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return place.astype(np.int64), bits


class FilterLot:
    """Bloom filters of some word lengths, side by side in one array of 64-bit blocks."""

    def __init__(self, words: DataFrame, blocks: dict[int, int]):
        ends = np.cumsum([0, *blocks.values()])
        self.spans = {length: (int(first), n) for (length, n), first in zip(blocks.items(), ends)}
        spans = self.spans

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, points in code_points(batch.column(0)):
                    first, n = spans[points.shape[1]]
                    places, bits = places_and_bits(word_hashes(points), n)
                    yield pa.RecordBatch.from_arrays([pa.array(places + first), pa.array(bits.view(np.int64))],
                                                     ["place", "bits"])

        filled = (words.where(F.length("word").isin(list(blocks))).select("word").mapInArrow(fill, "place long, bits long")
                  .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
        self.blocks = np.zeros(int(ends[-1]), np.uint64)
        self.blocks[filled["place"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)

    def knows(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Whether words of this length with these hashes may be in the vocabulary."""
        first, n = self.spans[length]
        places, bits = places_and_bits(hashes, n)
        return self.blocks[places + first] & bits == bits


def filter_lots(counts: dict[int, int]) -> list[dict[int, int]]:
    """Blocks for each word length, in lots that are small enough to be broadcast.

    Only a single length with more than ``FILTER_WORDS * WORDS_A_BLOCK`` words gets fewer
    blocks than its share; more false edits then reach the exact join.
    """
    lots: list[dict[int, int]] = []
    for length, n in sorted(counts.items()):
        blocks = min(FILTER_WORDS, 1 + n // WORDS_A_BLOCK)
        if not lots or sum(lots[-1].values()) + blocks > FILTER_WORDS:
            lots.append({})
        lots[-1][length] = blocks
    return lots


def known_edits(points: np.ndarray, alphabet: np.ndarray, filters: FilterLot) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, edited code points) of the edits of equally long words that the filters know.

    Edits are all deletions, and replacements by a later character of the alphabet. Of equal
    neighbours only the first is deleted, because deleting the others gives the same word.
    """
    n, length = points.shape
    powers, whole = _powers(length), word_hashes(points)
    before = np.zeros(n, np.uint64)
    for i in range(length):
        own = points[:, i].astype(np.uint64) * powers[i]
        if length - 1 in filters.spans:
            new = np.flatnonzero(points[:, i] != points[:, i - 1]) if i else np.arange(n)
            after = (whole - before - own)[new] * np.uint64(_INVERSE)
            hit = new[filters.knows(length - 1, before[new] + after)]
            if len(hit):
                yield hit, np.delete(points[hit], i, axis=1)
        if length in filters.spans:
            rows, letters = np.nonzero(alphabet[None, :] > points[:, i, None])
            hashes = (whole - own)[rows] + alphabet[letters].astype(np.uint64) * powers[i]
            hit = filters.knows(length, hashes)
            if hit.any():
                edited = points[rows[hit]]
                edited[:, i] = alphabet[letters[hit]]
                yield rows[hit], edited
        before = before + own


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of near words in (word, n).

    The words must be distinct and not null.
    """
    spark = vocabulary.sparkSession
    counts = {r["length"]: r["n"] for r in vocabulary.groupBy(F.length("word").alias("length"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint32)
    found = []
    for blocks in filter_lots(counts):
        shared = spark.sparkContext.broadcast(FilterLot(vocabulary, blocks))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, points in code_points(batch.column(0)):
                    step = max(1, PROBED // len(alphabet))
                    for first in range(0, len(at), step):
                        for rows, edited in known_edits(points[first:first + step], alphabet, shared.value):
                            text = edited.astype("<u4").tobytes().decode("utf-32-le")
                            size = edited.shape[1]
                            same = batch.take(pa.array(at[first + rows]))
                            yield pa.RecordBatch.from_arrays(
                                [*same.columns, pa.array([text[i:i + size] for i in range(0, len(text), size)])],
                                ["word", "n", "near"])

        probing = vocabulary.where(F.length("word").isin(sorted({n + more for n in blocks for more in (0, 1)})))
        found.append(stage(probing.select("word", "n").mapInArrow(probe, "word string, n long, near string"), "edits"))
        shared.unpersist()
    if not found:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    pairs = reduce(DataFrame.unionByName, found).join(
        vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return (pairs.withColumn("pair", F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))
        .select("pair.*"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word on the way from each word of (word, form, n, form_n) to its form.

    A form is at least FORM_FACTOR times as common, so a way has at most as many steps as the
    largest count has doublings. Every round doubles the reach of all words.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, FORM_FACTOR)))
    roots = stage(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stage(roots.join(further, "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of (word, n).

    ``form`` is the commonest near word, the smallest of equals, if it is at least FORM_FACTOR
    times as common as the word; else null. ``root`` is where following forms ends, the word
    itself if it has none. ``n_near`` counts all near words. Words are distinct and not null.
    """
    vocabulary = stage(vocabulary.select("word", "n"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    common = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    forms = stage(vocabulary.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n")), "forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts, each with its commoner form, as in ``group_variants``."""
    return group_variants(count_words(docs, text))
