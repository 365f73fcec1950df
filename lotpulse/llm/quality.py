"""Quality rules: text statistics, and a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into a fixed number of buckets. Bucket counts over all
documents give the raw-corpus distribution, counts over trusted documents (labelled good
and not toxic) the target distribution. Both get the same number of expected counts, so a
bucket that was hardly seen has a ratio near 1. A document's score is the mean, over its
words and word pairs, of log(target probability / raw probability). The score of every
document is held against one threshold, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.llm import words as W
from lotpulse.llm.arrow_rows import add_columns, read_documents

BUCKETS = 1 << 16
TRUSTED_ROWS = 50_000
SMOOTHING = 20.0
THRESHOLD = -0.15
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

STATISTICS = T.StructType([T.StructField(c, T.LongType()) for c in
                           ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: Bytes that begin a character of a word: no white space, no UTF-8 continuation.
_IS_CHARACTER = (W.WORD_CODES != 0) & ((np.arange(256) & 0xC0) != 0x80)


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys with their rows: whether the row has the key more than once, and whether an
    entry is such a repeat other than the first."""
    keys = keys ^ W.mix(rows.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def text_statistics(data: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
    """The STATISTICS of every row of a slice, from its bytes and its words' hashes."""
    rows = W.rows_of(firsts)
    triples, whole = W.gram_hashes(hashes, 3), W.inside(rows, 3)
    at = np.flatnonzero(whole)
    again, _ = _repeats(triples[at], rows[at])
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at[again] + k] = True

    lines, line_firsts = W.part_hashes(data, bounds, W.LINE_CODES)
    line_rows = W.rows_of(line_firsts)
    _, later = _repeats(lines, line_rows)
    if later.any():
        ends = np.flatnonzero(data == 10)
        later &= _with_word(data, bounds, ends, len(lines))
    return [np.diff(firsts), W.per_row(_IS_CHARACTER[data], bounds), W.per_row(_IS_SYMBOL[data], bounds),
            W.per_row(later, line_firsts), W.per_row(covered, firsts)]


def _with_word(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray, n_lines: int) -> np.ndarray:
    """Whether each non-empty line of the slice holds a word."""
    edges = np.union1d(np.union1d(breaks, breaks + 1), bounds)
    edges = edges[edges < len(data)]
    full = data[edges] != 10
    solid = np.add.reduceat(_IS_CHARACTER[data].astype(np.int64), edges)[full] > 0
    if len(solid) != n_lines:
        raise AssertionError("lines were cut in two ways")
    return solid


def gram_buckets(hashes: np.ndarray, firsts: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, then of all word pairs of a row, with the row of each."""
    rows = W.rows_of(firsts)
    paired = np.flatnonzero(W.inside(rows, 2))
    grams = np.concatenate([hashes, W.gram_hashes(hashes, 2)[paired]])
    return (grams % np.uint64(buckets)).astype(np.int64), np.concatenate([rows, rows[paired]])


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of each bucket, and the lowest mean ratio of a kept document."""

    ratios: np.ndarray
    threshold: float

    def scores(self, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Mean log ratio per row; 0 for a row without words."""
        n = len(firsts) - 1
        buckets, rows = gram_buckets(hashes, firsts, len(self.ratios))
        counts = np.bincount(rows, minlength=n)
        return np.bincount(rows, self.ratios[buckets], minlength=n) / np.maximum(counts, 1)


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_ROWS) -> DataFrame:
    """Ids labelled good and not toxic by every row on them: at most ``limit``, by hash order."""
    return (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.min("quality").alias("_good"), F.max("toxic").alias("_toxic"))
            .where("_good = 1 and coalesce(_toxic, 0) = 0")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
            .select(F.col("doc_id").alias("_trusted_id")))


def fit_ratio_model(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS,
                    threshold: float = THRESHOLD, trusted_rows: int = TRUSTED_ROWS) -> RatioModel:
    """Count n-grams of all documents, and of the trusted ones, in one pass over the texts.

    ``trusted_rows`` bounds the labelled documents used, and with it the table that is sent
    to every task. What reaches the driver is one pair of counts per bucket. Without trusted
    documents all ratios are 0 and every document passes.
    """
    marked = (docs.select("doc_id", "text")
              .join(F.broadcast(trusted_ids(labels, trusted_rows)), F.col("doc_id") == F.col("_trusted_id"), "left")
              .select("text", F.col("_trusted_id").isNotNull().alias("trusted")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, buckets), np.int64)
        for batch in batches:
            trusted = batch.column(1).to_numpy(zero_copy_only=False)
            for first, after, data, bounds in W.text_slices(batch.column(0)):
                found, rows = gram_buckets(*W.part_hashes(data, bounds, W.LOWER_CODES), buckets)
                totals[0] += np.bincount(found, minlength=buckets)
                totals[1] += np.bincount(found[trusted[first:after][rows]], minlength=buckets)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         ["bucket", "raw", "target"])

    counts = (marked.mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(buckets), np.zeros(buckets)
    raw[counts["bucket"]] = counts["raw"]
    target[counts["bucket"]] = counts["target"]
    if not target.any():
        return RatioModel(np.zeros(buckets), threshold)
    share = target.sum() / raw.sum()
    return RatioModel(np.log((target / share + SMOOTHING) / (raw + SMOOTHING)), threshold)


def _judge(model: RatioModel) -> Callable[[pa.Array], list[pa.Array]]:
    """Statistics, score and verdicts of an array of texts."""

    def judge(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for _, _, data, bounds in W.text_slices(texts):
            hashes, firsts = W.part_hashes(data, bounds)
            lowered = W.part_hashes(data, bounds, W.LOWER_CODES)[0]
            parts.append([*text_statistics(data, bounds, hashes, firsts), model.scores(lowered, firsts)])
        *stats, scores = (np.concatenate(column) for column in zip(*parts))
        failed = (stats[0] < MIN_WORDS) | (100 * stats[4] > MAX_REPEAT_PERCENT * stats[0])
        return [pa.array(c) for c in (*stats, failed, ~failed & (scores >= model.threshold), scores)]

    return judge


def judge_quality(docs: DataFrame, model: RatioModel, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with the statistics, ``base_failed``, ``kept`` and ``score``.

    Null texts count as empty and fail for want of words. Equal texts get equal verdicts.
    """
    new = T.StructType(STATISTICS.fields + [T.StructField("base_failed", T.BooleanType()),
                                            T.StructField("kept", T.BooleanType()),
                                            T.StructField("score", T.DoubleType())])
    return add_columns(docs, text, list(keep), new, lambda: _judge(model))


def keep_good(docs: DataFrame, model: RatioModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_quality`` keeps."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(model)
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(judge(batch.column(place))[-2])

    return docs.mapInArrow(run, docs.schema)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (spark.read.schema("doc_id long, quality int, toxic int")
            .parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_documents(spark, data_dir)
    return judge_quality(docs, fit_ratio_model(docs, read_labels(spark, data_dir)))
