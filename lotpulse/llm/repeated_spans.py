"""Remove word sequences that occur more than once in the corpus.

A window is ``WINDOW`` consecutive words. The first pass feeds a count-min sketch: each task
counts into its own sketch and the sketches are added up cell by cell. A window is counted
by its anchor, the smallest hash among its shorter word groups, so neighbouring windows
share a count. Equal windows have equal anchors at different places; a window's estimate can
therefore be too high, never too low. The second pass takes only windows with an estimate of
two or more and groups them exactly, by 96-bit hashes, and a third removes what they cover.

The merged sketch has a fixed size, SKETCH_BITS bits per row, however large the corpus is.
A sketch too small for the corpus lets more windows through to the exact pass, which costs
time but changes no result; about one cell per five words keeps it selective.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm import words as W
from lotpulse.llm.arrow_rows import read_documents
from lotpulse.llm.staging import in_bitmap, key_bitmap, stage

WINDOW = 35
ANCHOR_WORDS = 8
SKETCH_ROWS = 2
SKETCH_BITS = 28
TOUCHED_BITS = 28
FLUSH = 1 << 21
HELD = 1 << 19
PLACES = 64
WINDOW_COLUMNS = ["hash", "tail", "key", "starts"]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours, by doubling."""
    if len(values) < width:
        return values[:0]
    reach, found = 1, values
    while 2 * reach <= width:
        found = pick(found[:-reach], found[reach:])
        reach *= 2
    rest = width - reach
    return pick(found[:len(found) - rest], found[rest:]) if rest else found


def window_anchors(words: np.ndarray, rows: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows inside one row, and the anchor of each."""
    starts = np.flatnonzero(W.inside(rows, window))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    return starts, _sliding(W.gram_hashes(words, size), window - size + 1, np.minimum)[starts]


def anchor_values(words: np.ndarray, rows: np.ndarray, window: int, size: int) -> np.ndarray:
    """The anchor hash at every place that is the anchor of some window."""
    starts, anchors = window_anchors(words, rows, window, size)
    if not len(starts):
        return anchors
    groups, span = W.gram_hashes(words, size), window - size + 1
    at = np.zeros(len(groups) + span - 1, np.uint64)
    at[starts + span - 1] = anchors  # a group is an anchor if a window that holds it has its value
    return groups[_sliding(at, span, np.maximum) == groups]


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (W.mix(anchors + np.uint64(row * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(64 - bits)).astype(np.int64)


def _count_anchors(window: int, size: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def sketch() -> pa.RecordBatch:
            anchors = np.concatenate(held)
            rows, cells, counts = [], [], []
            for row in range(SKETCH_ROWS):
                found, times = np.unique(_cells(anchors, row, bits), return_counts=True)
                rows.append(np.full(len(found), row, np.int32))
                cells.append(found)
                counts.append(np.minimum(times, 2).astype(np.int32))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (rows, cells, counts)],
                                              ["row", "cell", "n"])

        for batch in batches:
            for _, _, data, bounds in W.text_slices(batch.column(0)):
                words, firsts = W.part_hashes(data, bounds)
                held.append(anchor_values(words, W.rows_of(firsts), window, size))
                total += len(held[-1])
                if total >= FLUSH:
                    yield sketch()
                    held, total = [], 0
        if total:
            yield sketch()

    return run


def build_sketch(docs: DataFrame, text: str = "text", window: int = WINDOW, size: int = ANCHOR_WORDS,
                 bits: int = SKETCH_BITS) -> np.ndarray:
    """Bitmaps of the merged sketch's cells with a count of two or more, one per sketch row.

    The driver gets at most SKETCH_ROWS * 2**bits / 8 bytes, as 64-bit words with a bit set.
    """
    counted = docs.select(text).mapInArrow(_count_anchors(window, size, bits), "row int, cell long, n int")
    place = F.shiftright("cell", 6).cast("int")
    full = (counted.groupBy("row", "cell").agg(F.sum("n").alias("n")).where("n >= 2")
            .groupBy("row", place.alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(cell & 63))")).alias("bits")).toArrow())
    bitmap = np.zeros((SKETCH_ROWS, 1 << (bits - 6)), np.uint64)
    bitmap[full["row"].to_numpy(), full["place"].to_numpy()] = full["bits"].to_numpy().view(np.uint64)
    return bitmap


def _estimated_repeats(bitmap: np.ndarray, anchors: np.ndarray, bits: int) -> np.ndarray:
    hit = np.ones(len(anchors), bool)
    for row in range(SKETCH_ROWS):
        cells = _cells(anchors, row, bits)
        hit &= (bitmap[row][cells >> 6] >> (cells & 63).astype(np.uint64)) & np.uint64(1) > 0
    return hit


def _copies(hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows a lot holds more than once, and which of them are not the first."""
    order = np.argsort(hashes, kind="stable")
    same = (hashes[order][1:] == hashes[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    known, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    known[order[:-1][same]] = True
    return known | later, later


def _candidates(shared_bitmap, window: int, size: int, bits: int):
    """Rows (hash, tail, key, starts) of all windows with an estimate of two or more.

    ``tail`` holds 31 more bits of hash, one that says that the window is known to repeat,
    and its start in 32 bits. ``key`` is the digest of the whole text. Windows are sent in
    lots of about HELD. Of those that a lot holds more than once only the first is sent so, for
    other tasks to find it. The others are known to repeat: they go packed, one row for each
    text with its ``starts``. A window that a large part of all texts share thus sends one
    row a lot.
    """

    def rows(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        hashes, checks, keys, starts = (np.concatenate(c) for c in zip(*found))
        known, later = _copies(hashes, checks)
        tails = ((checks << np.uint64(33)) | (known.astype(np.uint64) << np.uint64(32)) | starts)[~later]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[~later].view(np.int64)), pa.array(tails.view(np.int64)), pa.array(keys[~later]),
             pa.nulls(len(tails), pa.binary())], WINDOW_COLUMNS)
        if later.any():
            packed = _by_text([(keys[later], starts[later])])
            # Lots send a text that is copied everywhere to different tasks.
            places = W.mix(packed.column(0).to_numpy().view(np.uint64) + hashes[0] % np.uint64(PLACES))
            yield pa.RecordBatch.from_arrays(
                [pa.array(places.view(np.int64)), pa.array(np.zeros(len(places), np.int64)), *packed.columns],
                WINDOW_COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, found, total = shared_bitmap.value, [], 0
        for batch in batches:
            text_keys = batch.column(1).to_numpy(zero_copy_only=False)
            for first, after, data, bounds in W.text_slices(batch.column(0)):
                words, firsts = W.part_hashes(data, bounds)
                texts = W.rows_of(firsts)
                starts, anchors = window_anchors(words, texts, window, size)
                starts = starts[_estimated_repeats(bitmap, anchors, bits)]
                if len(starts):
                    found.append((W.gram_hashes(words, window)[starts],
                                  W.gram_hashes(words, window, other=True)[starts] >> np.uint64(33),
                                  text_keys[first:after][texts[starts]],
                                  (starts - firsts[texts[starts]]).astype(np.uint64)))
                    total += len(starts)
                if total >= HELD:
                    yield from rows(found)
                    found, total = [], 0
        if found:
            yield from rows(found)

    return run


def _distinct(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text key and window start, in order."""
    keys, starts = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1])
    return keys[new], starts[new]


def _by_text(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Distinct window starts of each text, packed as the steps between them."""
    keys, starts = _distinct(found)
    cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    steps = starts.astype("<u4")
    steps[1:] -= steps[:-1].copy()
    steps[cuts] = starts[cuts]
    parts = [p.tobytes() for p in np.split(steps, cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(keys[cuts]), pa.array(parts, pa.binary())], ["key", "starts"])


def _unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.int64)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by hash and tail, a row (key, start) for each repeated one.

    The windows of a text lie in many partitions, so gathering them by text here would save
    rows only in a small corpus. A window repeats if it is known to, or equals a neighbour.
    The last window of a batch waits for the next batch. Packed starts are known repeats and
    join the others.
    """

    def rows_found() -> pa.RecordBatch:
        keys, starts = _distinct(found)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(starts.astype(np.int32))], ["key", "start"])

    found, total = [], 0
    last, last_hit = np.zeros((3, 0), np.int64), False
    for batch in batches:
        packed = batch.filter(batch.column(3).is_valid())
        for key, steps in zip(packed.column(2).to_pylist(), packed.column(3).to_pylist()):
            starts = _unpacked(steps)
            found.append((np.full(len(starts), key, np.int64), starts))
            total += len(starts)
            if total >= FLUSH:
                yield rows_found()
                found, total = [], 0
        batch = batch.filter(batch.column(3).is_null())
        if not batch.num_rows:
            continue
        rows = np.concatenate([last, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:3]])], axis=1)
        hashes, tails, keys = rows
        same = (hashes[1:] == hashes[:-1]) & ((tails[1:] >> 33) == (tails[:-1] >> 33))
        hit = (tails >> 32) & 1 == 1
        hit[0] |= last_hit
        hit[1:] |= same
        hit[:-1] |= same
        last, last_hit = rows[:, -1:].copy(), bool(hit[-1])
        hit[-1] = False
        found.append((keys[hit], tails[hit] & 0xFFFFFFFF))
        total += len(found[-1][0])
        if total >= FLUSH:
            yield rows_found()
            found, total = [], 0
    if last_hit:
        found.append((last[2], last[1] & 0xFFFFFFFF))
        total += 1
    if total:
        yield rows_found()


def remove_repeats(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                   window: int = WINDOW, size: int = ANCHOR_WORDS, bits: int = SKETCH_BITS) -> DataFrame:
    """The ``keep`` columns with ``n_words``, ``n_removed`` and the ``kept_text`` of each row.

    Every word covered by a window that also starts anywhere else, in the same text or in
    another, is removed; the others are joined by one space. Repeated rows are copies of each
    other, so both lose their repeated windows. Null and empty texts have no words.
    """
    spark = docs.sparkSession
    shared_bitmap = spark.sparkContext.broadcast(build_sketch(docs, text, window, size, bits))
    key = F.xxhash64(text)
    starts = stage(
        docs.select(F.col(text), key.alias("key"))
        .mapInArrow(_candidates(shared_bitmap, window, size, bits), "hash long, tail long, key long, starts binary")
        .repartition("hash").sortWithinPartitions("hash", "tail", "key")
        .mapInArrow(_repeated, "key long, start int").withColumnRenamed("key", "_key")
        .repartition("_key").groupBy("_key").agg(F.collect_list("start").alias("_starts")), "repeated_windows")
    shared_bitmap.unpersist()

    # Only texts with a repeated window meet their starts; the others stay where they are.
    touched = spark.sparkContext.broadcast(key_bitmap(starts, F.col("_key"), TOUCHED_BITS))

    def chosen(wanted: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hit = in_bitmap(touched.value, batch.column(batch.num_columns - 1).to_numpy())
                if (hit == wanted).any():
                    yield batch.filter(pa.array(hit == wanted))

        return run

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for raw, found in zip(batch.column(len(keep)).cast(pa.binary()).to_pylist(), batch.column(len(keep) + 1)):
                words = (raw or b"").split()
                counts.append(len(words))
                if found.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(found.values.to_numpy())
                    edges[at] += 1
                    edges[at + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                [*keep, "n_words", "n_removed", "kept_text"])

    keep = tuple(c for c in keep if c not in ("n_words", "n_removed", "kept_text"))
    result = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    result += "n_words long, n_removed long, kept_text string"
    rows = docs.select(*keep, F.col(text).alias("_text"), F.lit(None).cast("array<int>").alias("_none"), key.alias("_text_key"))
    found = rows.drop("_none")
    found = (found.mapInArrow(chosen(True), found.schema).join(starts, F.col("_text_key") == F.col("_key"), "left")
             .select(*keep, "_text", "_starts"))
    return found.mapInArrow(cut, result).union(rows.mapInArrow(lambda batches: cut(chosen(False)(batches)), result))


def document_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat elsewhere, and a digest of the others."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
