"""Removal of repeated windows against plain Python, on made-up texts with planted passages."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lotpulse.llm import repeated_spans


def expected(texts: list[str | None], words, window: int) -> list[tuple[int, int, str]]:
    split = [words(t) for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def planted_texts() -> list[str | None]:
    rng = random.Random(3)
    fresh = lambda n: " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(n))
    passage, just, short = fresh(60), fresh(35), fresh(34)
    whole = fresh(80)
    return [None, "", "  ", fresh(10), whole, whole, whole + " more", f"{fresh(20)} {passage} {fresh(50)}",
            f"{passage} {fresh(5)}", f"{fresh(3)}\n{just}\t{fresh(3)}", f"{just}", f"{fresh(9)} {short}", f"{short} {fresh(9)}",
            "same " * 400, f"{passage} {fresh(7)} {passage}", fresh(20_000), "é中 " * 35, "é中 " * 34]


@pytest.mark.parametrize("bits", [8, 20])  # in the small sketch nearly every cell is shared
def test_removes_what_plain_python_removes(documents, words, bits):
    texts = planted_texts()
    docs = documents(list(enumerate(texts)))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in repeated_spans.remove_repeats(docs, bits=bits).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, words, repeated_spans.WINDOW)


def test_whole_table(small_documents, words):
    rows = small_documents.select("doc_id", "text").collect()
    want = expected([r.text for r in rows], words, repeated_spans.WINDOW)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in repeated_spans.remove_repeats(small_documents, bits=20).collect()}
    assert [got[r.doc_id] for r in rows] == want
    assert sum(w[1] for w in want) > 0


def test_empty_table_and_clashing_columns(documents):
    assert repeated_spans.remove_repeats(documents([]), bits=10).count() == 0
    docs = documents([(1, "a b")]).selectExpr("*", "5 as key", "6 as hash", "'x' as starts", "9 as n_words")
    row = repeated_spans.remove_repeats(docs, keep=("doc_id", "key", "hash", "starts", "n_words"), bits=10).first()
    assert (row.key, row.hash, row.starts, row.n_words, row.kept_text) == (5, 6, "x", 2, "a b")


def test_sketch_never_underestimates(documents, words):
    """Every window that occurs twice is estimated at two or more, however small the sketch."""
    texts = planted_texts()
    bitmap = repeated_spans.build_sketch(documents(list(enumerate(texts))), bits=12)
    import pyarrow as pa
    from lotpulse.llm import words as W
    counts = Counter(tuple(w[i:i + 35]) for w in map(words, texts) for i in range(len(w) - 34))
    for text in texts:
        for _, _, data, bounds in W.text_slices(pa.array([text], pa.string())):
            hashes, firsts = W.part_hashes(data, bounds)
            starts, anchors = repeated_spans.window_anchors(hashes, W.rows_of(firsts), 35, 8)
            hit = repeated_spans._estimated_repeats(bitmap, anchors, 12)
            w = words(text)
            assert all(hit[np.array([counts[tuple(w[s:s + 35])] > 1 for s in starts], bool)])
