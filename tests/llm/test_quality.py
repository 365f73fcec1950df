"""Quality rules against plain Python, and the likelihood ratio on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from lotpulse.llm import quality

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))


ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a\na\na", "a\n\na\n \n \n", "x\n x\nx", "one two three one two three", "a a a a a",
    "é中\U0001f600 café x", "## $ |x|\n## $ |x|\n", "tab\tand\x0bothers\x0chere\r\nend\r\nend",
    "word " * 5000, "\n".join(["same line here"] * 60), "last line\nlast line", "\na\n\na",
]


def test_statistics_match_plain_python(documents, spark):
    docs = documents(list(enumerate(ODD_TEXTS)) + [(3, "repeated id")])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.fit_ratio_model(docs, labels)
    rows = quality.judge_quality(docs, model, keep=("doc_id", "text")).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        want = expected_statistics(row.text)
        assert tuple(row[c] for c in STATS) == want, row.text
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert row.base_failed == failed
        assert row.kept == (not failed)  # no trusted documents: the ratio rejects nothing


def test_statistics_of_whole_table(small_documents, spark):
    model = quality.RatioModel(quality.np.zeros(16), 0.0)
    for row in quality.judge_quality(small_documents, model, keep=("doc_id", "text")).collect():
        assert tuple(row[c] for c in STATS) == expected_statistics(row.text), row.doc_id


def test_ratio_separates_held_out_texts(documents, spark):
    """Texts are made up from two vocabularies; labels cover only some of the good ones."""
    rng = random.Random(5)
    good, bad = ([f"{kind}{i}" for i in range(300)] for kind in ("good", "bad"))
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=200))) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(80)] + [(1, 1, None), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(rows)
    model = quality.fit_ratio_model(docs, labels)
    kept = {r.doc_id for r in quality.judge_quality(docs, model).where("kept").collect()}
    assert kept == {i for i in range(200) if i % 2}
    stage = quality.keep_good(docs, model)
    assert stage.columns == docs.columns
    assert {r.doc_id for r in stage.collect()} == kept


def test_empty_table_and_clashing_columns(documents, spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    empty = documents([])
    assert quality.judge_quality(empty, quality.fit_ratio_model(empty, labels)).count() == 0
    docs = documents([(1, "some words here")]).selectExpr("*", "7 as n_words", "'x' as kept", "1 as raw")
    got = quality.judge_quality(docs, quality.fit_ratio_model(docs, labels), keep=("doc_id", "n_words", "raw")).first()
    assert (got.n_words, got.raw, got.kept) == (3, 1, False)
