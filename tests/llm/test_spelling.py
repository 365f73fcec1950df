"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lotpulse.llm import spelling


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, []
    for word, n in counts.items():
        around = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form, form_n = (around[0][1], -around[0][0]) if around and -around[0][0] >= 2 * n else (None, None)
        forms[word] = form
        rows.append((word, form, n, len(around), form_n))
    out = set()
    for word, form, *rest in rows:
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, *rest))
    return out


def random_words(n: int) -> dict[str, int]:
    rng = random.Random(2)
    words = {"".join(rng.choices("abàÿ", k=rng.randrange(5, 9))) for _ in range(n)}
    return {w: rng.choice([3, 4, 8, 20, 50, 120, 500]) for w in sorted(words)}


@pytest.mark.parametrize("filter_words", [spelling.FILTER_WORDS, 150])
def test_groups_equal_all_pairs(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    counts = random_words(600) | {"letter": 100, "leter": 10, "lettter": 5, "lettor": 50, "中文字符a": 9, "中文字符b": 30}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    rows = spelling.group_variants(words).collect()
    assert len(rows) == len(counts)
    assert set(map(tuple, rows)) == brute_force(counts)


def test_long_chains_of_forms_end_at_the_root(spark):
    word, counts = "aaaaaaaaaaaaaaaa", {}
    for i in range(16):  # each word differs from the next one by one letter
        counts[word[:16 - i] + "b" * i] = 3 * 2 ** i
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r.root for r in spelling.group_variants(words).collect()} == {"a" + "b" * 15}


def test_words_of_odd_texts(documents):
    texts = [None, "", "12 34 \n", "Straße STRASSE straße-straße", "ÉCOLE École ecole", "abcd " * 9, "letters " * 40_000,
             "ÉCOLE ÉCOLE"]
    docs = documents([*enumerate(texts), (3, texts[3]), (None, "Straße")])
    counts = Counter(w for t in [*texts, texts[3], "Straße"] if t for w in re.findall(
        "[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t)))
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {
        (w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_empty_tables_and_clashing_columns(documents):
    assert spelling.spelling_variants(documents([])).count() == 0
    docs = documents([(1, "hello " * 9 + "helo " * 2 + "hallo " * 3)]).selectExpr("*", "1 as word", "2 as n", "3 as near")
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == {
        ("hello", None, "hello", 9, 1, None), ("hallo", "hello", "hello", 3, 1, 9)}
