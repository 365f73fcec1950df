"""The similarity join against all pairs in plain Python, and components against union-find."""

from __future__ import annotations

import random
import re

import pytest

from lotpulse.llm import components, similar_documents


def shingles(text: str | None, k: int = 4) -> set:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def smallest_linked(sets: list[tuple[int, set]], percent: int) -> list[int]:
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    lowest = {}
    for i, (key, _) in enumerate(sets):
        lowest[find(i)] = min(key, lowest.get(find(i), key))
    return [lowest[find(i)] for i in range(len(sets))]


def check(docs, percent: int = similar_documents.PERCENT):
    rows = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    sets = [(i, shingles(t)) for i, t in rows]
    want = sorted((i, len(s), c) for (i, s), c in zip(sets, smallest_linked(sets, percent)))
    got = sorted(tuple(r) for r in similar_documents.similar_documents(docs, percent=percent).collect())
    assert got == want
    return want


def made_up_texts() -> list[str | None]:
    """Families of texts that differ by single words, near the threshold on both sides."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts: list[str | None] = [None, "", " \n", "a", "A", "a b", "a b c", "A B c", "a b c d", "a b c d e", "same same same same same"]
    for length in (5, 12, 30, 60, 200, 900):
        base = rng.choices(vocabulary, k=length)
        texts += [" ".join(base)] * 2
        for changes in (1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if changes == 2 else "  ".join(copy))
    licence = rng.choices(vocabulary, k=40)  # a passage that many unlike texts share
    texts += [" ".join(rng.choices(vocabulary, k=60) + licence) for _ in range(60)]
    chain = rng.choices(vocabulary, k=100)
    for i in range(12):  # neighbours are similar, the ends are not
        texts.append(" ".join(chain))
        chain[i * 8] = f"changed{i}"
    return texts


@pytest.mark.parametrize("percent", [85, 80])
def test_links_are_those_of_all_pairs(documents, percent):
    texts = made_up_texts()
    want = check(documents([(1000 - 3 * i, t) for i, t in enumerate(texts)]), percent)
    assert len({c for _, _, c in want}) < len(want) - 20


def test_whole_table(small_documents):
    check(small_documents)


def test_repeated_rows_and_null_keys(documents):
    docs = documents([(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "x"), (3, None), (3, "A b c d e")])
    got = sorted((tuple(r) for r in similar_documents.similar_documents(docs).collect()), key=str)
    assert got == sorted([(5, 2, 3), (5, 2, 3), (None, 2, 3), (None, 1, None), (3, 0, 3), (3, 2, 3)], key=str)


def test_empty_table(documents):
    assert similar_documents.similar_documents(documents([])).count() == 0


def test_keeps_one_of_each_group(documents):
    long = " ".join(f"w{i}" for i in range(100))
    docs = documents([(7, long), (4, long + " end"), (9, "alone"), (10, None), (11, None), (4, long + " end")])
    kept = similar_documents.keep_one_of_each(docs.selectExpr("*", "1 as token", "2 as node", "3 as component_id"))
    assert sorted(r.doc_id for r in kept.collect()) == [4, 9, 10, 11]


def test_different_texts_under_one_key_stay(documents):
    long = " ".join(f"w{i}" for i in range(100))
    docs = documents([(1, long), (1, "another text"), (None, long + " end"), (None, "no key"), (None, "no key"), (2, None)])
    kept = similar_documents.keep_one_of_each(docs, k=5, percent=80)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, long), (1, "another text"), (None, "no key"), (2, None)}
    assert kept.count() == 4


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400 + i, 401 + i) for i in range(60)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {n: c for n, c in root.items() if any(
        a != b and n in (a, b) for a, b in links)}
