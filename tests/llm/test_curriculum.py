"""Targets against repeated resharing in plain Python; the mix against its targets."""

from __future__ import annotations

import random

import pytest

from lotpulse.llm import curriculum


def expected_targets(sizes: dict, weights=(3, 1, 2), budget: float = 1.5, most: int = 2) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = budget * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        share = {s: (total - sum(fixed.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: float(most * sizes[s]) for s in above}


def mixed_rows(n: int = 3000):
    rng = random.Random(6)
    sources = ["web"] * 60 + ["books", "Code", "ümlaut", "", None] + ["news"] * 10
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.3) * 20)), rng.choice(sources)) for i in range(n)]
    return rows + rows[:5] + [(-1, None, "web"), (-2, "", None), (None, "no id here", "web"), (-3, None, "empty source")]


def test_targets_sizes_and_taken_words(documents, words):
    rows = mixed_rows()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(words(text))
    want = expected_targets(sizes)
    got = curriculum.plan_mixture(documents(rows)).collect()
    assert len(got) == len(rows)
    taken: dict = {}
    for r in got:
        assert r.size == len(words(r.text)) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.taken == r.size * len(r.positions) <= 2 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    largest = max(len(words(t)) for _, t, _ in rows)
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest


def test_reruns_and_other_partitions_agree(documents):
    rows = mixed_rows(800)
    plans = [sorted(map(str, curriculum.plan_mixture(documents(rows, parts)).select("doc_id", "taken", "positions").collect()))
             for parts in (1, 7)]
    assert plans[0] == plans[1]


def test_mix_follows_the_weight_schedule(documents):
    """Early sources are used more in the first half of the run, late ones in the second."""
    rows = [(i, "w " * 50, "ab"[i % 2]) for i in range(2000)]
    mix = [r.source for r in curriculum.mix_documents(documents(rows)).collect()]
    half = len(mix) // 2
    assert mix[:half].count("a") > 1.3 * mix[half:].count("a")
    assert mix[:half].count("b") < mix[half:].count("b") / 1.3


def test_empty_table_and_clashing_columns(documents):
    assert curriculum.mix_documents(documents([])).count() == 0
    docs = documents([(1, "a b", "x"), (2, "c d", "x")]).selectExpr("*", "1 as size", "2 as target", "3 as slope", "4 as positions")
    mixed = curriculum.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {(r.size, r.target, r.slope, r.positions) for r in mixed.collect()} == {(1, 2, 3, 4)}
