"""Mined negatives against brute force over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lotpulse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in usable
                        if i != anchor and len(v) == len(vector))
        for positive, own in [(i, -s) for s, i, other in scored if other == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 80 * own <= -100 * s <= 100 * own][:5]
            out += [(anchor, positive, rank, i, own, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def clustered(n: int, size: int, groups: int, spread: float, seed: int = 5) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(groups, size))
    picked = rng.integers(0, groups, n)
    vectors = (centers[picked] + spread * rng.normal(size=(n, size))).astype(np.float32)
    labels = np.where(rng.random(n) < 0.2, (picked + 1) % groups, picked)
    return [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]


def mine(spark, rows: list[tuple], every: int) -> list[tuple]:
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.hard_negatives(vectors, vectors.where(f"vec_id % {every} = 0")).collect()))


def test_odd_rows_ties_and_copies(spark):
    rows = clustered(150, 4, 3, 0.3)
    rows += [(200 + i, rows[0][1], i % 3) for i in range(20)]  # equal vectors under all labels
    rows += [(300, None, 1), (301, [], 1), (302, [None, 1.0, 1.0, 1.0], 1), (303, [float("nan")] * 4, 1),
             (304, [float("inf")] * 4, 1), (305, rows[1][1], None), (None, rows[1][1], 1), (306, [0.0] * 4, 1),
             (308, [1.0, 2.0], 1), (310, [1.0, 2.0], 1), (312, [1.0, 1.9], 2)]
    got = mine(spark, rows, 2)
    assert got == brute_force(rows, set(range(0, 400, 2)))
    assert any(anchor == 308 for anchor, *_ in got)


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_many_cells_shards_and_blocks(spark, monkeypatch, spread):
    for name, value in [("SHARD_ROWS", 150), ("ANCHOR_ROWS", 40), ("LEAF_ROWS", 8), ("FANOUT", 4)]:
        monkeypatch.setattr(hard_negatives, name, value)
    rows = clustered(1500, 8, 6, spread)
    assert mine(spark, rows, 20) == brute_force(rows, set(range(0, 1500, 20)))


def test_near_groups_leave_most_nodes_closed():
    rows = clustered(20_000, 16, 40, 0.05)
    ids, vectors = np.arange(len(rows)), np.floor(256 * np.array([v for _, v, _ in rows]))
    tree = hard_negatives.CoverTree(ids, vectors)
    opened = []

    class Rows(np.ndarray):
        def __getitem__(self, part):
            opened.append(part.stop - part.start)
            return np.asarray(self)[part]

    tree._vectors = tree._vectors.view(Rows)
    bounds = tree.bounds(vectors[:50])
    for i in range(50):
        best = list(tree.search(i, vectors[i], [-1 << 62], [1 << 62], 5, bounds[0][i], bounds[1][i]))
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        assert [row for _, row, _ in best] == np.lexsort((ids, -scores))[:5].tolist()
    assert sum(opened) < 0.2 * 50 * len(rows)


def test_empty_tables_and_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.9, 0.0], 1)], SCHEMA)
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(vectors, vectors.limit(0)).count() == 0
