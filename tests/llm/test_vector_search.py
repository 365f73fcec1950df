"""Neighbours against brute force: exact on small tables, recall on clustered vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lotpulse.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple[int, list]], asked: set[int], k: int = 5) -> dict:
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    out = {}
    for place in np.flatnonzero(np.isin(ids, list(asked))):
        scores = vectors @ vectors[place] / (norms * norms[place])
        order = [j for j in np.lexsort((ids, -np.round(scores, 12))) if ids[j] != ids[place]][:k]
        out[int(ids[place])] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def test_small_table_is_exact_and_odd_vectors_take_no_part(spark):
    rng = np.random.default_rng(1)
    good = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(60)]
    good += [(100, good[3][1]), (101, good[3][1]), (102, (2 * np.float32(good[3][1])).tolist())]
    odd = [(200, None), (201, [0.0] * 8), (202, [None] + [1.0] * 7), (203, [float("nan")] * 8),
           (204, [float("inf")] + [1.0] * 7), (205, []), (206, [1.0, 2.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in good + odd], SCHEMA).repartition(3)
    got: dict = {}
    for r in sorted(vector_search.nearest_vectors(vectors, vectors.where("vec_id % 2 = 0")).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    want = brute_force(good, {i for i, _ in good if i % 2 == 0})
    assert got.keys() == want.keys()
    for query, found in want.items():
        assert [i for i, _ in got[query]] == [i for i, _ in found]
        assert np.allclose([s for _, s in got[query]], [s for _, s in found], atol=1e-12)


def test_fewer_candidates_than_asked_and_empty_tables(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0)], SCHEMA)
    assert [tuple(r)[:3] for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
    assert vector_search.nearest_vectors(vectors, vectors.limit(0)).count() == 0


def test_copies_take_no_place_among_pivots(spark):
    vectors = spark.createDataFrame([([1.0, float(i % 8)],) for i in range(800)], "vector array<double>")
    assert len(vector_search.choose_pivots(vectors, pivots=8, sample=8)) == 8


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 3000)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 50)
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(40, 32))
    rows = [(i, (centers[i % 40] + 0.6 * rng.normal(size=32)).astype(np.float32).tolist()) for i in range(8000)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    found: dict = {}
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 80 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    want = brute_force(rows, set(range(0, 8000, 80)))
    assert np.mean([len(found[q] & {i for i, _ in near}) / 5 for q, near in want.items()]) >= 0.9


@pytest.mark.parametrize("group", [10, 3])
def test_recall_in_a_full_shard_with_large_groups(group):
    """The first group holds a tenth or a third of all rows."""
    rng = np.random.default_rng(7)
    n = vector_search.SHARD_ROWS
    labels = np.where(np.arange(n) % group == 0, 0, 1 + np.arange(n) % 9)
    vectors = rng.normal(size=(10, 64))[labels] + 0.3 * rng.normal(size=(n, 64))
    pivots = vector_search._unit(vectors[rng.choice(n, vector_search.PIVOTS, replace=False)])
    table = pd.DataFrame({"id": np.arange(n), "vector": list(vectors)})
    asked = np.flatnonzero(labels == 0)[:60]
    found: dict = {}
    for query, near, _ in vector_search.search_shard(table.iloc[asked], table, pivots, 5):
        found.setdefault(query, set()).add(near)
    want = brute_force(list(enumerate(vectors)), set(asked.tolist()))
    assert np.mean([len(found[q] & {i for i, _ in near}) / 5 for q, near in want.items()]) >= 0.9
