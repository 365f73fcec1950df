"""Density clusters of comments: planted groups are found, comments like no group are outliers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lotpulse.operators import density
from lotpulse.plans import text

SCHEMA = "response_id long, nps_score_label string, nps_comment string"
# Made up for the test.
SUBJECTS = {
    "detractor": ["The wire transfer was delayed", "Payment for my excavator was delayed", "Wire payment delayed again",
                  "The wire transfer payment was delayed twice"],
    "promoter": ["Friendly staff answered questions quickly", "Staff answered my questions quickly",
                 "Very friendly staff, questions answered", "The staff quickly answered all questions"],
    "passive": ["Title paperwork arrived after two months", "The title paperwork took two months",
                "Two months waiting for title paperwork", "Waiting for paperwork, title took months"],
}


def comments(copies: int) -> list[tuple]:
    rows = [(label, line) for label, lines in SUBJECTS.items() for line in lines for _ in range(copies)]
    rows += [("promoter", f"zebra{i} quartz{i} violin{i} marble{i}") for i in range(15)]
    rows += [("passive", "and then there were the others of them")]  # stop words only
    random.Random(1).shuffle(rows)
    return [(i, *row) for i, row in enumerate(rows)]


@pytest.mark.parametrize("representatives", [density.REPRESENTATIVES, 12])
def test_planted_groups_and_outliers(spark, monkeypatch, representatives):
    monkeypatch.setattr(density, "REPRESENTATIVES", representatives)
    rows = comments(8)
    found = text.cluster_of(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    clusters = {label: {r.cluster for r in found if r.nps_comment in lines} for label, lines in SUBJECTS.items()}
    assert all(len(c) == 1 for c in clusters.values())
    assert set.union(*clusters.values()) == {0, 1, 2}
    assert {r.cluster for r in found if "quartz" in r.nps_comment or "others" in r.nps_comment} == {-1}


def test_profile(spark):
    rows = comments(8)
    profile = text.cluster_profile_of(text.cluster_of(spark.createDataFrame(rows, SCHEMA))).collect()
    by_rank = sorted((r for r in profile if r.cluster_id >= 0), key=lambda r: r.detractor_rank)
    assert [(r.comments, r.detractors, r.detractor_pct) for r in by_rank] == [(32, 32, 100.0), (32, 0, 0.0), (32, 0, 0.0)]
    assert all(len(set(r.examples)) == 3 for r in profile)
    outliers = next(r for r in profile if r.cluster_id == -1)
    assert (outliers.comments, outliers.detractor_rank) == (16, None)
    assert sum(r.promoters for r in profile) == sum(label == "promoter" for _, label, _ in rows)


def test_small_groups_are_outliers_and_most_limits_clusters(spark):
    lines = [(f"subject{i} matter{i} thing{i}", 25 if i < 15 else 10) for i in range(20)]
    rows = [("promoter", line) for line, copies in lines for _ in range(copies)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    found = text.cluster_of(docs).groupBy("cluster").count().collect()
    assert {r.cluster for r in found} == set(range(-1, 12))
    assert sum(r["count"] for r in found if r.cluster == -1) == 50


def test_no_comments(spark):
    assert text.cluster_of(spark.createDataFrame([], SCHEMA)).count() == 0
    assert text.cluster_profile_of(text.cluster_of(spark.createDataFrame([], SCHEMA))).count() == 0


def test_groups_of_copies_that_meet_at_full_similarity():
    """Two groups of equal vectors are linked at once, so they are one group that never split."""
    close = np.array([[1.0, 1.0, 0.0], [1.0, 1.0, 0.0], [0.0, 0.0, 0.9]])
    groups = density.link_groups(close, np.array([50, 40, 30]), 20)
    assert sorted(sorted(g.members) for g in groups) == [[0, 1], [2]]


def test_many_groups_nested_in_each_other():
    """Each representative joins the groups before it at a lower similarity than the last one."""
    n = 2000
    level = 0.9 - 0.3 * np.arange(n) / n
    close = np.minimum(level[:, None], level[None, :])
    np.fill_diagonal(close, 0.95)
    assert density.link_groups(close, np.full(n, 25), 20)


def test_profile_of_comments_with_the_same_words(spark):
    """Different texts of the same words are one cluster, however many copies each has."""
    lines = ["Payment delayed again", "payment delayed, again", "Again payment delayed!"]  # made up for the test
    rows = [("detractor", line) for line in lines for _ in range(30)]
    rows += [("promoter", "Friendly staff answered questions") for _ in range(30)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    profile = text.cluster_profile_of(text.cluster_of(docs)).collect()
    assert sorted((r.comments, r.detractors) for r in profile) == [(30, 0), (90, 90)]


def test_equal_percentages_rank_by_cluster(spark):
    counts = {0: (2001, 6000), 1: (2002, 6000), 2: (1, 2)}  # 33.35 and 33.37 %, both shown as 33.4
    rows = spark.createDataFrame([(c, d, n) for c, (d, n) in counts.items()], "cluster int, d int, n int").selectExpr(
        "cluster", "d", "explode(sequence(1, n)) AS response_id").selectExpr(
        "cluster", "cast(response_id as long) AS response_id", "concat('comment ', response_id % 5) AS nps_comment",
        "if(response_id <= d, 'detractor', 'passive') AS nps_score_label", "0.9D AS closeness")
    found = {r.cluster_id: (r.detractor_pct, r.detractor_rank) for r in text.cluster_profile_of(rows).collect()}
    assert found == {0: (33.4, 2), 1: (33.4, 3), 2: (50.0, 1)}
