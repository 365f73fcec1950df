"""Shuffles of large tables get more partitions, with the same results."""

from __future__ import annotations

import re

from lotpulse.operators import curation, modeling
from lotpulse.plans import bids, mart, transactions


def test_offers_are_spread_by_the_size_of_the_bid_log(spark, data_root, monkeypatch, capsys):
    few = sorted(bids.second_chance_offers(spark, f"{data_root}/sf0.001").collect())
    monkeypatch.setattr(curation, "ROWS_PER_PARTITION", 200)
    n = curation.partitions_for(spark.read.parquet(f"{data_root}/sf0.001/lot_bids.parquet"))
    found = bids.second_chance_offers(spark, f"{data_root}/sf0.001")
    found.explain()
    assert n > 8 and f", {n})" in capsys.readouterr().out
    assert few and sorted(found.collect()) == few


def account_rows_are_spread(job, spark, data_root, monkeypatch, capsys):
    few = sorted(map(str, job(spark, f"{data_root}/sf0.001").collect()))
    monkeypatch.setattr(curation, "ROWS_PER_PARTITION", 200)
    n = curation.partitions_for(spark.read.parquet(f"{data_root}/sf0.001/lot_bids.parquet"))
    found = job(spark, f"{data_root}/sf0.001")
    found.explain()
    plan = capsys.readouterr().out
    assert n > 8
    for keys in (r"bid_id", r"entity_id", r"entity_id#\d+L, lot_id", r"entity_id#\d+L, day"):
        assert re.search(rf"hashpartitioning\({keys}#\d+L?, {n}\)", plan), keys
    assert few and sorted(map(str, found.collect())) == few


def test_account_totals_are_spread_by_the_size_of_the_bid_log(spark, data_root, monkeypatch, capsys):
    account_rows_are_spread(transactions.lot_account_enrichment, spark, data_root, monkeypatch, capsys)


def test_wide_responses_are_spread_by_the_size_of_the_bid_log(spark, data_root, monkeypatch, capsys):
    monkeypatch.setattr(mart, "written", lambda df, job: df)
    account_rows_are_spread(mart.enriched_response_mart, spark, data_root, monkeypatch, capsys)


def test_training_frames_have_more_partitions_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(modeling, "ROWS_PER_PARTITION", 30)
    assert modeling.training_frame(spark.range(100), "id").rdd.getNumPartitions() == 4
    assert modeling.training_frame(spark.range(10), "id").rdd.getNumPartitions() == modeling.TRAINING_PARTITIONS


def test_partitions_of_large_training_frames_grow_in_size():
    """Every pass of a fit starts a task for each partition, so their number grows slowly."""
    found = [modeling.partitions_of(n) for n in (0, 100_000, 150_001, 600_000, 1_500_000, 9_000_000, 30_000_000)]
    assert found == [2, 2, 4, 12, 12, 12, 40]
