"""The pipeline end to end on the smallest data set."""

from __future__ import annotations

import os

import corpus_pipeline
from lotpulse.llm import curriculum


def test_stages_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, step in corpus_pipeline.STAGES:
        after = step(spark, docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == columns, name
        docs = corpus_pipeline.stage(after, "test_stage")
        if name in ("quality rules", "near copies"):
            assert 0 < docs.count() < before, name
            before = docs.count()
        if name == "near copies":
            assert docs.select("doc_id").distinct().count() == before
    assert docs.where("n_tokens != length(ids) / 4").count() == 0


def test_places_give_the_training_order_over_several_files(spark, documents):
    docs = documents([(i, "word " * (1 + i % 7 * 40), "ab"[i % 2]) for i in range(600)])
    plan = curriculum.plan_mixture(docs).selectExpr("doc_id", "explode(positions) as position")
    want = [r.doc_id for r in plan.orderBy("position", "doc_id").collect()]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mixed = corpus_pipeline.stage(corpus_pipeline.mix_sources(spark, docs, ""), "test_mix")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(mixed.inputFiles()) > 3
    assert [r.doc_id for r in mixed.collect()] != want
    rows = corpus_pipeline.stage(corpus_pipeline.encode(spark, mixed, ""), "test_ids").orderBy("place").collect()
    assert [r.place for r in rows] == list(range(len(want)))
    assert [r.doc_id for r in rows] == want
