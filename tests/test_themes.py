"""Themes and topics of comments: term weights grow with the comments and are never broadcast."""

from __future__ import annotations

from lotpulse.plans import text


def test_term_weights_are_joined_by_shuffle(spark, capsys):
    docs = spark.createDataFrame([(i, "detractor", f"payment {i} delayed") for i in range(20)],
                                 "response_id long, nps_score_label string, nps_comment string")
    weights = text.tfidf_of(docs, min_df=1, max_terms=None)
    text.discover_of(docs, weights).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_themes_join_members_and_weights_by_shuffle(spark, data_root, capsys):
    text.group_themes(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [response_id" in plan and "BroadcastHashJoin [response_id" not in plan
