"""Hand-made frames for rounding, statistics, ranks, as-of lookups, parsing and exports."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from lotpulse.functions import numeric, stats
from lotpulse.operators.asof import nearest_event
from lotpulse.operators.positions import positions
from lotpulse.plans import comments, stats as tests_plan
from lotpulse.sources.export import read_csv, write_csv


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_ratio_round_is_exact_half_away_from_zero(spark):
    assert one(spark, numeric.pct(F.lit(1), F.lit(16))) == 6.3        # 6.25
    assert one(spark, numeric.ratio_round(F.lit(-1), F.lit(16), 3)) == -0.063
    assert one(spark, numeric.ratio_round(F.lit(5), F.lit(0), 1)) is None
    assert one(spark, numeric.pct(F.lit(0), F.lit(0))) == 0.0
    assert one(spark, numeric.mean_from_cents(F.lit(100_015), F.lit(2), 2)) == 500.08  # 500.075


@pytest.mark.parametrize("z", [0.0, 0.3, 1.0, 1.96, 3.2, 5.0, 7.5, 12.0, 30.0])
def test_normal_tail_matches_erfc(spark, z):
    got = one(spark, stats.normal_tail(F.lit(z)))
    want = 0.5 * math.erfc(z / math.sqrt(2))
    assert got == pytest.approx(want, rel=1e-7)


@pytest.mark.parametrize("x,dof,want", [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05),
                                        (7.814727903251178, 3, 0.05), (9.487729036781154, 4, 0.05),
                                        (11.070497693516351, 5, 0.05), (0.0, 3, 1.0)])
def test_chi2_tail_known_quantiles(spark, x, dof, want):
    assert one(spark, stats.chi2_tail(F.lit(x), F.lit(dof))) == pytest.approx(want, rel=1e-7)


def test_log_gamma(spark):
    for x in (1.0, 2.5, 10.0, 1e5):
        assert one(spark, stats.log_gamma(F.lit(x))) == pytest.approx(math.lgamma(x), abs=1e-9)


def test_golden_z_and_fisher(spark):
    df = spark.createDataFrame([("g", 564, 124, 3297, 525), ("f", 263, 70, 759, 133), ("e", 20, 5, 57, 13)],
                               "pair string, n_a long, detractors_a long, n_b long, detractors_b long")
    z = tests_plan.z_test_columns(df).where("pair = 'g'").first()
    assert round(z["z"], 3) == 3.558 and round(z["p_value"], 4) == 0.0004
    fisher = {r["pair"]: r["fisher_p"] for r in tests_plan.fisher_p(df, "pair").collect()}
    assert round(fisher["f"], 4) == 0.0022
    assert round(fisher["e"], 4) == 1.0


def test_rank_sum_u_statistics_add_up(spark):
    random.seed(5)
    rows = [(i, random.random() < 0.3, float(random.randint(0, 20))) for i in range(300)]
    pop = spark.createDataFrame(rows, "response_id long, is_detractor boolean, wins double")
    out = tests_plan.rank_sum_of(pop, ("wins",)).first()
    det = [v for _, d, v in rows if d]
    pro = [v for _, d, v in rows if not d]
    u = sum((x > y) + 0.5 * (x == y) for x in det for y in pro)  # brute force on a tiny frame
    assert out["u"] == pytest.approx(u)
    assert out["r"] == pytest.approx(1 - 2 * u / (len(det) * len(pro)))


def test_nearest_event_ties_go_to_the_earlier_date(spark):
    d = dt.date
    keys = spark.createDataFrame([(1, d(2024, 1, 10)), (2, d(2024, 1, 10)), (3, d(2024, 1, 10))],
                                 "entity_id long, day date")
    events = spark.createDataFrame([
        (1, d(2024, 1, 8), 11, 1.0), (1, d(2024, 1, 12), 10, 2.0),      # equally near: earlier wins
        (2, d(2024, 1, 10), 21, 1.0), (2, d(2024, 1, 10), 20, 3.0),     # same day: smaller id
        (3, d(2024, 1, 11), 31, 1.0)], "entity_id long, day date, lot_id long, price double")
    got = {r["entity_id"]: r["hit"]["lot_id"] for r in
           nearest_event(keys, events, ["entity_id"], "day", ["lot_id", "price"], "lot_id").collect()}
    assert got == {1: 11, 2: 20, 3: 31}


def test_positions_match_row_number(spark):
    random.seed(7)
    rows = [(random.choice("xyz"), random.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, s int, id long")
    got = {(r["g"], r["id"]): r["p"] for r in positions(df, ["g"], [F.col("s"), F.col("id")], "p", 7).collect()}
    for g in "xyz":
        ordered = sorted((s, i) for k, s, i in rows if k == g)
        assert [got[(g, i)] for _, i in ordered] == list(range(1, len(ordered) + 1))


def test_parse_replies_contains_bad_batches(spark):
    # Made-up tagger replies for the test.
    replies = spark.createDataFrame([
        (1, "complaint_tags", [10, 11, 12], '```json\n{"1": [" FEES ", "fees"], "3": ["Shipping", "item_condition"]}\n```',
         dt.datetime(2026, 1, 1)),
        (2, "complaint_tags", [20, 21], 'Here you go: {"1": ["fees"]}', dt.datetime(2026, 1, 1)),
        (3, "praise_tags", [30], '{"1": ["website_ease"', dt.datetime(2026, 1, 1)),
        (3, "praise_tags", [30], '{"1": ["website_ease"]}', dt.datetime(2026, 1, 2)),
        (4, "topic_discovery", [40], '```\n{"1": ["  Buyer Fees ", ""]}\n```', dt.datetime(2026, 1, 1)),
    ], "batch_id long, task string, response_ids array<long>, reply string, replied_at timestamp")
    got = {(r["task"], r["response_id"], r["tag"]) for r in comments.parse_replies_of(replies).collect()}
    assert got == {("complaint_tags", 10, "fees"), ("complaint_tags", 12, "item_condition"),
                   ("complaint_tags", 20, "classification_failed"),
                   ("complaint_tags", 21, "classification_failed"),
                   ("praise_tags", 30, "website_ease"), ("topic_discovery", 40, "buyer fees")}


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up comments with separators, quotes, line breaks, accents and emoji.
    rows = [(1, "plain"), (2, 'a, "quoted"\nsecond line '), (3, ""), (4, None), (5, "  ça 👍 \\N ")]
    df = spark.createDataFrame(rows, "id long, t string")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_topic_flags_are_idempotent_and_account_wide(spark):
    responses = spark.createDataFrame([(1, 100), (2, 100), (3, 200), (4, None)],
                                      "response_id long, entity_id long")
    tags = spark.createDataFrame([("complaint_tags", 1, "fees"), ("praise_tags", 3, "website_ease"),
                                  ("complaint_tags", 4, "fees"), ("topic_discovery", 3, "fees")],
                                 "task string, response_id long, tag string")
    first = comments.flags_of(responses, tags)
    again = comments.flags_of(responses, tags)
    rows = {r["response_id"]: r for r in first.collect()}
    assert rows[2]["topic_fees"] == -1 and rows[1]["topic_fees"] == -1
    assert rows[3]["topic_website"] == 1 and rows[3]["topic_fees"] == 0
    assert all(v == 0 for k, v in rows[4].asDict().items() if k != "response_id")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_scan_table_prunes_and_filters(spark, data_root):
    from lotpulse.sources.tables import scan_table
    df = scan_table(spark, f"{data_root}/sf0.001", "lots", ["lot_id", "status"], "status = 'sold'", 5)
    rows = df.collect()
    assert df.columns == ["lot_id", "status"] and len(rows) == 5 and {r["status"] for r in rows} == {"sold"}


def test_tag_documents_round_trip(spark, data_root):
    from lotpulse.plans.comments import export_tag_summary
    from lotpulse.sources.export import read_tag_documents, write_json
    docs = export_tag_summary(spark, f"{data_root}/sf0.001")
    path = f"{spark.sparkContext.getCheckpointDir()}/docs-{id(docs)}"
    write_json(docs, path)
    back = read_tag_documents(spark, path)
    assert back.count() == sum(r["total"] for r in docs.collect())


def test_custom_tagging_backend_runs_per_batch(spark, data_root):
    import json
    from lotpulse.operators.curation import valid_responses
    from lotpulse.plans import text
    from lotpulse.sources.tables import Tables

    def backend(batch):
        # A stand-in for a language model: tags every comment in the batch with 'fees'.
        assert len(batch) <= 15
        return json.dumps({str(p): ["FEES "] for p in batch["position"]})

    valid = valid_responses(Tables(spark, f"{data_root}/sf0.001").survey_responses)
    tags = text.tag_comments_of(valid, backend)
    rows = tags.collect()
    assert rows and {r["tag"] for r in rows if r["task"] == "complaint_tags"} == {"fees"}
    assert not [r for r in rows if r["task"] == "praise_tags"]  # 'fees' is not a praise category


def test_training_frame_does_not_depend_on_the_input_order(spark):
    from lotpulse.operators import modeling
    df = spark.range(0, 1000, numPartitions=8).withColumn("label", (F.col("id") % 3 == 0).cast("double"))
    frames = [modeling.training_frame(d, "id") for d in (df, df.orderBy(F.desc("id")).repartition(3))]
    one, other = (f.rdd.glom().collect() for f in frames)
    assert one == other and len(one) == modeling.TRAINING_PARTITIONS
    assert sorted(r.id for part in one for r in part) == list(range(1000))


def test_top_overall_matches_sorting_with_ties(spark):
    from lotpulse.plans.segments import top_overall
    rng = random.Random(7)
    rows = [(i, float(rng.randint(0, 20))) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "response_id long, account_value double").repartition(8)
    got = [(r.response_id, r["rank"]) for r in top_overall(df, 25).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:25]
    assert got == [(rid, k) for k, (rid, _) in enumerate(want, start=1)]


def test_fisher_and_chi_square_of_very_large_counts(spark):
    from lotpulse.plans import stats
    n = 10_000_000
    tables = spark.createDataFrame([("equal", n, n // 5, n, n // 5), ("apart", n, n // 5, n, n // 4)],
                                   "k string, n_a long, detractors_a long, n_b long, detractors_b long")
    got = {r.k: r for r in stats.fisher_p(tables, "k").collect()}
    p = [c for c in stats.fisher_p(tables, "k").columns if c not in tables.columns][0]
    assert got["equal"][p] == pytest.approx(1.0, abs=1e-6) and got["apart"][p] < 1e-12


def test_reply_with_text_after_the_object_fails(spark):
    from lotpulse.plans.comments import parsed_reply
    replies = {'{"1": ["fees"]}': {"1": ["fees"]}, '{}': {}, '{"1": ["fees"]} sorry, see {note}': None,
               '{"1": ["fees"]}, {"2": []}': None, '{"1": ["fe': None, '["fees"]': None, '': None,
               '{"1": ["a]", "}"], "2": []}': {"1": ["a]", "}"], "2": []},
               '{"1": [5]}': None, '{"1": null}': None, '{"1": "fees"}': None, '{"2": ["a", null]}': None, '{"1": [["a"]]}': None,
               '{"note": "ok", "3": 5, "1": ["fees"]}': {"1": ["fees"]}}
    rows = spark.createDataFrame([(r,) for r in replies], "body string")
    for row in rows.select("body", parsed_reply(F.col("body"), F.lit(2)).alias("tags")).collect():
        assert row.tags == replies[row.body], row.body


def test_keywords_match_whole_word_starts_anywhere_in_the_comment(spark):
    from lotpulse.plans import text
    comments = {"I feel happy, frustrated and well supplied": ([], []), "The fee was hidden": (["fees", "seller_honesty"], []),
                "x " * 300 + "rusty": (["item_condition"], []), "great app": ([], ["website_ease"])}
    rows = spark.createDataFrame([(c,) for c in comments], "c string").select(
        "c", text.keyword_tags(F.col("c"), text.COMPLAINT_KEYWORDS).alias("bad"),
        text.keyword_tags(F.col("c"), text.PRAISE_KEYWORDS).alias("good"))
    for row in rows.collect():
        assert (row.bad, row.good) == comments[row.c], row.c


def test_tagging_reads_whole_comments(spark):
    from lotpulse.plans import text
    valid = spark.createDataFrame([(1, "detractor", "long " * 100 + "refund")],
                                  "response_id long, nps_score_label string, nps_comment string")
    assert [r.tag for r in text.tag_comments_of(valid).collect()] == ["payment_settlement"]


def test_jobs_leave_nothing_cached(spark, data_root):
    from lotpulse.plans import models, reports, stats, text, weekly
    folder = os.path.join(data_root, "sf0.001")
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    for job in (models.logistic_drivers, reports.diagnostic_findings, stats.rank_sum_tests, text.cluster_comments,
                weekly.explain_weeks, weekly.misclassified_weeks, models.decision_rules):
        job(spark, folder).collect()
        assert set(cached()) <= before, job.__name__
