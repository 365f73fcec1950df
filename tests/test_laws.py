"""Laws of jobs without reference SQL: approximation bounds, folds, stream restarts,
TF-IDF against a direct computation, logistic optimality and the geography matrix."""

from __future__ import annotations

import math
import os
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck_for, duck_rows
from lotpulse.plans import bids, features, models, text, weekly
from lotpulse.sources.tables import Tables, read_table
from lotpulse.streaming import lot_versions as LV


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_approx_bidders_within_bounds(spark, small):
    got = {(r["fiscal_year"], r["fiscal_week"]): r["distinct_bidders"]
           for r in bids.approx_bidders_per_week(spark, small).collect()}
    con = duck_for(small)
    exact = dict(((y, w), n) for y, w, n in con.execute("""
        WITH d AS (SELECT CAST(bid_at AT TIME ZONE 'UTC' AS DATE) AS day, bidder_id FROM lot_bids WHERE bidder_id IS NOT NULL),
        wk AS (SELECT fiscal_year, fiscal_week, week_start, lead(week_start) OVER (ORDER BY week_start) AS nxt FROM week_goals)
        SELECT fiscal_year, fiscal_week, count(DISTINCT bidder_id) FROM d JOIN wk
          ON d.day >= wk.week_start AND (wk.nxt IS NULL OR d.day < wk.nxt) GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_within_one_percent(spark, small):
    rows = bids.approx_price_quantiles(spark, small).collect()
    con = duck_for(small)
    prices = {}
    for ind, p in con.execute("""SELECT lower(regexp_replace(industry, '^\\s+|\\s+$', '', 'g')), contract_price FROM
            (SELECT DISTINCT ON (lot_id) * FROM lots ORDER BY lot_id, loaded_at DESC)
            WHERE status = 'sold' AND contract_price IS NOT NULL""").fetchall():
        prices.setdefault(ind, []).append(float(p))
    for r in rows:
        vals = sorted(prices[r["industry"]])
        n = len(vals)
        assert r["items_sold"] == n
        for q in (25, 50, 75, 90):
            v = float(r[f"p{q}"])
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            target = q / 100 * n
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= max(0.01 * n, 1)


def test_fold_laws(spark, small):
    folds = features.stratified_folds(spark, small).collect()
    sizes = Counter((r["set"], r["target"], r["fold"]) for r in folds)
    for s in ("detractor", "week_hit"):
        for t in (0, 1):
            counts = [sizes.get((s, t, f), 0) for f in range(5)]
            assert max(counts) - min(counts) <= 1
    assert len({(r["set"], r["row_id"]) for r in folds}) == len(folds)
    weeks = sorted((r["row_id"], r["fold"]) for r in folds if r["set"] == "week_hit" and r["target"] == 1)
    assert [f for _, f in weeks] == sorted(f for _, f in weeks)


def test_stream_restarts_equal_one_run(spark, small, tmp_path):
    lots = read_table(spark, small, "lots")
    source = tmp_path / "feed"
    source.mkdir()
    parts = lots.randomSplit([0.3, 0.3, 0.4], seed=11)
    table = str(tmp_path / "table")
    for i, part in enumerate(reversed(parts)):
        part.write.parquet(str(source / f"part{i}"))
        for f in os.listdir(source / f"part{i}"):
            if f.endswith(".parquet"):
                shutil.move(str(source / f"part{i}" / f), str(source / f"chunk{i}-{f}"))
        LV.run_lot_versions(spark, str(source), table)
        LV.run_lot_versions(spark, str(source), table)
    got = sorted(map(tuple, LV.current_lots_table(spark, table).collect()))
    want, _ = duck_rows(duck_for(small), LV.STREAM_LOT_VERSIONS_SQL)
    from compare import spark_rows
    assert spark_rows(LV.current_lots_table(spark, table)) == want
    assert len(got) == len(want)


def test_tfidf_matches_direct_computation(spark):
    # Made-up comments for the test.
    docs = ["Fees were far too high, fees again", "Great staff and great prices overall",
            "The fees and the staff", "Prices fair, staff friendly, fees high", "nothing to add here really",
            "high fees high prices"]
    df = spark.createDataFrame([(i, "detractor", d) for i, d in enumerate(docs)],
                               "response_id long, nps_score_label string, nps_comment string")
    got = {(r["response_id"], r["term"]): r["weight"] for r in text.tfidf_of(df, min_df=2).collect()}
    import re
    stop = set(text.STOP_WORDS)
    grams = []
    for d in docs:
        toks = [t for t in re.findall(r"\b\w\w+\b", d.lower()) if t not in stop]
        grams.append(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])
    df_count = Counter(t for g in grams for t in set(g))
    vocab = {t for t, c in df_count.items() if c >= 2}
    n = len(docs)
    for i, g in enumerate(grams):
        tf = Counter(t for t in g if t in vocab)
        w = {t: c * (math.log((1 + n) / (1 + df_count[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            assert got[(i, t)] == pytest.approx(v / norm)
        assert sum(1 for k in got if k[0] == i) == len(w)


def test_logistic_drivers_are_optimal(spark, small):
    frame = models.survey_frame(Tables(spark, small))
    pdf = frame.select("label", *features.NUMERIC_FEATURES).toPandas()
    x = pdf[list(features.NUMERIC_FEATURES)].to_numpy()
    y = pdf["label"].to_numpy()
    coef = {r["feature"]: r["coefficient"] for r in models.logistic_drivers(spark, small).collect()}
    w = np.array([coef[f] for f in features.NUMERIC_FEATURES])
    # With the intercept at its optimum, the gradient of the summed loss plus 0.5|w|^2 is zero.
    b = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w + b)))
        b -= (p - y).sum() / (p * (1 - p)).sum()
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad = x.T @ (p - y) + w
    assert np.abs(grad).max() < 1e-2


def test_geography_shares_add_up(spark, small):
    m = weekly.geo_feature_matrix(spark, small)
    rows = m.collect()
    for r in rows:
        for kind in ("region", "district", "territory"):
            total = sum(v for k, v in r.asDict().items() if k.startswith(f"share_{kind}_"))
            assert total == pytest.approx(100.0) or total == 0.0
