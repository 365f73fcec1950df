"""The wide response table on hand-made accounts: tier borders, events on the survey day, unknown accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotpulse.plans import mart
from lotpulse.plans.transactions import enrichment_of


def test_tier_borders(spark):
    values = {None: (None, None, None), 0: ("casual (< 10 bids)", "new (< 90 days)", "bid_last_30_days"),
              9: ("casual (< 10 bids)", "new (< 90 days)", "bid_last_30_days"),
              10: ("regular (10-99 bids)", "new (< 90 days)", "bid_last_30_days"),
              30: ("regular (10-99 bids)", "new (< 90 days)", "bid_last_30_days"),
              31: ("regular (10-99 bids)", "new (< 90 days)", "bid_31_365_days"),
              90: ("regular (10-99 bids)", "early (3-12 months)", "bid_31_365_days"),
              365: ("active (100-999 bids)", "established (1-5 years)", "bid_31_365_days"),
              366: ("active (100-999 bids)", "established (1-5 years)", "bid_over_year_ago"),
              1826: ("power_bidder (1000+)", "veteran (5+ years)", "bid_over_year_ago")}
    rows = spark.createDataFrame([(v,) for v in values], "v int").select("v", *[
        mart.tier(F.col("v"), t).alias(n) for n, t in
        (("a", mart.INTENSITY_TIERS), ("b", mart.TENURE_TIERS), ("c", mart.RECENCY_TIERS))]).collect()
    assert {r.v: tuple(r)[1:] for r in rows} == values


def test_bids_count_by_day_and_lots_once(spark):
    day = dt.date(2025, 3, 10)
    resp = spark.createDataFrame([(1, 7, day), (2, 7, day + dt.timedelta(9)), (3, 8, day)],
                                 "response_id long, entity_id long, nps_submitted_date date")
    at = [(0, 1), (0, 1), (0, 2), (3, 1), (3, 3), (30, 4)]  # days after the first survey, lot
    bids = spark.createDataFrame(
        [(i, lot, 7, dt.datetime(2025, 3, 10, 23, 59, tzinfo=dt.timezone.utc) + dt.timedelta(d)) for i, (d, lot) in enumerate(at)],
        "bid_id long, lot_id long, bidder_id long, bid_at timestamp")
    sold = spark.createDataFrame([(1, 7, 8, day, None, "ag"), (2, 7, 7, day + dt.timedelta(1), None, "ag")],
                                 "lot_id long, buyer_id long, seller_id long, auction_date date, "
                                 "contract_price decimal(18,2), industry string")
    rows = {r.response_id: r for r in enrichment_of(resp, sold, bids).collect()}
    assert [(rows[i].bids, rows[i].lots_bid_on, rows[i].days_since_last_bid) for i in (1, 2, 3)] == [
        (3, 2, 0), (5, 3, 6), (0, 0, None)]
    assert [(rows[i].bought_items, rows[i].sold_items, rows[i].transaction_role) for i in (1, 2, 3)] == [
        (1, 0, "buyer_only"), (2, 1, "buyer_and_seller"), (0, 1, "seller_only")]
