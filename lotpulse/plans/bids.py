"""Bid-log jobs: per-lot bid summaries, bidder activity per week and approximate
dashboard figures over the full bid log.

The bid log is the largest table and one bidder places about a tenth of all bids, so
every aggregation here is keyed on lot or (bidder, week, lot) with map-side partial
aggregation; no step groups all of one bidder's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.calendar import utc_date
from lotpulse.operators.calendar_join import assign_week
from lotpulse.operators.curation import clean_bids, current_lots, partitions_for, sold_lots, spread
from lotpulse.plans import sqlparts as S
from lotpulse.sources.tables import Tables

QUANTILES = (0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10_000  # relative rank error 1 / accuracy, well inside 1% of n
DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation


def lot_bid_summary_of(lots: DataFrame, bids: DataFrame) -> DataFrame:
    cur = lots.select("lot_id", "status", "closed_at", "contract_price")
    per_lot = bids.join(cur.select("lot_id", "closed_at"), "lot_id").groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("bids"), F.count_distinct("bidder_id").alias("bidders"),
        F.max("amount").alias("highest_bid"),
        F.count_if(F.col("bid_at") > F.col("closed_at")).alias("late_bids"))
    out = cur.join(per_lot, "lot_id", "left")
    return out.select(
        "lot_id", "status", F.coalesce("bids", F.lit(0)).cast("long").alias("bids"),
        F.coalesce("bidders", F.lit(0)).cast("long").alias("bidders"), "highest_bid",
        F.coalesce("late_bids", F.lit(0)).cast("long").alias("late_bids"),
        (F.col("highest_bid") == F.col("contract_price")).alias("price_matches_top"))


def lot_bid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current lot: bids, distinct bidders, highest bid, late bids, top bid = price."""
    t = Tables(spark, data_dir)
    return lot_bid_summary_of(current_lots(t.lots), clean_bids(t.lot_bids))


def bidder_activity_of(bids: DataFrame, lots: DataFrame, week_goals: DataFrame) -> DataFrame:
    dated = assign_week(bids.where(F.col("bidder_id").isNotNull())
                        .withColumn("_day", utc_date(F.col("bid_at"))), "_day", week_goals)
    won = lots.where(F.col("status") == "sold").select("lot_id", F.col("buyer_id").alias("_buyer"))
    # One row per (bidder, week, lot) first, so the distinct counts below are plain counts.
    per_lot = (dated.groupBy("bidder_id", "fiscal_year", "fiscal_week", "lot_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt")))
    per_lot = per_lot.join(won, "lot_id", "left")
    return per_lot.groupBy("bidder_id", "fiscal_year", "fiscal_week").agg(
        F.sum("_n").cast("long").alias("bids"), F.count(F.lit(1)).alias("lots_bid_on"),
        F.count_if(F.col("_buyer") == F.col("bidder_id")).alias("lots_won"),
        F.coalesce(F.sum("_amt"), F.lit(0)).cast("decimal(20,2)").alias("amount_bid"))


def bidder_activity_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bidder and fiscal week: bids, lots bid on, lots won and amount bid."""
    t = Tables(spark, data_dir)
    return bidder_activity_of(clean_bids(t.lot_bids), current_lots(t.lots), t.week_goals)


def approx_bidders_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct bidders per fiscal week over the raw bid log.

    Repeated bid rows do not change a distinct count, so the log is read as it is, with
    no de-duplication shuffle; each task keeps a small sketch per week.
    """
    t = Tables(spark, data_dir)
    bids = t.lot_bids.where(F.col("bidder_id").isNotNull()).select(
        "bidder_id", utc_date(F.col("bid_at")).alias("_day"))
    dated = assign_week(bids, "_day", t.week_goals)
    return dated.groupBy("fiscal_year", "fiscal_week").agg(
        F.approx_count_distinct("bidder_id", DISTINCT_RSD).alias("distinct_bidders"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of sold lot prices per industry."""
    lots = sold_lots(Tables(spark, data_dir).lots).where(F.col("contract_price").isNotNull())
    q = F.percentile_approx("contract_price", list(QUANTILES), QUANTILE_ACCURACY)
    return lots.groupBy("industry").agg(F.count(F.lit(1)).alias("items_sold"), q.alias("_q")).select(
        "industry", "items_sold",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)])


def second_chance_of(lots: DataFrame, bids: DataFrame) -> DataFrame:
    """Per unsold or cancelled lot, its best bid by someone other than its seller and its former
    buyer, with how often that bidder bid on and won sold lots.

    Offers are the best of each lot before and after the shuffle, and a bidder's record is
    summed up from one row per bidder and lot, so neither depends on how busy a bidder is.
    """
    known = bids.where(F.col("bidder_id").isNotNull()).join(
        lots.select("lot_id", "status", "closed_at", "seller_id", "buyer_id"), "lot_id")
    bidder = F.col("bidder_id")
    eligible = known.where(
        F.col("status").isin("no_sale", "cancelled") & F.col("amount").isNotNull() & (F.col("bid_at") <= F.col("closed_at"))
        & ~bidder.eqNullSafe(F.col("seller_id")) & ~bidder.eqNullSafe(F.col("buyer_id")))
    order = F.struct("amount", (-F.unix_micros("bid_at")).alias("early"), (-F.col("bid_id")).alias("first"))
    offers = (eligible.groupBy("lot_id").agg(F.max_by(F.struct("bidder_id", "amount"), order).alias("_o"))
              .select("lot_id", "_o.bidder_id", F.col("_o.amount").alias("offer_amount")))
    record = (known.where("status = 'sold'").groupBy("bidder_id", "lot_id")
              .agg(F.bool_or(F.coalesce(F.col("buyer_id") == bidder, F.lit(False))).alias("_won"))
              .groupBy("bidder_id").agg(F.count(F.lit(1)).alias("lots_bid_on"), F.count_if("_won").alias("lots_won")))
    return offers.join(record, "bidder_id", "left").select(
        "lot_id", "bidder_id", "offer_amount", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lots_bid_on", "lots_won")])


def second_chance_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every unsold or cancelled lot, the best remaining bidder to offer it to."""
    t = Tables(spark, data_dir)
    n = partitions_for(t.lot_bids)
    return second_chance_of(current_lots(spread(t.lots, n, "lot_id")),
                            spread(clean_bids(spread(t.lot_bids, n, "bid_id")), n, "lot_id"))


LOT_BID_SUMMARY_SQL = f"""WITH {S.CURRENT_LOTS}, {S.CLEAN_BIDS},
per AS (
  SELECT b.lot_id, count(*) AS bids, count(DISTINCT b.bidder_id) AS bidders, max(b.amount) AS highest_bid,
    count(*) FILTER (WHERE b.bid_at > l.closed_at) AS late_bids
  FROM clean_bids b JOIN current_lots l USING (lot_id) GROUP BY 1
)
SELECT l.lot_id, l.status, coalesce(p.bids, 0) AS bids, coalesce(p.bidders, 0) AS bidders, p.highest_bid,
  coalesce(p.late_bids, 0) AS late_bids, p.highest_bid = l.contract_price AS price_matches_top
FROM current_lots l LEFT JOIN per p USING (lot_id)"""

BIDDER_ACTIVITY_BY_WEEK_SQL = f"""WITH {S.CURRENT_LOTS}, {S.CLEAN_BIDS}, {S.WEEK_DAYS},
dated AS (
  SELECT b.*, wd.fiscal_year, wd.fiscal_week FROM clean_bids b
  JOIN week_days wd ON {S.week_of("CAST(b.bid_at AT TIME ZONE 'UTC' AS DATE)")}
  WHERE b.bidder_id IS NOT NULL
)
SELECT d.bidder_id, d.fiscal_year, d.fiscal_week, count(*) AS bids, count(DISTINCT d.lot_id) AS lots_bid_on,
  count(DISTINCT CASE WHEN l.status = 'sold' AND l.buyer_id = d.bidder_id THEN d.lot_id END) AS lots_won,
  CAST(coalesce(sum(d.amount), 0) AS DECIMAL(20,2)) AS amount_bid
FROM dated d LEFT JOIN current_lots l USING (lot_id) GROUP BY 1, 2, 3"""

SECOND_CHANCE_OFFERS_SQL = f"""WITH {S.CURRENT_LOTS}, {S.CLEAN_BIDS},
offers AS (
  SELECT l.lot_id, b.bidder_id, b.amount AS offer_amount FROM current_lots l JOIN clean_bids b USING (lot_id)
  WHERE l.status IN ('no_sale', 'cancelled') AND b.bidder_id IS NOT NULL AND b.amount IS NOT NULL AND b.bid_at <= l.closed_at
    AND b.bidder_id IS DISTINCT FROM l.seller_id AND b.bidder_id IS DISTINCT FROM l.buyer_id
  QUALIFY row_number() OVER (PARTITION BY l.lot_id ORDER BY b.amount DESC, b.bid_at, b.bid_id) = 1
),
record AS (
  SELECT b.bidder_id, count(DISTINCT l.lot_id) AS lots_bid_on,
    count(DISTINCT l.lot_id) FILTER (WHERE l.buyer_id = b.bidder_id) AS lots_won
  FROM clean_bids b JOIN current_lots l USING (lot_id) WHERE l.status = 'sold' GROUP BY 1
)
SELECT lot_id, bidder_id, offer_amount, coalesce(lots_bid_on, 0) AS lots_bid_on, coalesce(lots_won, 0) AS lots_won
FROM offers LEFT JOIN record USING (bidder_id)"""

QUERIES = ("second_chance_offers", "lot_bid_summary", "bidder_activity_by_week", "approx_bidders_per_week", "approx_price_quantiles")
