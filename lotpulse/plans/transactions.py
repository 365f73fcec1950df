"""Account activity around each survey answer: totals up to the survey day and the
nearest sold lot per role.

Lots are seen from both sides: one row per (account, role) through an explode, so buyer
and seller activity share one plan. Hot accounts are handled by the day-level as-of
operators: window partitions are bounded by calendar days, not by rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.functions.calendar import utc_date
from lotpulse.functions.nps import DETRACTOR
from lotpulse.operators.asof import nearest_event, running_totals
from lotpulse.operators.curation import clean_bids, partitions_for, sold_lots, spread, valid_responses
from lotpulse.operators.ranks import exact_median
from lotpulse.plans import sqlparts as S
from lotpulse.sources.tables import Tables

PROXIMITY_DAYS = 30


def lot_roles(sold: DataFrame) -> DataFrame:
    """One row per sold lot and side: (entity_id, txn_role, lot columns)."""
    sides = F.explode(F.array(
        F.struct(F.lit("buyer").alias("txn_role"), F.col("buyer_id").alias("entity_id")),
        F.struct(F.lit("seller").alias("txn_role"), F.col("seller_id").alias("entity_id")))).alias("_s")
    return (sold.select(sides, "lot_id", "auction_date", "contract_price", "industry")
            .select("_s.entity_id", "_s.txn_role", "lot_id", "auction_date", "contract_price", "industry")
            .where(F.col("entity_id").isNotNull()))


def account_responses(t: Tables) -> DataFrame:
    return valid_responses(t.survey_responses).where(F.col("entity_id").isNotNull())


# ---------------------------------------------------------------- nearest sold lot

def nearest_of(resp: DataFrame, sold: DataFrame) -> DataFrame:
    keys = resp.select("entity_id", F.col("nps_submitted_date").alias("day")).distinct().select(
        "entity_id", "day", F.explode(F.array(F.lit("buyer"), F.lit("seller"))).alias("txn_role"))
    # One lot per account, role and day is enough; taken before the join, a very active account
    # brings one row per day to it. Lots of accounts that never answered a survey are no one's nearest.
    events = (lot_roles(sold).groupBy("entity_id", "txn_role", F.col("auction_date").alias("day"))
              .agg(F.min(F.struct("lot_id", "contract_price", "industry")).alias("_first"))
              .select("entity_id", "txn_role", "day", "_first.*")
              .join(keys.select("entity_id").distinct(), "entity_id", "left_semi"))
    near = nearest_event(keys, events, ["entity_id", "txn_role"], "day",
                         ["lot_id", "contract_price", "industry"], "lot_id")
    joined = resp.select("response_id", "entity_id", F.col("nps_submitted_date").alias("day")).join(
        near, ["entity_id", "day"])
    days = F.datediff(F.col("day"), F.col("hit.event_date"))
    return joined.select(
        "response_id", "txn_role", F.col("hit.lot_id").alias("lot_id"),
        F.col("hit.event_date").alias("auction_date"), F.col("hit.contract_price").alias("contract_price"),
        F.col("hit.industry").alias("industry"), days.alias("days_from_nps"),
        F.when(F.abs(days) <= PROXIMITY_DAYS, "within_30_days").otherwise("over_30_days")
        .alias("txn_proximity_label"))


def nearest_for(t: Tables) -> DataFrame:
    return nearest_of(account_responses(t), sold_lots(t.lots))


def nearest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response and role, the account's nearest sold lot before or after the survey."""
    return nearest_for(Tables(spark, data_dir))


# ---------------------------------------------------------------- account totals

def account_days(sold: DataFrame, bids: DataFrame, partitions: int = 0) -> DataFrame:
    """What each account traded and bid on each day: one row per (entity_id, day).

    The bid log is read once. A bid on a lot that the account had not bid on before adds to
    ``new_lots``; a busy account's bids are spread by lot, then by day, until they are summed up.
    Rows are dealt over ``partitions``, if the session would use fewer.
    """
    buys, sells = F.col("txn_role") == "buyer", F.col("txn_role") == "seller"
    none = F.lit(0).cast("long")
    traded = (spread(lot_roles(sold), partitions, "entity_id", "auction_date").groupBy("entity_id", F.col("auction_date").alias("day")).agg(
        F.count_if(buys).alias("bought"), F.sum(F.when(buys, F.col("contract_price"))).alias("bought_sum"),
        F.count_if(sells).alias("sold"), F.sum(F.when(sells, F.col("contract_price"))).alias("sold_sum"))
        .withColumns({"bids": none, "new_lots": none}))
    placed = bids.where(F.col("bidder_id").isNotNull()).select(
        F.col("bidder_id").alias("entity_id"), "lot_id", utc_date(F.col("bid_at")).alias("day"))
    by_lot = max(partitions, int(bids.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lot_days = (placed.repartition(by_lot, "entity_id", "lot_id").groupBy("entity_id", "lot_id", "day").agg(F.count(F.lit(1)).alias("n")))
    first = F.min("day").over(Window.partitionBy("entity_id", "lot_id"))
    bid = (spread(lot_days.withColumn("_new", F.col("day") == first), partitions, "entity_id", "day")
           .groupBy("entity_id", "day")
           .agg(F.sum("n").alias("bids"), F.count_if("_new").alias("new_lots")))
    return traded.unionByName(bid, allowMissingColumns=True)


def enrichment_of(resp: DataFrame, sold: DataFrame, bids: DataFrame, partitions: int = 0) -> DataFrame:
    """Each response with its account's totals up to the survey day, over ``partitions`` at least."""
    # A join keeps the partitions of the side that is grouped already, so the keys set their number.
    keys = spread(resp.select("entity_id", F.col("nps_submitted_date").alias("day")).distinct(), partitions, "entity_id")
    # Only surveyed accounts' days up to their last survey day can reach a total.
    horizon = keys.groupBy("entity_id").agg(F.max("day").alias("_last"))
    events = account_days(sold, bids, partitions).join(horizon, "entity_id").where(F.col("day") <= F.col("_last"))
    totals = running_totals(
        keys, events, ["entity_id"], "day",
        {"bought_items": F.col("bought"), "bought_total": F.col("bought_sum"), "sold_items": F.col("sold"),
         "sold_total": F.col("sold_sum"), "bids": F.col("bids"), "lots_bid_on": F.col("new_lots")},
        {"_last_buy": F.col("bought") > 0, "_last_sell": F.col("sold") > 0, "_last_bid": F.col("bids") > 0}, partitions)
    joined = resp.select("response_id", "entity_id", F.col("nps_submitted_date").alias("day")).join(
        totals, ["entity_id", "day"], "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)")
    bought, sold_n = zero("bought_items"), zero("sold_items")
    return joined.select(
        "response_id", bought.alias("bought_items"), money("bought_total").alias("bought_total"),
        sold_n.alias("sold_items"), money("sold_total").alias("sold_total"), zero("bids").alias("bids"),
        zero("lots_bid_on").alias("lots_bid_on"),
        F.datediff("day", "_last_buy").alias("days_since_last_buy"),
        F.datediff("day", "_last_sell").alias("days_since_last_sell"),
        F.datediff("day", "_last_bid").alias("days_since_last_bid"),
        F.when((bought > 0) & (sold_n > 0), "buyer_and_seller").when(bought > 0, "buyer_only")
        .when(sold_n > 0, "seller_only").otherwise("never_transacted").alias("transaction_role"))


def enrichment_for(t: Tables) -> DataFrame:
    """The same from the stored tables, in as many partitions as the bid log needs."""
    n = partitions_for(t.lot_bids)
    return enrichment_of(account_responses(t), sold_lots(spread(t.lots, n, "lot_id")),
                         clean_bids(spread(t.lot_bids, n, "bid_id")), n)


def lot_account_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response: buying, selling and bidding totals up to the survey day, recency, role."""
    return enrichment_for(Tables(spark, data_dir)).drop("days_since_last_bid")


def transitions_of(resp: DataFrame, sold: DataFrame) -> DataFrame:
    """Each response with the account's one before, and what the account traded in between."""
    keys = resp.select("entity_id", F.col("nps_submitted_date").alias("day")).distinct()
    sides = {"bought": F.col("txn_role") == "buyer", "sold": F.col("txn_role") == "seller"}
    days = lot_roles(sold).groupBy("entity_id", F.col("auction_date").alias("day")).agg(
        *[F.count_if(side).alias(f"lots_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("contract_price"))).alias(f"{name}_total") for name, side in sides.items()])
    sums = ["lots_bought", "bought_total", "lots_sold", "sold_total"]
    totals = running_totals(keys, days.join(keys.select("entity_id").distinct(), "entity_id", "left_semi"),
                            ["entity_id"], "day", {c: F.col(c) for c in sums}, {})
    rows = resp.select("response_id", "entity_id", F.col("nps_submitted_date").alias("day"), "nps_score",
                       F.col("nps_score_label").alias("label")).join(totals, ["entity_id", "day"], "left")
    before = Window.partitionBy("entity_id").orderBy("day", "response_id")

    def since(c: str) -> Column:
        upto = F.coalesce(F.col(c), F.lit(0))
        return (upto - F.lag(upto).over(before)).cast("decimal(20,2)" if c.endswith("total") else "long").alias(c)

    return rows.select(
        "response_id", "entity_id", F.lag("response_id").over(before).alias("previous_response_id"),
        F.lag("label").over(before).alias("previous_label"), "label",
        (F.col("nps_score") - F.lag("nps_score").over(before)).cast("int").alias("score_change"),
        F.datediff("day", F.lag("day").over(before)).alias("days_between"),
        *map(since, sums)).where(F.col("previous_response_id").isNotNull())


def score_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between an account's consecutive surveys: change of score and label, and its trades."""
    t = Tables(spark, data_dir)
    return transitions_of(account_responses(t), sold_lots(t.lots))


# ---------------------------------------------------------------- prior transactions

def prior_of(valid: DataFrame, nearest: DataFrame) -> DataFrame:
    prior = nearest.where(F.col("days_from_nps") >= 0).select(
        "response_id", "txn_role", "contract_price", "days_from_nps")
    return valid.select("response_id", "nps_score_label").join(prior, "response_id", "left").withColumn(
        "has_prior_txn", F.col("txn_role").isNotNull())


def join_prior_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response with its nearest transactions on or before the survey day, or one
    row without a transaction."""
    t = Tables(spark, data_dir)
    return prior_of(valid_responses(t.survey_responses), nearest_for(t))


def roles_of(prior: DataFrame, min_rows: int = 5) -> DataFrame:
    rows = prior.where((F.col("nps_score_label") == DETRACTOR) & F.col("has_prior_txn"))
    counts = rows.groupBy("txn_role").agg(F.count(F.lit(1)).alias("transactions"))
    medians = exact_median(rows, ["txn_role"], "contract_price")
    total = F.sum("transactions").over(Window.partitionBy(F.lit(1)))
    return (counts.join(medians, "txn_role", "left").withColumn("_all", total)
            .where(F.col("_all") >= min_rows)
            .select("txn_role", "transactions", F.col("median").alias("median_price")))


def detractor_transaction_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and median price per role among detractors with a prior transaction."""
    return roles_of(join_prior_transactions(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

_NEAREST = f"""{S.VALID}, {S.SOLD},
roles AS (
  SELECT buyer_id AS entity_id, 'buyer' AS txn_role, lot_id, auction_date, contract_price, industry FROM sold WHERE buyer_id IS NOT NULL
  UNION ALL
  SELECT seller_id, 'seller', lot_id, auction_date, contract_price, industry FROM sold WHERE seller_id IS NOT NULL
),
nearest AS (
  SELECT v.response_id, r.txn_role, r.lot_id, r.auction_date, r.contract_price, r.industry,
    CAST(v.nps_submitted_date - r.auction_date AS INTEGER) AS days_from_nps,
    CASE WHEN abs(v.nps_submitted_date - r.auction_date) <= 30 THEN 'within_30_days' ELSE 'over_30_days' END AS txn_proximity_label
  FROM valid v JOIN roles r ON r.entity_id = v.entity_id
  QUALIFY row_number() OVER (PARTITION BY v.response_id, r.txn_role
    ORDER BY abs(v.nps_submitted_date - r.auction_date), r.auction_date, r.lot_id) = 1
)"""

NEAREST_TRANSACTIONS_SQL = f"WITH {_NEAREST} SELECT * FROM nearest"

LOT_ACCOUNT_ENRICHMENT_SQL = f"""WITH {S.VALID}, {S.SOLD}, {S.CLEAN_BIDS},
acct AS (SELECT * FROM valid WHERE entity_id IS NOT NULL),
buy AS (
  SELECT v.response_id, count(*) AS n, sum(s.contract_price) AS total, max(s.auction_date) AS last_day
  FROM acct v JOIN sold s ON s.buyer_id = v.entity_id AND s.auction_date <= v.nps_submitted_date GROUP BY 1
),
sell AS (
  SELECT v.response_id, count(*) AS n, sum(s.contract_price) AS total, max(s.auction_date) AS last_day
  FROM acct v JOIN sold s ON s.seller_id = v.entity_id AND s.auction_date <= v.nps_submitted_date GROUP BY 1
),
bid AS (
  SELECT v.response_id, count(*) AS n, count(DISTINCT b.lot_id) AS lots
  FROM acct v JOIN clean_bids b ON b.bidder_id = v.entity_id
    AND CAST(b.bid_at AT TIME ZONE 'UTC' AS DATE) <= v.nps_submitted_date GROUP BY 1
)
SELECT v.response_id, coalesce(buy.n, 0) AS bought_items, CAST(coalesce(buy.total, 0) AS DECIMAL(20,2)) AS bought_total,
  coalesce(sell.n, 0) AS sold_items, CAST(coalesce(sell.total, 0) AS DECIMAL(20,2)) AS sold_total,
  coalesce(bid.n, 0) AS bids, coalesce(bid.lots, 0) AS lots_bid_on,
  CAST(v.nps_submitted_date - buy.last_day AS INTEGER) AS days_since_last_buy,
  CAST(v.nps_submitted_date - sell.last_day AS INTEGER) AS days_since_last_sell,
  CASE WHEN coalesce(buy.n, 0) > 0 AND coalesce(sell.n, 0) > 0 THEN 'buyer_and_seller'
       WHEN coalesce(buy.n, 0) > 0 THEN 'buyer_only' WHEN coalesce(sell.n, 0) > 0 THEN 'seller_only'
       ELSE 'never_transacted' END AS transaction_role
FROM acct v LEFT JOIN buy USING (response_id) LEFT JOIN sell USING (response_id) LEFT JOIN bid USING (response_id)"""

def _traded(what: str, account: str) -> str:
    return (f"(SELECT {what} FROM sold s WHERE s.{account} = p.entity_id AND s.auction_date > p.previous_day "
            f"AND s.auction_date <= p.day)")


_TOTAL = "CAST(coalesce(sum(s.contract_price), 0) AS DECIMAL(20,2))"
SCORE_TRANSITIONS_SQL = f"""WITH {S.VALID}, {S.SOLD},
pairs AS (
  SELECT response_id, entity_id, nps_submitted_date AS day, nps_score, nps_score_label AS label,
    lag(response_id) OVER w AS previous_response_id, lag(nps_score_label) OVER w AS previous_label,
    lag(nps_submitted_date) OVER w AS previous_day, lag(nps_score) OVER w AS previous_score
  FROM valid WHERE entity_id IS NOT NULL WINDOW w AS (PARTITION BY entity_id ORDER BY nps_submitted_date, response_id)
)
SELECT response_id, entity_id, previous_response_id, previous_label, label, nps_score - previous_score AS score_change,
  CAST(day - previous_day AS INTEGER) AS days_between,
  {_traded("count(*)", "buyer_id")} AS lots_bought, {_traded(_TOTAL, "buyer_id")} AS bought_total,
  {_traded("count(*)", "seller_id")} AS lots_sold, {_traded(_TOTAL, "seller_id")} AS sold_total
FROM pairs p WHERE previous_response_id IS NOT NULL"""

_PRIOR = f"""{_NEAREST},
prior AS (
  SELECT v.response_id, v.nps_score_label, n.txn_role, n.contract_price, n.days_from_nps,
    n.txn_role IS NOT NULL AS has_prior_txn
  FROM valid v LEFT JOIN (SELECT * FROM nearest WHERE days_from_nps >= 0) n USING (response_id)
)"""

JOIN_PRIOR_TRANSACTIONS_SQL = f"WITH {_PRIOR} SELECT * FROM prior"

DETRACTOR_TRANSACTION_ROLES_SQL = f"""WITH {_PRIOR},
rows AS (SELECT * FROM prior WHERE nps_score_label = 'detractor' AND has_prior_txn)
SELECT txn_role, count(*) AS transactions, quantile_cont(CAST(contract_price AS DOUBLE), 0.5) AS median_price
FROM rows GROUP BY 1 HAVING (SELECT count(*) FROM rows) >= 5"""


QUERIES = ("nearest_transactions", "lot_account_enrichment", "join_prior_transactions", "detractor_transaction_roles", "score_transitions")
