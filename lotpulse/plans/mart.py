"""The wide response table: every survey answer with its account as of the survey day.

Trading and bidding come from the lots and the bid log, not from the features that the survey
rows bring along, so each row says what was known on its day and re-runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.calendar import utc_date
from lotpulse.operators.curation import valid_responses
from lotpulse.plans import sqlparts as S
from lotpulse.plans.comments import APPLY_TOPIC_FLAGS_SQL, FLAG_COLUMNS, flagged_snapshot
from lotpulse.plans.curate import RESPONSE_COLUMNS
from lotpulse.plans.transactions import LOT_ACCOUNT_ENRICHMENT_SQL, enrichment_for
from lotpulse.session import written
from lotpulse.sources.tables import Tables

ACTIVITY_COLUMNS = ["bought_items", "bought_total", "sold_items", "sold_total", "bids", "lots_bid_on",
                    "days_since_last_buy", "days_since_last_sell", "days_since_last_bid", "transaction_role"]
#: For each tier, its name and the first value above it; the last one has no end.
INTENSITY_TIERS = (("casual (< 10 bids)", 10), ("regular (10-99 bids)", 100), ("active (100-999 bids)", 1000),
                   ("power_bidder (1000+)", None))
TENURE_TIERS = (("new (< 90 days)", 90), ("early (3-12 months)", 365), ("established (1-5 years)", 1826),
                ("veteran (5+ years)", None))
RECENCY_TIERS = (("bid_last_30_days", 31), ("bid_31_365_days", 366), ("bid_over_year_ago", None))
NEVER_BID = "never_bid"


def tier(value: Column, tiers: tuple[tuple[str, int | None], ...]) -> Column:
    """The name of the first tier that ends above the value; null for null."""
    found = F
    for name, end in tiers:
        found = found.when(value < end if end is not None else value.isNotNull(), name)
    return found


def mart_of(valid: DataFrame, activity: DataFrame, accounts: DataFrame, territories: DataFrame,
            flags: DataFrame) -> DataFrame:
    """One row per response with its account's profile, activity, tiers and complaint flags."""
    profiles = accounts.join(F.broadcast(territories.select("territory_id", "region_name")), "territory_id", "left").select(
        "entity_id", "account_type", "region_name", "opened_at")
    tenure = F.datediff("nps_submitted_date", utc_date(F.col("opened_at")))
    return (valid.select(*RESPONSE_COLUMNS).join(profiles, "entity_id", "left")
            .join(activity, "response_id", "left").join(flags, "response_id", "left")
            .withColumn("account_tenure_days", tenure)
            .withColumns({
                "bidding_intensity_tier": tier(F.col("bids"), INTENSITY_TIERS),
                "account_tenure_tier": tier(F.col("account_tenure_days"), TENURE_TIERS),
                "bid_recency": F.when(F.col("bids") == 0, NEVER_BID).otherwise(
                    tier(F.col("days_since_last_bid"), RECENCY_TIERS))})
            .select(*RESPONSE_COLUMNS, "account_type", "region_name", "account_tenure_days", *ACTIVITY_COLUMNS,
                    "bidding_intensity_tier", "account_tenure_tier", "bid_recency", *FLAG_COLUMNS))


def enriched_response_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide response table to a new folder under the shared one; return it as read back."""
    t = Tables(spark, data_dir)
    valid = valid_responses(t.survey_responses)
    return written(mart_of(valid, enrichment_for(t), t.accounts, t.territories, flagged_snapshot(t)[1]), "enriched_responses")


def _tier_sql(value: str, tiers: tuple[tuple[str, int | None], ...]) -> str:
    return "CASE " + " ".join(f"WHEN {value} " + (f"< {end}" if end is not None else "IS NOT NULL") + f" THEN '{name}'"
                              for name, end in tiers) + " END"


ENRICHED_RESPONSE_MART_SQL = f"""WITH {S.VALID},
activity AS ({LOT_ACCOUNT_ENRICHMENT_SQL}),
flags AS ({APPLY_TOPIC_FLAGS_SQL}),
last_bid AS (
  SELECT v.response_id, max(CAST(b.bid_at AT TIME ZONE 'UTC' AS DATE)) AS day
  FROM valid v JOIN lot_bids b ON b.bidder_id = v.entity_id
    AND CAST(b.bid_at AT TIME ZONE 'UTC' AS DATE) <= v.nps_submitted_date GROUP BY 1
),
wide AS (
  SELECT v.*, a.* EXCLUDE (response_id), f.* EXCLUDE (response_id), c.account_type AS given_type, t.region_name AS region,
    CAST(v.nps_submitted_date - CAST(c.opened_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS tenure,
    CAST(v.nps_submitted_date - l.day AS INTEGER) AS since_bid
  FROM (SELECT {", ".join(RESPONSE_COLUMNS)} FROM valid) v LEFT JOIN activity a USING (response_id)
  LEFT JOIN flags f USING (response_id) LEFT JOIN accounts c ON c.entity_id = v.entity_id
  LEFT JOIN territories t ON t.territory_id = c.territory_id LEFT JOIN last_bid l ON l.response_id = v.response_id
)
SELECT {", ".join(RESPONSE_COLUMNS)}, given_type AS account_type, region AS region_name, tenure AS account_tenure_days,
  {", ".join("since_bid AS days_since_last_bid" if c == "days_since_last_bid" else c for c in ACTIVITY_COLUMNS)},
  {_tier_sql("bids", INTENSITY_TIERS)} AS bidding_intensity_tier, {_tier_sql("tenure", TENURE_TIERS)} AS account_tenure_tier,
  CASE WHEN bids = 0 THEN '{NEVER_BID}' ELSE {_tier_sql("since_bid", RECENCY_TIERS)} END AS bid_recency,
  {", ".join(FLAG_COLUMNS)}
FROM wide"""

QUERIES = ("enriched_response_mart",)
