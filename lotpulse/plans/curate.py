"""Curation jobs: clean response, lot and bid tables, with bad rows set aside.

Each job reads with a declared schema, splits rows into kept and quarantined, writes both
as Parquet under a fresh folder of the shared output location, and returns the kept rows as
read back from storage, so what callers see is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.nps import valid_score
from lotpulse.operators.curation import (clean_bids, current_lots, distinct_by_key,
                                         label_responses)
from lotpulse.plans import sqlparts as S
from lotpulse.session import run_dir
from lotpulse.sources.tables import Tables

RESPONSE_COLUMNS = ["response_id", "entity_id", "nps_score", "nps_score_label", "fiscal_year",
                    "fiscal_quarter", "has_comment", "nps_submitted_date"]
LOT_COLUMNS = ["lot_id", "auction_id", "seller_id", "buyer_id", "auction_date", "industry",
               "category", "territory_id", "status", "contract_price", "buyer_fee", "bid_count",
               "loaded_at"]
BID_COLUMNS = ["bid_id", "lot_id", "bidder_id", "bid_at", "amount", "bid_type"]


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def split_responses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine): one labelled row per response_id with a 0-10 score, and the
    rows whose score is null or out of range."""
    curated = label_responses(distinct_by_key(raw.where(valid_score()), "response_id"))
    quarantine = raw.where(~F.coalesce(valid_score(), F.lit(False)))
    return curated, quarantine


def curate_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated response table (all source columns plus label, fiscal year and
    quarter, comment flag), partitioned by fiscal year, and its quarantine."""
    out = run_dir(spark, "curated_responses")
    curated, quarantine = split_responses(Tables(spark, data_dir).survey_responses)
    _write(curated, f"{out}/responses", ["fiscal_year"])
    _write(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/responses").select(*RESPONSE_COLUMNS)


def curate_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-lots table: the latest version of each lot, tidy industry text."""
    out = run_dir(spark, "current_lots")
    _write(current_lots(Tables(spark, data_dir).lots), f"{out}/lots")
    return spark.read.parquet(f"{out}/lots").select(*LOT_COLUMNS)


def split_bids(bids: DataFrame, lots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, orphans): distinct bids whose lot exists, and those whose lot does not."""
    known = lots.select("lot_id")
    distinct = clean_bids(bids)
    return (distinct.join(known, "lot_id", "left_semi"),
            distinct.join(known, "lot_id", "left_anti"))


def flag_orphans(bids: DataFrame, lots: DataFrame) -> DataFrame:
    """Distinct bids with ``quarantined`` true when their lot does not exist."""
    known = lots.select("lot_id").distinct().withColumn("_known", F.lit(True))
    return (clean_bids(bids).join(known, "lot_id", "left")
            .withColumn("quarantined", F.col("_known").isNull()).drop("_known"))


def curate_lot_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean bids and the quarantine of bids for unknown lots in one pass, as the two
    partitions of one table (quarantined=false and quarantined=true)."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "clean_bids")
    _write(flag_orphans(t.lot_bids, t.lots).select(*BID_COLUMNS, "quarantined"), f"{out}/bids", ["quarantined"])
    return spark.read.parquet(f"{out}/bids/quarantined=false").select(*BID_COLUMNS)


CURATE_SURVEY_RESPONSES_SQL = f"""WITH {S.VALID}
SELECT response_id, entity_id, nps_score, nps_score_label, fiscal_year, fiscal_quarter,
  has_comment, nps_submitted_date FROM valid"""

CURATE_LOTS_SQL = f"""WITH {S.CURRENT_LOTS}
SELECT lot_id, auction_id, seller_id, buyer_id, auction_date, industry, category, territory_id,
  status, contract_price, buyer_fee, bid_count, loaded_at FROM current_lots"""

CURATE_LOT_BIDS_SQL = f"""WITH {S.CLEAN_BIDS}
SELECT bid_id, lot_id, bidder_id, bid_at, amount, bid_type FROM clean_bids
WHERE lot_id IN (SELECT lot_id FROM lots)"""


QUERIES = ("curate_survey_responses", "curate_lots", "curate_lot_bids")
