"""Declared schemas of the marketplace tables and a reader that enforces them.

Reading with a declared schema skips inference, keeps types stable across files and
lets Parquet prune columns and push filters for every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("entity_id", T.LongType()), ("opened_at", T.TimestampType()),
        ("account_type", T.StringType()), ("company_name", T.StringType()),
        ("state", T.StringType()), ("territory_id", T.IntegerType()),
        ("partner_user", T.BooleanType()),
    ),
    "survey_responses": _schema(
        ("response_id", T.LongType()), ("entity_id", T.LongType()),
        ("nps_score", T.IntegerType()), ("nps_comment", T.StringType()),
        ("nps_source", T.StringType()), ("nps_campaign_name", T.StringType()),
        ("nps_submitted_date", T.DateType()), ("loaded_at", T.TimestampType()),
        ("account_type", T.StringType()), ("company_name", T.StringType()),
        ("bidding_status", T.StringType()), ("partner_user", T.BooleanType()),
        ("transaction_role", T.StringType()), ("state", T.StringType()),
        ("region_name", T.StringType()), ("territory_name", T.StringType()),
        ("bought_item_count", T.LongType()), ("sold_item_count", T.LongType()),
        ("items_bid_on", T.LongType()), ("lifetime_bids", T.LongType()),
        ("wins", T.LongType()), ("serious_bids", T.LongType()),
        ("total_transaction_count", T.LongType()),
        ("bought_hammer_total", _MONEY), ("sold_hammer_total", _MONEY),
        ("avg_highest_bid", _MONEY),
        ("win_rate_pct", T.DoubleType()), ("serious_bid_pct", T.DoubleType()),
        ("account_tenure_days", T.DoubleType()),
        ("days_since_last_bid", T.IntegerType()), ("days_since_last_buy", T.IntegerType()),
        ("days_since_last_sell", T.IntegerType()),
        ("recent_bought_date", T.DateType()), ("recent_sold_date", T.DateType()),
        ("bidding_intensity_tier", T.StringType()), ("bidding_intent_tier", T.StringType()),
        ("win_rate_tier", T.StringType()), ("avg_bid_value_tier", T.StringType()),
        ("bid_recency", T.StringType()), ("account_tenure_tier", T.StringType()),
        ("customer_lifecycle_stage", T.StringType()), ("engagement_level", T.StringType()),
    ),
    "lots": _schema(
        ("lot_id", T.LongType()), ("auction_id", T.LongType()),
        ("seller_id", T.LongType()), ("buyer_id", T.LongType()),
        ("auction_date", T.DateType()), ("closed_at", T.TimestampType()),
        ("industry", T.StringType()), ("category", T.StringType()),
        ("make", T.StringType()), ("model", T.StringType()),
        ("model_year", T.IntegerType()), ("territory_id", T.IntegerType()),
        ("status", T.StringType()), ("contract_price", _MONEY), ("buyer_fee", _MONEY),
        ("bid_count", T.IntegerType()), ("loaded_at", T.TimestampType()),
    ),
    "lot_bids": _schema(
        ("bid_id", T.LongType()), ("lot_id", T.LongType()), ("bidder_id", T.LongType()),
        ("bid_at", T.TimestampType()), ("amount", _MONEY), ("bid_type", T.StringType()),
    ),
    "tag_replies": _schema(
        ("batch_id", T.LongType()), ("task", T.StringType()),
        ("response_ids", T.ArrayType(T.LongType())), ("reply", T.StringType()),
        ("replied_at", T.TimestampType()),
    ),
    "territories": _schema(
        ("territory_id", T.IntegerType()), ("territory_name", T.StringType()),
        ("district_id", T.IntegerType()), ("region_id", T.IntegerType()),
        ("region_name", T.StringType()),
    ),
    "week_goals": _schema(
        ("fiscal_year", T.IntegerType()), ("fiscal_week", T.IntegerType()),
        ("week_start", T.DateType()), ("alv_target", _MONEY),
    ),
    "topic_synonyms": _schema(("raw_topic", T.StringType()), ("final_topic", T.StringType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).lots``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def scan_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               where: str | None = None, limit: int | None = None) -> DataFrame:
    """Read a table with a projection, a SQL filter and an optional row limit; the projection
    and filter reach the Parquet scan."""
    df = read_table(spark, data_dir, name)
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df.limit(limit) if limit is not None else df
