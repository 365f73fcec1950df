"""Detractor segments and drill-downs: members, coverage, export rows and top accounts.

Segment membership is one scan: each response yields one row per segment predicate it
meets. Positions within a segment come from the distributed position operator, so a
segment holding most detractors is still numbered across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.functions.nps import DETRACTOR, PROMOTER, has_text
from lotpulse.operators.curation import valid_responses
from lotpulse.operators.positions import positions
from lotpulse.plans import sqlparts as S
from lotpulse.plans.transactions import nearest_for
from lotpulse.session import run_dir
from lotpulse.sources.export import read_csv, write_csv
from lotpulse.sources.tables import Tables

REPORT_YEAR = 2026


def preset_segments() -> dict[str, Column]:
    """The six preset detractor segments; text matches exactly."""
    return {
        "power_bidder": F.col("bidding_intensity_tier") == "power_bidder (1000+)",
        "buyer_and_seller": F.col("transaction_role") == "buyer_and_seller",
        "spike_quarter": (F.col("fiscal_year") == 2026) & (F.col("fiscal_quarter") == 2),
        "premium_bid": F.col("avg_bid_value_tier") == "premium ($50k+)",
        "lapsed_bidder": F.col("bid_recency") == "bid_over_year_ago",
        "veteran": F.col("account_tenure_tier") == "veteran (5+ years)",
    }


def members_of(valid: DataFrame, segments: dict[str, Column] | None = None) -> DataFrame:
    segs = segments or preset_segments()
    names = F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n))
                                      for n, p in segs.items()]))
    rows = (valid.where(F.col("nps_score_label") == DETRACTOR)
            .select(F.explode(names).alias("segment"), "response_id", "entity_id", "nps_score",
                    "lifetime_bids", "nps_comment"))
    order = [F.col("nps_score").asc(), F.col("lifetime_bids").desc_nulls_last(),
             F.col("response_id").asc()]
    return positions(rows, ["segment"], order, "member_rank")


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses in each of six preset detractor segments, numbered by score then bids."""
    return members_of(valid_responses(Tables(spark, data_dir).survey_responses))


def coverage_of(members: DataFrame, nearest: DataFrame, segments: list[str]) -> DataFrame:
    with_txn = nearest.select("response_id").distinct().withColumn("_t", F.lit(True))
    flagged = members.join(with_txn, "response_id", "left")
    counts = flagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(has_text()).alias("with_comment"),
        F.count_if(F.coalesce("_t", F.lit(False))).alias("with_transaction"))
    spark = members.sparkSession
    names = spark.createDataFrame([(s,) for s in segments], "segment string")
    per = names.join(counts, "segment", "left").select(
        "segment", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                     for c in ("members", "with_comment", "with_transaction")])
    total = per.agg(F.lit("total").alias("segment"),
                    *[F.sum(c).cast("long").alias(c) for c in ("members", "with_comment", "with_transaction")])
    return per.unionByName(total)


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preset segment: members, with comments, with a nearest transaction; plus total."""
    t = Tables(spark, data_dir)
    members = members_of(valid_responses(t.survey_responses))
    return coverage_of(members, nearest_for(t), list(preset_segments()))


DRILLDOWN_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()), T.StructField("response_id", T.LongType()),
    T.StructField("member_rank", T.IntegerType()), T.StructField("nps_score", T.IntegerType()),
    T.StructField("nps_comment", T.StringType()), T.StructField("segment_members", T.LongType()),
    T.StructField("txn_role", T.StringType()), T.StructField("lot_id", T.LongType()),
    T.StructField("contract_price", T.DecimalType(18, 2)), T.StructField("days_from_nps", T.IntegerType()),
])


def drilldown_of(members: DataFrame, nearest: DataFrame) -> DataFrame:
    """Members with segment size and their first transaction by role (buyer, then seller)."""
    first = nearest.groupBy("response_id").agg(F.min(F.struct(
        "txn_role", "lot_id", "contract_price", "days_from_nps")).alias("_t"))
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_members"))
    return (members.join(sizes, "segment").join(first, "response_id", "left")
            .select("segment", "response_id", "member_rank", "nps_score", "nps_comment",
                    "segment_members", "_t.txn_role", "_t.lot_id", "_t.contract_price",
                    "_t.days_from_nps"))


def drilldown_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the drill-down CSV (one row per segment member) and return it as read back."""
    t = Tables(spark, data_dir)
    members = members_of(valid_responses(t.survey_responses))
    rows = drilldown_of(members, nearest_for(t))
    path = f"{run_dir(spark, 'drilldown')}/rows"
    write_csv(rows, path, DRILLDOWN_SCHEMA.fieldNames())
    return read_csv(spark, path, DRILLDOWN_SCHEMA)


def presentation_of(rows: DataFrame) -> DataFrame:
    price = F.when(F.col("contract_price").isNull(), F.lit("N/A")).otherwise(
        F.concat(F.lit("$"), F.format_number(F.round(F.col("contract_price"), 0), 0)))
    days = F.col("days_from_nps")
    when_text = F.when(days >= 0, F.format_string("(%dd before)", days)).otherwise(
        F.format_string("(%dd after)", F.abs(days)))
    verb = F.when(F.col("txn_role") == "buyer", "Bought").otherwise("Sold")
    txn = F.when(F.col("txn_role").isNull(), F.lit("No transaction")).otherwise(
        F.concat_ws(" ", verb, F.col("lot_id").cast("string"), F.lit("for"), price, when_text))
    comment = F.when(has_text(), F.col("nps_comment")).otherwise(F.lit("(no comment)"))
    return rows.select("segment", "response_id", F.col("nps_score").cast("string").alias("score_text"),
                       price.alias("price_text"), txn.alias("txn_text"), comment.alias("comment_text"))


def presentation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export-ready drill-down text: money, transaction phrases and comment placeholders."""
    t = Tables(spark, data_dir)
    members = members_of(valid_responses(t.survey_responses))
    return presentation_of(drilldown_of(members, nearest_for(t)))


RESPONSE_CSV_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("entity_id", T.LongType()),
    T.StructField("nps_score", T.IntegerType()), T.StructField("nps_score_label", T.StringType()),
    T.StructField("nps_submitted_date", T.DateType()), T.StructField("nps_comment", T.StringType()),
])


def export_response_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled responses that carry a comment as a UTF-8 CSV folder and read it back."""
    valid = valid_responses(Tables(spark, data_dir).survey_responses).where("has_comment")
    path = f"{run_dir(spark, 'response_csv')}/responses"
    write_csv(valid, path, RESPONSE_CSV_SCHEMA.fieldNames())
    return read_csv(spark, path, RESPONSE_CSV_SCHEMA)


def segment_transactions_of(members: DataFrame, nearest: DataFrame) -> DataFrame:
    """Per segment and account: its members' nearest transactions in role order (buyer, then
    seller), each once. The list per account holds at most two roles per member response."""
    rows = members.select("segment", "response_id", "entity_id").join(nearest, "response_id")
    return (rows.groupBy("segment", "entity_id").agg(F.array_sort(F.collect_set(F.struct(
        "txn_role", "lot_id", "auction_date", "contract_price", "industry", "days_from_nps"))).alias("transactions")))


def segment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest transactions of each preset segment's accounts, grouped per account."""
    t = Tables(spark, data_dir)
    members = members_of(valid_responses(t.survey_responses))
    return segment_transactions_of(members, nearest_for(t))


def account_value() -> Column:
    return (F.coalesce(F.col("bought_hammer_total"), F.lit(0))
            + F.coalesce(F.col("sold_hammer_total"), F.lit(0))).cast("decimal(20,2)")


def top_by_value(rows: DataFrame, group: Column, k: int) -> DataFrame:
    """The k rows of highest account value per group (ties by response_id). ``row_number``
    under a constant bound lets Spark keep only k rows per group and task before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.col("account_value").desc(), F.col("response_id"))
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_overall(rows: DataFrame, k: int) -> DataFrame:
    """The k rows of highest account value (ties by response_id), ranked 1..k.

    ``orderBy().limit()`` runs as a take-ordered: each task keeps its own k best rows and
    only those are merged, so the rank window sees k rows, not the whole input.
    """
    order = [F.col("account_value").desc(), F.col("response_id")]
    return rows.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most valuable respondents: 50 detractors, 50 promoters, 100 commented detractors."""
    valid = valid_responses(Tables(spark, data_dir).survey_responses).withColumn(
        "account_value", account_value())
    lists = {"detractors": (F.col("nps_score_label") == DETRACTOR, 50),
             "promoters": (F.col("nps_score_label") == PROMOTER, 50),
             "commented_detractors": ((F.col("nps_score_label") == DETRACTOR) & F.col("has_comment"), 100)}
    parts = [top_overall(valid.where(cond), k).withColumn("list", F.lit(name))
             for name, (cond, k) in lists.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("list", "response_id", F.col("rank").cast("int"), "entity_id", "nps_score",
                      "account_value", "nps_comment")


def top_comments_per_label(spark: SparkSession, data_dir: str, k: int = 50,
                           report_year: int = REPORT_YEAR) -> DataFrame:
    """Report-year comments of the k most valuable accounts in each label."""
    valid = (valid_responses(Tables(spark, data_dir).survey_responses)
             .where((F.col("fiscal_year") == report_year) & F.col("has_comment"))
             .withColumn("account_value", account_value()))
    return top_by_value(valid, F.col("nps_score_label"), k).select(
        "nps_score_label", "response_id", F.col("rank").cast("int"), "account_value", "nps_comment")


# ---------------------------------------------------------------- reference SQL

_MEMBERS = f"""{S.VALID},
seg_rows AS (
  SELECT 'power_bidder' AS segment, * FROM valid WHERE nps_score_label = 'detractor' AND bidding_intensity_tier = 'power_bidder (1000+)'
  UNION ALL SELECT 'buyer_and_seller', * FROM valid WHERE nps_score_label = 'detractor' AND transaction_role = 'buyer_and_seller'
  UNION ALL SELECT 'spike_quarter', * FROM valid WHERE nps_score_label = 'detractor' AND fiscal_year = 2026 AND fiscal_quarter = 2
  UNION ALL SELECT 'premium_bid', * FROM valid WHERE nps_score_label = 'detractor' AND avg_bid_value_tier = 'premium ($50k+)'
  UNION ALL SELECT 'lapsed_bidder', * FROM valid WHERE nps_score_label = 'detractor' AND bid_recency = 'bid_over_year_ago'
  UNION ALL SELECT 'veteran', * FROM valid WHERE nps_score_label = 'detractor' AND account_tenure_tier = 'veteran (5+ years)'
),
members AS (
  SELECT segment, response_id, entity_id, nps_score, lifetime_bids, nps_comment,
    CAST(row_number() OVER (PARTITION BY segment ORDER BY nps_score, lifetime_bids DESC NULLS LAST, response_id) AS INTEGER) AS member_rank
  FROM seg_rows
)"""

SEGMENT_MEMBERS_SQL = f"WITH {_MEMBERS} SELECT * FROM members"


def _nearest_sql() -> str:
    from lotpulse.plans.transactions import _NEAREST
    return _NEAREST.replace(f"{S.VALID}, ", "", 1)


SEGMENT_COVERAGE_SQL = f"""WITH {_MEMBERS}, {_nearest_sql()},
names AS (SELECT unnest(['power_bidder', 'buyer_and_seller', 'spike_quarter', 'premium_bid', 'lapsed_bidder', 'veteran']) AS segment),
per AS (
  SELECT n.segment, count(m.response_id) AS members,
    count(*) FILTER (WHERE {S.has_text('m.nps_comment')}) AS with_comment,
    count(*) FILTER (WHERE m.response_id IN (SELECT response_id FROM nearest)) AS with_transaction
  FROM names n LEFT JOIN members m USING (segment) GROUP BY 1
)
SELECT * FROM per UNION ALL
SELECT 'total', sum(members), sum(with_comment), sum(with_transaction) FROM per"""

_DRILL = f"""{_MEMBERS}, {_nearest_sql()},
firsts AS (SELECT * FROM nearest QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY txn_role) = 1),
drill AS (
  SELECT m.segment, m.response_id, m.member_rank, m.nps_score, m.nps_comment,
    count(*) OVER (PARTITION BY m.segment) AS segment_members,
    f.txn_role, f.lot_id, f.contract_price, f.days_from_nps
  FROM members m LEFT JOIN firsts f USING (response_id)
)"""

DRILLDOWN_ROWS_SQL = f"WITH {_DRILL} SELECT * FROM drill"

PRESENTATION_TABLE_SQL = f"""WITH {_DRILL},
p AS (SELECT *, CASE WHEN contract_price IS NULL THEN 'N/A'
  ELSE '$' || format('{{:,}}', CAST(round(contract_price, 0) AS BIGINT)) END AS price_text FROM drill)
SELECT segment, response_id, CAST(nps_score AS VARCHAR) AS score_text, price_text,
  CASE WHEN txn_role IS NULL THEN 'No transaction'
       ELSE (CASE WHEN txn_role = 'buyer' THEN 'Bought' ELSE 'Sold' END) || ' ' || lot_id || ' for ' || price_text ||
            CASE WHEN days_from_nps >= 0 THEN ' (' || days_from_nps || 'd before)' ELSE ' (' || abs(days_from_nps) || 'd after)' END
  END AS txn_text,
  CASE WHEN {S.has_text('nps_comment')} THEN nps_comment ELSE '(no comment)' END AS comment_text
FROM p"""

EXPORT_RESPONSE_CSV_SQL = f"""WITH {S.VALID}
SELECT response_id, entity_id, nps_score, nps_score_label, nps_submitted_date, nps_comment
FROM valid WHERE has_comment"""

TOP_ACCOUNTS_SQL = f"""WITH {S.VALID},
l AS (
  SELECT 'detractors' AS list, 50 AS k, * FROM valid WHERE nps_score_label = 'detractor'
  UNION ALL SELECT 'promoters', 50, * FROM valid WHERE nps_score_label = 'promoter'
  UNION ALL SELECT 'commented_detractors', 100, * FROM valid WHERE nps_score_label = 'detractor' AND has_comment
)
SELECT list, response_id, CAST(rank AS INTEGER) AS rank, entity_id, nps_score,
  CAST(account_value AS DECIMAL(20,2)) AS account_value, nps_comment
FROM (SELECT *, row_number() OVER (PARTITION BY list ORDER BY account_value DESC, response_id) AS rank FROM l)
WHERE rank <= k"""

TOP_COMMENTS_PER_LABEL_SQL = f"""WITH {S.VALID}
SELECT nps_score_label, response_id, CAST(rank AS INTEGER) AS rank,
  CAST(account_value AS DECIMAL(20,2)) AS account_value, nps_comment
FROM (SELECT *, row_number() OVER (PARTITION BY nps_score_label ORDER BY account_value DESC, response_id) AS rank
      FROM valid WHERE fiscal_year = {REPORT_YEAR} AND has_comment)
WHERE rank <= 50"""


QUERIES = ("segment_transactions", "segment_members", "segment_coverage", "drilldown_rows", "presentation_table", "export_response_csv", "top_accounts", "top_comments_per_label")
