"""Weekly sales reports in hindsight: what late loads and corrections changed after a report ran.

A report shows each lot as it was known when the report ran. One pass over a lot's versions,
in the order in which they were loaded, tells which version that was and which one counts now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.operators.calendar_join import assign_week
from lotpulse.plans import sqlparts as S
from lotpulse.plans.weekly import WEEK, weeks
from lotpulse.sources.tables import Tables

REPORT_HOUR = 9
MICROS_PER_HOUR = 3_600_000_000


def report_times(week_goals: DataFrame) -> DataFrame:
    """The instant, in microseconds, at which each week's report runs: 09:00 UTC on the first
    Monday after the week has ended. The last week ends after seven days."""
    rows = weeks(week_goals)
    following = F.lead("week_start").over(Window.orderBy("week_start"))  # a row per week
    monday = F.next_day(F.date_sub(F.coalesce(following, F.date_add("week_start", 7)), 1), "Mon")
    return rows.select(*WEEK, "alv_target", (
        (F.unix_date(monday).cast("long") * 24 + REPORT_HOUR) * MICROS_PER_HOUR).alias("report_at"))


def restatements_of(lots: DataFrame, week_goals: DataFrame) -> DataFrame:
    """Items, revenue and goal status of every week as reported and as known now."""
    reports = report_times(week_goals)
    versions = (assign_week(lots.select("lot_id", "auction_date", "status", "contract_price",
                                        F.unix_micros("loaded_at").alias("loaded")), "auction_date", week_goals, "left")
                .join(F.broadcast(reports.select(*WEEK, "report_at")), WEEK, "left"))
    in_order = Window.partitionBy("lot_id").orderBy("loaded")
    later = F.min("loaded").over(in_order.rangeBetween(1, Window.unboundedFollowing))
    copy = F.row_number().over(Window.partitionBy("lot_id", "loaded").orderBy(F.lit(1)))
    sold = F.col("status") == "sold"
    known = versions.withColumn("_later", later).withColumn("_copy", copy).where("_copy = 1").select(
        *WEEK, "lot_id", "contract_price", (sold & F.col("_later").isNull()).alias("current"),
        (sold & (F.col("loaded") <= F.col("report_at"))
         & (F.col("_later").isNull() | (F.col("_later") > F.col("report_at")))).alias("reported"))
    views = ("reported", "current")
    by_lot = known.where("(reported or current) and fiscal_week is not null").groupBy("lot_id", *WEEK).agg(
        *[F.bool_or(v).alias(v) for v in views],
        *[F.sum(F.when(F.col(v), F.col("contract_price"))).alias(f"{v}_total") for v in views])
    by_week = by_lot.groupBy(*WEEK).agg(
        *[F.count_if(v).alias(f"{v}_items") for v in views],
        *[F.sum(f"{v}_total").alias(f"{v}_total") for v in views],
        F.count_if(F.col("current") & ~F.col("reported")).alias("added_lots"),
        F.count_if(F.col("reported") & ~F.col("current")).alias("removed_lots"))

    def status(view: str) -> Column:
        reached = F.col(f"{view}_total") >= F.col("alv_target") * F.col(f"{view}_items")
        return F.when(F.col(f"{view}_items") > 0, F.when(reached, "hit").otherwise("miss"))

    counts = ["reported_items", "current_items", "added_lots", "removed_lots"]
    full = reports.join(by_week, WEEK, "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("long") for c in counts}
        | {f"{v}_total": F.coalesce(f"{v}_total", F.lit(0)).cast("decimal(20,2)") for v in views})
    return full.withColumns({f"{v}_status": status(v) for v in views}).select(
        *WEEK, "reported_items", "current_items", "reported_total", "current_total", "reported_status", "current_status",
        "added_lots", "removed_lots", (~F.col("reported_status").eqNullSafe(F.col("current_status"))).alias("flipped"))


def weekly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which weekly reports were wrong in hindsight, and whether the goal outcome flipped."""
    t = Tables(spark, data_dir)
    return restatements_of(t.lots, t.week_goals)


def _status_sql(view: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE {view}) > 0 THEN CASE WHEN coalesce(sum(price) FILTER (WHERE {view}), 0) "
            f">= any_value(alv_target) * count(*) FILTER (WHERE {view}) THEN 'hit' ELSE 'miss' END END")


WEEKLY_RESTATEMENTS_SQL = f"""WITH {S.WEEK_DAYS},
versions AS (
  SELECT v.*, wd.fiscal_year, wd.fiscal_week FROM (SELECT DISTINCT ON (lot_id, loaded_at) * FROM lots) v
  LEFT JOIN week_days wd ON {S.week_of('v.auction_date')}
),
ends AS (
  SELECT *, coalesce(lead(week_start) OVER (ORDER BY week_start), week_start + 7) AS ended
  FROM (SELECT DISTINCT ON (fiscal_year, fiscal_week) * FROM week_goals)
),
reports AS (
  SELECT *, (CAST(ended + CAST((8 - isodow(ended)) % 7 AS INTEGER) AS TIMESTAMP) + INTERVAL 9 HOUR) AT TIME ZONE 'UTC' AS report_at FROM ends
),
seen AS (
  SELECT r.fiscal_year AS y, r.fiscal_week AS w, v.* FROM reports r JOIN versions v ON v.loaded_at <= r.report_at
  QUALIFY row_number() OVER (PARTITION BY r.fiscal_year, r.fiscal_week, v.lot_id ORDER BY v.loaded_at DESC) = 1
),
now AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY loaded_at DESC) = 1),
rows AS (
  SELECT y AS fiscal_year, w AS fiscal_week, lot_id, contract_price AS price, true AS reported, false AS current
  FROM seen WHERE y = fiscal_year AND w = fiscal_week AND status = 'sold'
  UNION ALL
  SELECT fiscal_year, fiscal_week, lot_id, contract_price, false, true FROM now WHERE status = 'sold'
),
shown AS (
  SELECT *, count(*) OVER (PARTITION BY fiscal_year, fiscal_week, lot_id) = 2 AS in_both FROM rows WHERE fiscal_week IS NOT NULL
)
SELECT r.fiscal_year, r.fiscal_week, count(*) FILTER (WHERE reported) AS reported_items, count(*) FILTER (WHERE current) AS current_items,
  CAST(coalesce(sum(price) FILTER (WHERE reported), 0) AS DECIMAL(20,2)) AS reported_total,
  CAST(coalesce(sum(price) FILTER (WHERE current), 0) AS DECIMAL(20,2)) AS current_total,
  {_status_sql("reported")} AS reported_status, {_status_sql("current")} AS current_status,
  count(*) FILTER (WHERE current AND NOT in_both) AS added_lots, count(*) FILTER (WHERE reported AND NOT in_both) AS removed_lots,
  {_status_sql("reported")} IS DISTINCT FROM {_status_sql("current")} AS flipped
FROM reports r LEFT JOIN shown s USING (fiscal_year, fiscal_week) GROUP BY 1, 2"""

QUERIES = ("weekly_restatements",)
