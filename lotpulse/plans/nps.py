"""Net Promoter Score breakdowns: overall, per year, quarter, dimension, region and channel.

All measures are counts and sums over valid responses (one row per response_id, score
0-10), so every breakdown is a single partial-then-final aggregation. Breakdowns over
several dimensions explode each row into (dimension, value) pairs inside the map stage and
aggregate once, instead of scanning the table once per dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.nps import DETRACTOR, LABELS, PASSIVE, PROMOTER
from lotpulse.functions.numeric import (cents, mean_from_cents, pct, pct_units, ratio_round,
                                        ratio_units)
from lotpulse.operators.curation import valid_responses
from lotpulse.operators.ranks import exact_median
from lotpulse.plans import sqlparts as S
from lotpulse.sources.tables import Tables

REPORT_YEAR = 2026
NPS_GOAL = 65

ACCOUNT_DIMENSIONS = ("transaction_role", "bidding_intensity_tier", "win_rate_tier",
                      "engagement_level", "account_tenure_tier", "avg_bid_value_tier",
                      "bid_recency", "partner_user")
SEGMENT_DIMENSIONS = ("transaction_role", "engagement_level", "bidding_intensity_tier",
                      "bidding_intent_tier", "win_rate_tier", "avg_bid_value_tier",
                      "bid_recency", "account_tenure_tier", "customer_lifecycle_stage")
TREND_DIMENSIONS = ("engagement_level", "transaction_role", "account_tenure_tier")
BEHAVIOR_METRICS = ("items_bid_on", "lifetime_bids", "wins", "win_rate_pct",
                    "avg_highest_bid", "serious_bids")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_responses(Tables(spark, data_dir).survey_responses)


def _count_label(label: str) -> Column:
    return F.count_if(F.col("nps_score_label") == label)


def label_counts() -> list[Column]:
    """Aggregates every NPS measure is built from."""
    return [
        F.count(F.lit(1)).alias("responses"),
        F.sum("nps_score").alias("_score_sum"),
        _count_label(PROMOTER).alias("promoters"),
        _count_label(PASSIVE).alias("passives"),
        _count_label(DETRACTOR).alias("detractors"),
    ]


def with_measures(df: DataFrame, rounded_shares: bool) -> DataFrame:
    """Shares, mean score and NPS from label counts.

    ``rounded_shares`` takes NPS as the difference of the rounded shares; otherwise NPS is
    one rounding of 100 x (promoters - detractors) / responses.
    """
    n = F.col("responses")
    nps = ((pct_units("promoters", n) - pct_units("detractors", n)).cast("double") / 10
           if rounded_shares else ratio_round((F.col("promoters") - F.col("detractors")) * 100, n, 1))
    return df.withColumns({
        "avg_score": ratio_round("_score_sum", n, 1),
        "promoter_pct": pct("promoters", n),
        "passive_pct": pct("passives", n),
        "detractor_pct": pct("detractors", n),
        "nps": nps,
    }).drop("_score_sum")


def dimension_pairs(dims: tuple[str, ...]) -> Column:
    """One (dimension, value) struct per dimension, values as text."""
    return F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims
    ])).alias("_pair")


# ---------------------------------------------------------------- overall and yearly

def overall_summary(valid: DataFrame) -> DataFrame:
    n = F.col("total_responses")
    agg = valid.agg(
        F.count(F.lit(1)).alias("total_responses"), F.sum("nps_score").alias("_s"),
        F.min("nps_submitted_date").alias("earliest"), F.max("nps_submitted_date").alias("latest"),
        _count_label(PROMOTER).alias("_p"), _count_label(PASSIVE).alias("_m"),
        _count_label(DETRACTOR).alias("_d"))
    p_u, d_u = ratio_units(F.col("_p") * 100, n, 1), ratio_units(F.col("_d") * 100, n, 1)
    return agg.select(
        "total_responses", ratio_round("_s", n, 1).alias("avg_score"), "earliest", "latest",
        ratio_round(F.col("_p") * 100, n, 1).alias("promoter_pct"),
        ratio_round(F.col("_m") * 100, n, 1).alias("passive_pct"),
        ratio_round(F.col("_d") * 100, n, 1).alias("detractor_pct"),
        ((p_u - d_u).cast("double") / 10).alias("nps"))


def nps_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row survey summary: responses, mean score, date range, label shares and NPS."""
    return overall_summary(responses(spark, data_dir))


def yearly_measures(valid: DataFrame) -> DataFrame:
    n = F.col("responses")
    agg = valid.groupBy("fiscal_year").agg(
        *label_counts(),
        F.count_distinct("entity_id").alias("unique_accounts"),
        F.count_if("has_comment").alias("_comments"))
    return agg.withColumns({
        "avg_score": ratio_round("_score_sum", n, 1),
        "promoter_pct": pct("promoters", n),
        "passive_pct": pct("passives", n),
        "detractor_pct": pct("detractors", n),
        "_nps_u": ratio_units((F.col("promoters") - F.col("detractors")) * 100, n, 1),
        "_det_u": pct_units("detractors", n),
        "comment_pct": pct("_comments", n),
    }).withColumn("nps", F.col("_nps_u").cast("double") / 10)


def nps_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year: responses, accounts, mean score, label counts and shares, NPS, comments."""
    return yearly_measures(responses(spark, data_dir)).select(
        "fiscal_year", "responses", "unique_accounts", "avg_score", "promoters", "passives",
        "detractors", "promoter_pct", "detractor_pct", "nps", "comment_pct")


def headline(yearly: DataFrame, report_year: int = REPORT_YEAR, goal: int = NPS_GOAL) -> DataFrame:
    """The report year's row (else the latest year) with goal gap and change from year - 1.

    The prior year is found by an equality join on ``fiscal_year - 1``, so a gap in the years
    gives null changes rather than a comparison with an older year.
    """
    chosen = (yearly.orderBy((F.col("fiscal_year") == report_year).desc(), F.col("fiscal_year").desc())
              .limit(1))
    prior = yearly.select((F.col("fiscal_year") + 1).alias("fiscal_year"),
                          F.col("_nps_u").alias("_prior_nps_u"), F.col("_det_u").alias("_prior_det_u"))
    return chosen.join(prior, "fiscal_year", "left").select(
        "fiscal_year", "nps", F.lit(float(goal)).alias("goal"),
        ((F.col("_nps_u") - goal * 10).cast("double") / 10).alias("goal_gap"),
        "responses", "unique_accounts", "promoter_pct", "passive_pct", "detractor_pct",
        "avg_score", "comment_pct",
        ((F.col("_nps_u") - F.col("_prior_nps_u")).cast("double") / 10).alias("nps_change"),
        ((F.col("_det_u") - F.col("_prior_det_u")).cast("double") / 10).alias("detractor_change"))


def nps_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-year NPS against the goal of 65 and the change from the prior fiscal year."""
    return headline(yearly_measures(responses(spark, data_dir)))


def nps_quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal quarter: responses, mean score, label shares and NPS, labelled 'FY2026 Q2'."""
    agg = responses(spark, data_dir).groupBy("fiscal_year", "fiscal_quarter").agg(*label_counts())
    return with_measures(agg, rounded_shares=True).select(
        "fiscal_year", "fiscal_quarter",
        F.format_string("FY%d Q%d", "fiscal_year", "fiscal_quarter").alias("period"),
        "responses", "avg_score", "promoter_pct", "passive_pct", "detractor_pct", "nps")


# ---------------------------------------------------------------- breakdowns

def by_dimension(valid: DataFrame, dims: tuple[str, ...] = ACCOUNT_DIMENSIONS) -> DataFrame:
    agg = (valid.select(dimension_pairs(dims), "nps_score", "nps_score_label")
           .groupBy(F.col("_pair.dimension").alias("dimension"), F.col("_pair.value").alias("value"))
           .agg(*label_counts()))
    return with_measures(agg, rounded_shares=True).select(
        "dimension", "value", "responses", "avg_score", "promoter_pct", "passive_pct",
        "detractor_pct", "nps")


def nps_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPS measures per value of eight account dimensions; null is its own group."""
    return by_dimension(responses(spark, data_dir))


def by_region(valid: DataFrame, min_responses: int = 20) -> DataFrame:
    agg = (valid.groupBy(F.coalesce(F.col("region_name"), F.lit("Unknown")).alias("region"))
           .agg(*label_counts()).where(F.col("responses") >= min_responses))
    return with_measures(agg, rounded_shares=True).select(
        "region", "responses", "avg_score", "promoter_pct", "detractor_pct", "nps")


def nps_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPS per region (null as 'Unknown'), regions under twenty responses left out."""
    return by_region(responses(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per score and fiscal year; scores nobody gave are absent."""
    return (responses(spark, data_dir).groupBy("fiscal_year", "nps_score")
            .agg(F.count(F.lit(1)).alias("responses")))


def nps_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey channel and fiscal year: responses, mean score and detractor share."""
    agg = responses(spark, data_dir).groupBy("fiscal_year", "nps_source").agg(*label_counts())
    return with_measures(agg, rounded_shares=False).select(
        "fiscal_year", "nps_source", "responses", "avg_score", "detractor_pct")


def account_value_cents() -> Column:
    return F.coalesce(cents("bought_hammer_total"), F.lit(0)) + F.coalesce(cents("sold_hammer_total"), F.lit(0))


def comment_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and fiscal year: responses, comments, comment rate, mean score and value."""
    n = F.col("responses")
    return (responses(spark, data_dir).groupBy("fiscal_year", "nps_score_label")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if("has_comment").alias("comments"),
                 F.sum("nps_score").alias("_s"), F.sum(account_value_cents()).alias("_v"))
            .select("fiscal_year", "nps_score_label", "responses", "comments",
                    pct("comments", n).alias("comment_pct"), ratio_round("_s", n, 1).alias("avg_score"),
                    mean_from_cents("_v", n, 2).alias("avg_account_value")))


def segment_tables_of(valid: DataFrame, dims: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    n = F.col("responses")
    agg = (valid.select("fiscal_year", dimension_pairs(dims), "nps_score", "nps_score_label",
                        F.coalesce(cents("bought_hammer_total"), F.lit(0)).alias("_b"),
                        F.coalesce(cents("sold_hammer_total"), F.lit(0)).alias("_so"))
           .where(F.col("_pair.value").isNotNull())
           .groupBy("fiscal_year", F.col("_pair.dimension").alias("dimension"),
                    F.col("_pair.value").alias("value"))
           .agg(*label_counts(), F.sum("_b").alias("_bs"), F.sum("_so").alias("_ss")))
    return with_measures(agg, rounded_shares=False).select(
        "fiscal_year", "dimension", "value", "responses", "avg_score", "promoter_pct",
        "detractor_pct", "nps", mean_from_cents("_bs", n, 2).alias("avg_bought"),
        mean_from_cents("_ss", n, 2).alias("avg_sold"))


def segment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year, NPS by nine account dimensions with mean bought and sold totals.

    Rows come worst NPS first within a year.
    """
    return segment_tables_of(responses(spark, data_dir)).orderBy(
        "fiscal_year", "nps", "dimension", "value")


def segment_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, responses, detractor share and NPS for engagement, role and tenure values."""
    agg = (responses(spark, data_dir)
           .select("fiscal_year", dimension_pairs(TREND_DIMENSIONS), "nps_score", "nps_score_label")
           .where(F.col("_pair.value").isNotNull())
           .groupBy(F.col("_pair.dimension").alias("dimension"), F.col("_pair.value").alias("value"),
                    "fiscal_year")
           .agg(*label_counts()))
    return with_measures(agg, rounded_shares=False).select(
        "dimension", "value", "fiscal_year", "responses", "detractor_pct", "nps")


def engagement_value_profile(spark: SparkSession, data_dir: str,
                             report_year: int = REPORT_YEAR) -> DataFrame:
    """Report-year detractor share against mean account value per engagement level."""
    n = F.col("responses")
    return (responses(spark, data_dir)
            .where((F.col("fiscal_year") == report_year) & F.col("engagement_level").isNotNull())
            .groupBy("engagement_level")
            .agg(F.count(F.lit(1)).alias("responses"), _count_label(DETRACTOR).alias("_d"),
                 F.sum(account_value_cents()).alias("_v"))
            .select("engagement_level", "responses", pct("_d", n).alias("detractor_pct"),
                    mean_from_cents("_v", n, 0).alias("avg_total_dollars"))
            .orderBy(F.col("detractor_pct").desc(), "engagement_level"))


def behavior_by_label_of(valid: DataFrame, metrics: tuple[str, ...] = BEHAVIOR_METRICS,
                         report_year: int = REPORT_YEAR) -> DataFrame:
    """Mean and exact median of bidding metrics per label; empty labels still get rows.

    Integer metrics and money (in cents) are averaged exactly; medians come from the
    distributed rank operator. Values are scaled so that rounding ties are exact.
    """
    year = valid.where(F.col("fiscal_year") == report_year)
    scale = {m: (100 if m == "avg_highest_bid" else 1) for m in metrics}
    long_rows = year.select("nps_score_label", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 (F.col(m) * scale[m]).cast("double").alias("v")) for m in metrics])).alias("_m")
    ).select("nps_score_label", "_m.metric", "_m.v")
    stats = long_rows.groupBy("nps_score_label", "metric").agg(
        F.count("v").alias("_k"), F.sum("v").alias("_sum"))
    medians = exact_median(long_rows, ["nps_score_label", "metric"], "v")
    sizes = year.groupBy("nps_score_label").agg(F.count(F.lit(1)).alias("responses"))
    spark = valid.sparkSession
    grid = spark.createDataFrame([(lab, m, scale[m]) for lab in LABELS for m in metrics],
                                 "nps_score_label string, metric string, _scale int")
    out = (grid.join(sizes, "nps_score_label", "left").join(stats, ["nps_score_label", "metric"], "left")
           .join(medians, ["nps_score_label", "metric"], "left"))
    exact_mean = ratio_round(F.col("_sum").cast("long"), "_k", 2)
    money_mean = mean_from_cents(F.col("_sum").cast("long"), "_k", 2)
    mean = (F.when(F.col("metric") == "win_rate_pct", F.round(F.col("_sum") / F.col("_k"), 2))
            .when(F.col("_scale") == 100, money_mean).otherwise(exact_mean))
    median = F.when(F.col("_scale") == 100, F.round(F.col("median"), 0) / 100).otherwise(
        F.round(F.col("median"), 2))
    return out.select("nps_score_label", "metric",
                      F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
                      F.when(F.col("_k") > 0, mean).alias("mean"), median.alias("median"))


def behavior_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-year mean and median of six bidding metrics per label."""
    return behavior_by_label_of(responses(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

def _measures_sql(shares_rounded: bool, n: str = "count(*)") -> str:
    p, d, m = ("count(*) FILTER (WHERE nps_score_label = 'promoter')",
               "count(*) FILTER (WHERE nps_score_label = 'detractor')",
               "count(*) FILTER (WHERE nps_score_label = 'passive')")
    nps = (f"CAST({S.pct_units(p, n)} - {S.pct_units(d, n)} AS DOUBLE) / 10" if shares_rounded
           else S.ratio_round(f"100 * ({p} - {d})", n, 1))
    return (f"{n} AS responses, {S.ratio_round('sum(nps_score)', n, 1)} AS avg_score, "
            f"{S.pct(p, n)} AS promoter_pct, {S.pct(m, n)} AS passive_pct, "
            f"{S.pct(d, n)} AS detractor_pct, {nps} AS nps")


_P = "count(*) FILTER (WHERE nps_score_label = 'promoter')"
_M = "count(*) FILTER (WHERE nps_score_label = 'passive')"
_D = "count(*) FILTER (WHERE nps_score_label = 'detractor')"

NPS_OVERALL_SQL = f"""WITH {S.VALID}
SELECT count(*) AS total_responses, {S.ratio_round('sum(nps_score)', 'count(*)', 1)} AS avg_score,
  min(nps_submitted_date) AS earliest, max(nps_submitted_date) AS latest,
  {S.ratio_round(f'100 * {_P}', 'count(*)', 1)} AS promoter_pct,
  {S.ratio_round(f'100 * {_M}', 'count(*)', 1)} AS passive_pct,
  {S.ratio_round(f'100 * {_D}', 'count(*)', 1)} AS detractor_pct,
  CAST({S.ratio_units(f'100 * {_P}', 'count(*)', 1)} - {S.ratio_units(f'100 * {_D}', 'count(*)', 1)} AS DOUBLE) / 10 AS nps
FROM valid"""

_YEARLY = f"""yearly AS (
  SELECT fiscal_year, count(*) AS responses, count(DISTINCT entity_id) AS unique_accounts,
    {S.ratio_round('sum(nps_score)', 'count(*)', 1)} AS avg_score,
    {_P} AS promoters, {_M} AS passives, {_D} AS detractors,
    {S.pct(_P, 'count(*)')} AS promoter_pct, {S.pct(_M, 'count(*)')} AS passive_pct,
    {S.pct(_D, 'count(*)')} AS detractor_pct,
    {S.ratio_units(f'100 * ({_P} - {_D})', 'count(*)', 1)} AS nps_u,
    {S.pct_units(_D, 'count(*)')} AS det_u,
    {S.pct('count(*) FILTER (WHERE has_comment)', 'count(*)')} AS comment_pct
  FROM valid GROUP BY fiscal_year
)"""

NPS_BY_FISCAL_YEAR_SQL = f"""WITH {S.VALID}, {_YEARLY}
SELECT fiscal_year, responses, unique_accounts, avg_score, promoters, passives, detractors,
  promoter_pct, detractor_pct, CAST(nps_u AS DOUBLE) / 10 AS nps, comment_pct FROM yearly"""

NPS_HEADLINE_SQL = f"""WITH {S.VALID}, {_YEARLY},
chosen AS (SELECT * FROM yearly ORDER BY (fiscal_year = {REPORT_YEAR}) DESC, fiscal_year DESC LIMIT 1)
SELECT c.fiscal_year, CAST(c.nps_u AS DOUBLE) / 10 AS nps, CAST({NPS_GOAL} AS DOUBLE) AS goal,
  CAST(c.nps_u - {NPS_GOAL * 10} AS DOUBLE) / 10 AS goal_gap, c.responses, c.unique_accounts,
  c.promoter_pct, c.passive_pct, c.detractor_pct, c.avg_score, c.comment_pct,
  CAST(c.nps_u - p.nps_u AS DOUBLE) / 10 AS nps_change,
  CAST(c.det_u - p.det_u AS DOUBLE) / 10 AS detractor_change
FROM chosen c LEFT JOIN yearly p ON p.fiscal_year = c.fiscal_year - 1"""

NPS_QUARTERLY_TREND_SQL = f"""WITH {S.VALID}
SELECT fiscal_year, fiscal_quarter, printf('FY%d Q%d', fiscal_year, fiscal_quarter) AS period,
  {_measures_sql(True)}
FROM valid GROUP BY fiscal_year, fiscal_quarter"""

_DIM_UNION = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, nps_score, nps_score_label FROM valid"
    for d in ACCOUNT_DIMENSIONS)

NPS_BY_DIMENSION_SQL = f"""WITH {S.VALID}, pairs AS ({_DIM_UNION})
SELECT dimension, value, {_measures_sql(True)} FROM pairs GROUP BY dimension, value"""

NPS_BY_REGION_SQL = f"""WITH {S.VALID}
SELECT coalesce(region_name, 'Unknown') AS region, count(*) AS responses,
  {S.ratio_round('sum(nps_score)', 'count(*)', 1)} AS avg_score,
  {S.pct(_P, 'count(*)')} AS promoter_pct, {S.pct(_D, 'count(*)')} AS detractor_pct,
  CAST({S.pct_units(_P, 'count(*)')} - {S.pct_units(_D, 'count(*)')} AS DOUBLE) / 10 AS nps
FROM valid GROUP BY 1 HAVING count(*) >= 20"""

SCORE_DISTRIBUTION_SQL = f"""WITH {S.VALID}
SELECT fiscal_year, nps_score, count(*) AS responses FROM valid GROUP BY 1, 2"""

NPS_BY_SOURCE_SQL = f"""WITH {S.VALID}
SELECT fiscal_year, nps_source, count(*) AS responses,
  {S.ratio_round('sum(nps_score)', 'count(*)', 1)} AS avg_score, {S.pct(_D, 'count(*)')} AS detractor_pct
FROM valid GROUP BY 1, 2"""

_AV_CENTS = f"coalesce({S.cents('bought_hammer_total')}, 0) + coalesce({S.cents('sold_hammer_total')}, 0)"

COMMENT_STATS_BY_LABEL_SQL = f"""WITH {S.VALID}
SELECT fiscal_year, nps_score_label, count(*) AS responses,
  count(*) FILTER (WHERE has_comment) AS comments,
  {S.pct('count(*) FILTER (WHERE has_comment)', 'count(*)')} AS comment_pct,
  {S.ratio_round('sum(nps_score)', 'count(*)', 1)} AS avg_score,
  {S.mean_from_cents(f'sum({_AV_CENTS})', 'count(*)', 2)} AS avg_account_value
FROM valid GROUP BY 1, 2"""

_SEG_UNION = " UNION ALL ".join(
    f"SELECT fiscal_year, '{d}' AS dimension, {d} AS value, nps_score, nps_score_label, "
    f"bought_hammer_total, sold_hammer_total FROM valid WHERE {d} IS NOT NULL"
    for d in SEGMENT_DIMENSIONS)

SEGMENT_TABLES_SQL = f"""WITH {S.VALID}, pairs AS ({_SEG_UNION})
SELECT fiscal_year, dimension, value, count(*) AS responses,
  {S.ratio_round('sum(nps_score)', 'count(*)', 1)} AS avg_score,
  {S.pct(_P, 'count(*)')} AS promoter_pct, {S.pct(_D, 'count(*)')} AS detractor_pct,
  {S.ratio_round(f'100 * ({_P} - {_D})', 'count(*)', 1)} AS nps,
  {S.mean_from_cents(f"sum(coalesce({S.cents('bought_hammer_total')}, 0))", 'count(*)', 2)} AS avg_bought,
  {S.mean_from_cents(f"sum(coalesce({S.cents('sold_hammer_total')}, 0))", 'count(*)', 2)} AS avg_sold
FROM pairs GROUP BY 1, 2, 3"""

_YOY_UNION = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS value, fiscal_year, nps_score_label FROM valid "
    f"WHERE {d} IS NOT NULL" for d in TREND_DIMENSIONS)

SEGMENT_YEAR_OVER_YEAR_SQL = f"""WITH {S.VALID}, pairs AS ({_YOY_UNION})
SELECT dimension, value, fiscal_year, count(*) AS responses, {S.pct(_D, 'count(*)')} AS detractor_pct,
  {S.ratio_round(f'100 * ({_P} - {_D})', 'count(*)', 1)} AS nps
FROM pairs GROUP BY 1, 2, 3"""

ENGAGEMENT_VALUE_PROFILE_SQL = f"""WITH {S.VALID}
SELECT engagement_level, count(*) AS responses, {S.pct(_D, 'count(*)')} AS detractor_pct,
  {S.mean_from_cents(f'sum({_AV_CENTS})', 'count(*)', 0)} AS avg_total_dollars
FROM valid WHERE fiscal_year = {REPORT_YEAR} AND engagement_level IS NOT NULL GROUP BY 1"""

_BEH_UNION = " UNION ALL ".join(
    f"SELECT nps_score_label, '{m}' AS metric, "
    f"CAST({m} AS DOUBLE) * {100 if m == 'avg_highest_bid' else 1} AS v FROM year_rows"
    for m in BEHAVIOR_METRICS)

BEHAVIOR_BY_LABEL_SQL = f"""WITH {S.VALID},
year_rows AS (SELECT * FROM valid WHERE fiscal_year = {REPORT_YEAR}),
labels AS (SELECT unnest(['detractor', 'passive', 'promoter']) AS nps_score_label),
metrics AS (SELECT unnest({list(BEHAVIOR_METRICS)}) AS metric),
sizes AS (SELECT nps_score_label, count(*) AS responses FROM year_rows GROUP BY 1),
long_rows AS ({_BEH_UNION}),
stats AS (
  SELECT nps_score_label, metric, count(v) AS k, sum(v) AS s,
    quantile_cont(v, 0.5) AS med FROM long_rows GROUP BY 1, 2
)
SELECT l.nps_score_label, m.metric, coalesce(z.responses, 0) AS responses,
  CASE WHEN s.k > 0 THEN
    CASE WHEN m.metric = 'win_rate_pct' THEN round(s.s / s.k, 2)
         WHEN m.metric = 'avg_highest_bid' THEN {S.mean_from_cents('CAST(round(s.s) AS BIGINT)', 's.k', 2)}
         ELSE {S.ratio_round('CAST(s.s AS BIGINT)', 's.k', 2)} END END AS mean,
  CASE WHEN m.metric = 'avg_highest_bid' THEN round(s.med) / 100 ELSE round(s.med, 2) END AS median
FROM labels l CROSS JOIN metrics m
LEFT JOIN sizes z ON z.nps_score_label = l.nps_score_label
LEFT JOIN stats s ON s.nps_score_label = l.nps_score_label AND s.metric = m.metric"""


QUERIES = ("nps_overall", "nps_by_fiscal_year", "nps_headline", "nps_quarterly_trend", "nps_by_dimension", "nps_by_region", "score_distribution", "nps_by_source", "comment_stats_by_label", "segment_tables", "segment_year_over_year", "engagement_value_profile", "behavior_by_label")
