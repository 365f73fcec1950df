"""Significance tests of detractor rates and account metrics.

Spark reduces rows to counts (or rank sums), and each test is a column expression over
those counts, so any number of comparisons runs in one job. Significance is p < 0.05,
without multiple-test correction. The test population is responses scoring 0-6
(detractor, target 1) or 9-10 (promoter, target 0).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.functions.calendar import fiscal_quarter
from lotpulse.functions.nps import DETRACTOR, PROMOTER
from lotpulse.functions.stats import (chi2_tail, cohens_h, effect_size, log_factorial,
                                      normal_tail, pooled_z, two_sided_p)
from lotpulse.operators.curation import valid_responses
from lotpulse.operators.ranks import median_of_counts, ranked_values, value_counts
from lotpulse.plans import sqlparts as S
from lotpulse.plans.nps import SEGMENT_DIMENSIONS
from lotpulse.plans.transactions import nearest_for
from lotpulse.sources.tables import Tables

ALPHA = 0.05
MIN_SIDE = 5
MIN_TOGETHER = 20
FISHER_SLACK = 1e-7
RANK_METRICS = ("bought_item_count", "sold_item_count", "bought_hammer_total", "sold_hammer_total",
                "lifetime_bids", "wins", "win_rate_pct", "avg_highest_bid", "serious_bid_pct",
                "account_tenure_days")


def test_population(valid: DataFrame) -> DataFrame:
    """Detractors and promoters only, with ``is_detractor``."""
    return (valid.where(F.col("nps_score_label").isin(DETRACTOR, PROMOTER))
            .withColumn("is_detractor", F.col("nps_score_label") == DETRACTOR))


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_population(valid_responses(Tables(spark, data_dir).survey_responses))


def _tier(col: str, *values: str) -> Column:
    return F.col(col).isin(*values)


def cohort_pairs() -> dict[str, tuple[Column, Column]]:
    """Six cohort pairs (A, B) whose detractor rates are compared."""
    return {
        "power_bidder_vs_casual": (_tier("bidding_intensity_tier", "power_bidder (1000+)"),
                                   _tier("bidding_intensity_tier", "casual (< 10 bids)")),
        "buyer_and_seller_vs_buyer_only": (_tier("transaction_role", "buyer_and_seller"),
                                           _tier("transaction_role", "buyer_only")),
        "veteran_vs_new_early": (_tier("account_tenure_tier", "veteran (5+ years)"),
                                 _tier("account_tenure_tier", "new (< 90 days)", "early (3-12 months)")),
        "lapsed_vs_recent": (_tier("bid_recency", "bid_over_year_ago"),
                             _tier("bid_recency", "bid_last_30_days")),
        "partner_vs_non_partner": (F.col("partner_user") == F.lit(True),
                                   F.col("partner_user") == F.lit(False)),
        "premium_vs_micro": (_tier("avg_bid_value_tier", "premium ($50k+)"),
                             _tier("avg_bid_value_tier", "micro (< $1k)")),
    }


def interaction_pairs() -> dict[str, tuple[Column, Column]]:
    """Two-condition cohort pairs for exact tests."""
    power = _tier("bidding_intensity_tier", "power_bidder (1000+)")
    veteran = _tier("account_tenure_tier", "veteran (5+ years)")
    lapsed = _tier("bid_recency", "bid_over_year_ago")
    return {
        "power_win": (power & (F.col("win_rate_pct") < 5), power & (F.col("win_rate_pct") >= 10)),
        "veteran_role": (veteran & _tier("transaction_role", "buyer_and_seller"),
                         veteran & _tier("transaction_role", "buyer_only")),
        "lapsed_engagement": (lapsed & _tier("engagement_level", "high", "very_high"),
                              lapsed & _tier("engagement_level", "low", "medium")),
    }


def pair_counts(pop: DataFrame, pairs: dict[str, tuple[Column, Column]], name: str = "pair") -> DataFrame:
    """One row per pair with n and detractors of each side, from a single aggregation."""
    d = F.col("is_detractor")
    aggs = []
    for i, (a, b) in enumerate(pairs.values()):
        a, b = F.coalesce(a, F.lit(False)), F.coalesce(b, F.lit(False))
        aggs += [F.count_if(a).alias(f"na{i}"), F.count_if(a & d).alias(f"da{i}"),
                 F.count_if(b).alias(f"nb{i}"), F.count_if(b & d).alias(f"db{i}")]
    one = pop.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias(name), F.col(f"na{i}").alias("n_a"), F.col(f"da{i}").alias("detractors_a"),
                 F.col(f"nb{i}").alias("n_b"), F.col(f"db{i}").alias("detractors_b"))
        for i, p in enumerate(pairs)])).alias("_p")
    return one.select(rows).select("_p.*")


def z_test_columns(df: DataFrame) -> DataFrame:
    da, na, db, nb = (F.col(c).cast("double") for c in ("detractors_a", "n_a", "detractors_b", "n_b"))
    return df.withColumn("z", pooled_z(da, na, db, nb)).withColumn("p_value", two_sided_p(F.col("z")))


def cohort_rate_tests_of(pop: DataFrame) -> DataFrame:
    counts = z_test_columns(pair_counts(pop, cohort_pairs()))
    skipped = (F.col("n_a") < MIN_SIDE) | (F.col("n_b") < MIN_SIDE)
    h = cohens_h(F.col("detractors_a") / F.col("n_a"), F.col("detractors_b") / F.col("n_b"))
    return counts.select(
        "pair", "n_a", "detractors_a", "n_b", "detractors_b",
        F.when(~skipped, F.col("z")).alias("z"), F.when(~skipped, F.col("p_value")).alias("p_value"),
        F.when(~skipped, h).alias("h"), F.when(~skipped, effect_size(h, 0.2, 0.5)).alias("effect"),
        skipped.alias("skipped"))


def cohort_rate_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detractor rates of six cohort pairs: pooled z-test and Cohen's h."""
    return cohort_rate_tests_of(population(spark, data_dir))


# ---------------------------------------------------------------- Fisher exact test

def fisher_p(df: DataFrame, key: str) -> DataFrame:
    """Two-sided Fisher exact p of each row's 2x2 table (n_a, detractors_a, n_b, detractors_b).

    The hypergeometric support is exploded (clipped to 40 standard deviations around the
    mode, where the dropped mass is below double precision), weighted by closed-form log
    probabilities, and summed where no likelier than the observed table.
    """
    r1, r2 = F.col("n_a").cast("long"), F.col("n_b").cast("long")
    c1 = (F.col("detractors_a") + F.col("detractors_b")).cast("long")
    n = r1 + r2
    lo, hi = F.greatest(F.lit(0).cast("long"), c1 - r2), F.least(r1, c1)
    # Products of counts are taken as doubles: as integers they overflow on large tables.
    r1_, r2_, c1_, n_ = (c.cast("double") for c in (r1, r2, c1, n))
    sd = F.sqrt(r1_ * r2_ * c1_ * (n_ - c1_) / (n_ * n_ * F.greatest(n_ - 1, F.lit(1.0))))
    mode = F.floor((r1_ + 1) * (c1_ + 1) / (n_ + 2)).cast("long")
    mode = F.least(F.greatest(mode, lo), hi)
    span = (F.ceil(sd * 40) + 1).cast("long")

    def logp(x: Column) -> Column:
        return -(log_factorial(x) + log_factorial(r1 - x) + log_factorial(c1 - x)
                 + log_factorial(r2 - c1 + x))

    base = df.withColumns({
        "_lo": F.greatest(lo, mode - span), "_hi": F.least(hi, mode + span),
        "_ref": logp(mode), "_obs": logp(F.col("detractors_a").cast("long"))})
    support = (base.select(key, "n_a", "n_b", "detractors_a", "detractors_b", "_ref", "_obs",
                           F.explode(F.sequence("_lo", "_hi")).alias("_x"))
               .withColumn("_lp", logp(F.col("_x"))))
    w = F.exp(F.col("_lp") - F.col("_ref"))
    slack = math.log1p(FISHER_SLACK)
    sums = support.groupBy(key).agg(
        F.sum(F.when(F.col("_lp") <= F.col("_obs") + slack, w).otherwise(0.0)).alias("_in"),
        F.sum(w).alias("_all"))
    return df.join(sums, key, "left").withColumn(
        "fisher_p", F.least(F.lit(1.0), F.col("_in") / F.col("_all"))).drop("_in", "_all")


def exact_interaction_tests_of(pop: DataFrame) -> DataFrame:
    counts = pair_counts(pop, interaction_pairs())
    skipped = (F.col("n_a") < MIN_SIDE) | (F.col("n_b") < MIN_SIDE)
    tested = fisher_p(counts.where(~skipped), "pair").select("pair", "fisher_p")
    return counts.join(tested, "pair", "left").select(
        "pair", "n_a", "detractors_a", "n_b", "detractors_b",
        F.when(~skipped, F.col("fisher_p")).alias("p_value"),
        F.coalesce(F.when(~skipped, F.col("fisher_p") < ALPHA), F.lit(False)).alias("significant"),
        skipped.alias("skipped"))


def exact_interaction_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Fisher exact tests of detractor rates between two-condition cohorts."""
    return exact_interaction_tests_of(population(spark, data_dir))


# ---------------------------------------------------------------- quarters

def period_spike_of(pop: DataFrame) -> DataFrame:
    """The quarter of the last answer is incomplete unless that is its last day; then it is no part
    of the other quarters that each one is compared with."""
    everything = Window.partitionBy(F.lit(1))  # a row per quarter
    q = pop.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_detractor").alias("detractors"),
        F.max("nps_submitted_date").alias("_day"))
    ended = fiscal_quarter(F.date_add("_day", 1)) != F.col("fiscal_quarter")
    counts = ended | (F.col("_day") < F.max("_day").over(everything))
    q = q.withColumns({"_n": F.when(counts, F.col("n")).otherwise(0), "_d": F.when(counts, F.col("detractors")).otherwise(0)})
    q = q.withColumns({"_N": F.sum("_n").over(everything) - F.col("_n"), "_D": F.sum("_d").over(everything) - F.col("_d")})
    prior = q.select((F.col("fiscal_year") + 1).alias("fiscal_year"), "fiscal_quarter",
                     F.col("n").alias("_pn"), F.col("detractors").alias("_pd"))
    q = q.join(prior, ["fiscal_year", "fiscal_quarter"], "left")
    d, n = F.col("detractors").cast("double"), F.col("n").cast("double")
    q = q.withColumns({"z_vs_rest": pooled_z(d, n, F.col("_D").cast("double"), F.col("_N").cast("double")),
                       "z_vs_prior_year": pooled_z(d, n, F.col("_pd").cast("double"), F.col("_pn").cast("double"))})
    q = q.withColumns({"p_vs_rest": two_sided_p(F.col("z_vs_rest")),
                       "p_vs_prior_year": two_sided_p(F.col("z_vs_prior_year"))})
    return q.select(
        "fiscal_year", "fiscal_quarter", "n", "detractors", (d / n).alias("rate"), "z_vs_rest", "p_vs_rest",
        (F.col("p_vs_rest") < ALPHA).alias("significant_vs_rest"), "z_vs_prior_year", "p_vs_prior_year")


def period_spike_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fiscal quarter's detractor rate against all other quarters and the year before."""
    return period_spike_of(population(spark, data_dir))


# ---------------------------------------------------------------- rank-sum tests

def rank_sum_of(pop: DataFrame, metrics: tuple[str, ...] = RANK_METRICS) -> DataFrame:
    long_rows = pop.select("is_detractor", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics
    ])).alias("_m")).select("is_detractor", "_m.metric", "_m.v")
    # Everything below comes from one count of the rows per metric, side and value.
    sides = value_counts(long_rows, ["metric", "is_detractor"], "v")
    detractor = F.col("is_detractor")
    ranked = ranked_values(sides.groupBy("metric", "value").agg(
        F.sum("cnt").alias("cnt"), F.sum(F.when(detractor, F.col("cnt")).otherwise(0)).alias("cnt_true")), ["metric"])
    sums = ranked.groupBy("metric").agg(
        F.sum(F.col("cnt_true") * (F.col("below") + (F.col("cnt") + 1) / 2)).alias("_r1"),
        F.sum("cnt_true").alias("n_detractor"), F.sum(F.col("cnt") - F.col("cnt_true")).alias("n_promoter"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("_ties"))

    def mean_of(side: Column) -> Column:
        return F.sum(F.when(side, F.col("value") * F.col("cnt"))) / F.sum(F.when(side, F.col("cnt")))

    means = sides.groupBy("metric").agg(mean_of(detractor).alias("mean_detractor"),
                                        mean_of(~detractor).alias("mean_promoter"))
    med = median_of_counts(sides, ["metric", "is_detractor"]).groupBy("metric").agg(
        F.max(F.when(detractor, F.col("median"))).alias("median_detractor"),
        F.max(F.when(~detractor, F.col("median"))).alias("median_promoter"))
    n1, n2 = F.col("n_detractor").cast("double"), F.col("n_promoter").cast("double")
    n = n1 + n2
    u = F.col("_r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * ((n + 1) - F.col("_ties") / (n * (n - 1))))
    u_big = F.greatest(u, n1 * n2 - u)
    z = (u_big - mu - 0.5) / sigma
    p = F.when(sigma > 0, F.least(F.lit(1.0), 2 * _upper(z))).otherwise(1.0)
    r = 1 - 2 * u / (n1 * n2)
    return (sums.join(means, "metric").join(med, "metric")
            .where((F.col("n_detractor") >= MIN_SIDE) & (F.col("n_promoter") >= MIN_SIDE))
            .select("metric", F.col("n_detractor").cast("long"), F.col("n_promoter").cast("long"),
                    "mean_detractor", "mean_promoter", "median_detractor", "median_promoter",
                    u.alias("u"), p.alias("p_value"), r.alias("r"), effect_size(r, 0.1, 0.3).alias("effect"),
                    F.when(F.col("mean_detractor") > F.col("mean_promoter"), "higher").otherwise("lower")
                    .alias("direction")))


def _upper(z: Column) -> Column:
    """P(Z > z) for signed z."""
    return F.when(z >= 0, normal_tail(z)).otherwise(1 - normal_tail(z))


def rank_sum_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney tests of ten account metrics, detractors against promoters."""
    return rank_sum_of(population(spark, data_dir))


# ---------------------------------------------------------------- chi-square

def independence_of(valid: DataFrame, dims: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Pearson chi-square of each dimension against the label, from observed cells only:
    chi2 = sum(O^2 / E) - N, since cells with O = 0 add nothing to that sum."""
    cells = (valid.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims
    ])).alias("_p"), "nps_score_label").where(F.col("_p.value").isNotNull())
        .groupBy(F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"), "nps_score_label")
        .agg(F.count(F.lit(1)).alias("o")))
    by_dim = Window.partitionBy("dimension")
    cells = cells.withColumns({
        "_row": F.sum("o").over(Window.partitionBy("dimension", "value")),
        "_col": F.sum("o").over(Window.partitionBy("dimension", "nps_score_label")),
        "_n": F.sum("o").over(by_dim)})
    stats = cells.groupBy("dimension").agg(
        (F.sum(F.col("o").cast("double") * F.col("o") * F.col("_n") / (F.col("_row").cast("double") * F.col("_col")))
         - F.first("_n")).alias("_chi2"),
        F.count_distinct("value").alias("_r"), F.count_distinct("nps_score_label").alias("_c"))
    names = valid.sparkSession.createDataFrame([(d,) for d in dims], "dimension string")
    ok = (F.col("_r") >= 2) & (F.col("_c") >= 2)
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    p = chi2_tail(F.col("_chi2"), dof)
    return names.join(stats, "dimension", "left").select(
        "dimension", F.when(ok, F.round("_chi2", 2)).alias("chi2"), F.when(ok, dof).alias("dof"),
        F.when(ok, F.round(p, 6)).alias("p_value"),
        F.coalesce(F.when(ok, p < ALPHA), F.lit(False)).alias("significant"))


def independence_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each account dimension against the three NPS labels."""
    return independence_of(valid_responses(Tables(spark, data_dir).survey_responses))


def rank_dimensions_of(tests: DataFrame) -> DataFrame:
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("significant").desc(),
                                             F.col("p_value").asc_nulls_last(), "dimension")
    return tests.select("dimension", "significant", "p_value",
                        F.row_number().over(w).cast("int").alias("position"))


def rank_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimensions ordered by chi-square significance, then p-value, untestable last."""
    return rank_dimensions_of(independence_tests(spark, data_dir))


# ---------------------------------------------------------------- transaction proximity

def proximity_of(pop: DataFrame, nearest: DataFrame, days: int = 30) -> DataFrame:
    prior = (nearest.where(F.col("days_from_nps") >= 0).groupBy("response_id")
             .agg(F.min("days_from_nps").alias("_days")))
    rows = pop.select("response_id", "is_detractor").join(prior, "response_id", "left")
    has, near = F.col("_days").isNotNull(), F.col("_days") <= days
    d = F.col("is_detractor")
    agg = rows.agg(
        F.count_if(has).alias("a1"), F.count_if(has & d).alias("b1"),
        F.count_if(~has).alias("a2"), F.count_if(~has & d).alias("b2"),
        F.count_if(has & near).alias("a3"), F.count_if(has & near & d).alias("b3"),
        F.count_if(has & ~near).alias("a4"), F.count_if(has & ~near & d).alias("b4"))
    tests = agg.select(F.explode(F.array(
        F.struct(F.lit("prior_vs_none").alias("test"), F.col("a1").alias("n_a"), F.col("b1").alias("detractors_a"),
                 F.col("a2").alias("n_b"), F.col("b2").alias("detractors_b")),
        F.struct(F.lit("within_30_days").alias("test"), F.col("a3").alias("n_a"), F.col("b3").alias("detractors_a"),
                 F.col("a4").alias("n_b"), F.col("b4").alias("detractors_b")))).alias("_t")).select("_t.*")
    a, b, z_test = F.col("n_a"), F.col("n_b"), F.col("test") == "prior_vs_none"
    tests = tests.withColumn("skipped", (a < MIN_SIDE) | (b < MIN_SIDE) | (~z_test & (a + b < MIN_TOGETHER)))
    sides = ["test", "n_a", "detractors_a", "n_b", "detractors_b"]
    tested = tests.where(~F.col("skipped")).drop("skipped")
    none = F.lit(None).cast("double")
    results = (z_test_columns(tested.where(z_test)).select("test", F.col("z").alias("statistic"), "p_value")
               .unionByName(fisher_p(tested.where(~z_test), "test").select(
                   "test", none.alias("statistic"), F.col("fisher_p").alias("p_value"))))
    return tests.join(results, "test", "left").select(*sides, "statistic", "p_value", "skipped")


def transaction_proximity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detractor rate with a prior transaction against none, and within 30 days against over."""
    t = Tables(spark, data_dir)
    return proximity_of(test_population(valid_responses(t.survey_responses)), nearest_for(t))


# ---------------------------------------------------------------- reference SQL

_POP = f"""{S.VALID},
pop AS (SELECT *, nps_score_label = 'detractor' AS is_detractor FROM valid
        WHERE nps_score_label IN ('detractor', 'promoter'))"""

_COHORT_SQL = {
    "power_bidder_vs_casual": ("bidding_intensity_tier = 'power_bidder (1000+)'", "bidding_intensity_tier = 'casual (< 10 bids)'"),
    "buyer_and_seller_vs_buyer_only": ("transaction_role = 'buyer_and_seller'", "transaction_role = 'buyer_only'"),
    "veteran_vs_new_early": ("account_tenure_tier = 'veteran (5+ years)'", "account_tenure_tier IN ('new (< 90 days)', 'early (3-12 months)')"),
    "lapsed_vs_recent": ("bid_recency = 'bid_over_year_ago'", "bid_recency = 'bid_last_30_days'"),
    "partner_vs_non_partner": ("partner_user = true", "partner_user = false"),
    "premium_vs_micro": ("avg_bid_value_tier = 'premium ($50k+)'", "avg_bid_value_tier = 'micro (< $1k)'"),
}
_INTERACTION_SQL = {
    "power_win": ("bidding_intensity_tier = 'power_bidder (1000+)' AND win_rate_pct < 5",
                  "bidding_intensity_tier = 'power_bidder (1000+)' AND win_rate_pct >= 10"),
    "veteran_role": ("account_tenure_tier = 'veteran (5+ years)' AND transaction_role = 'buyer_and_seller'",
                     "account_tenure_tier = 'veteran (5+ years)' AND transaction_role = 'buyer_only'"),
    "lapsed_engagement": ("bid_recency = 'bid_over_year_ago' AND engagement_level IN ('high', 'very_high')",
                          "bid_recency = 'bid_over_year_ago' AND engagement_level IN ('low', 'medium')"),
}


def _pairs_sql(pairs: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS pair, count(*) FILTER (WHERE {a}) AS n_a, count(*) FILTER (WHERE ({a}) AND is_detractor) AS detractors_a, "
        f"count(*) FILTER (WHERE {b}) AS n_b, count(*) FILTER (WHERE ({b}) AND is_detractor) AS detractors_b FROM pop"
        for name, (a, b) in pairs.items())


_Z = S.pooled_z("detractors_a", "n_a", "detractors_b", "n_b")
_H = "2 * (asin(sqrt(detractors_a / CAST(n_a AS DOUBLE))) - asin(sqrt(detractors_b / CAST(n_b AS DOUBLE))))"

COHORT_RATE_TESTS_SQL = f"""WITH {_POP}, c AS ({_pairs_sql(_COHORT_SQL)}),
s AS (SELECT *, n_a < 5 OR n_b < 5 AS skipped FROM c)
SELECT pair, n_a, detractors_a, n_b, detractors_b,
  CASE WHEN NOT skipped THEN {_Z} END AS z,
  CASE WHEN NOT skipped THEN {S.two_sided_p(_Z)} END AS p_value,
  CASE WHEN NOT skipped THEN {_H} END AS h,
  CASE WHEN NOT skipped THEN CASE WHEN abs({_H}) < 0.2 THEN 'small' WHEN abs({_H}) < 0.5 THEN 'medium' ELSE 'large' END END AS effect,
  skipped
FROM s"""

_FP = S.fisher_p("detractors_a", "n_a", "n_b", "(detractors_a + detractors_b)")

EXACT_INTERACTION_TESTS_SQL = f"""WITH {_POP}, c AS ({_pairs_sql(_INTERACTION_SQL)}),
s AS (SELECT *, n_a < 5 OR n_b < 5 AS skipped FROM c)
SELECT pair, n_a, detractors_a, n_b, detractors_b,
  CASE WHEN NOT skipped THEN {_FP} END AS p_value,
  coalesce(CASE WHEN NOT skipped THEN {_FP} < 0.05 END, false) AS significant, skipped
FROM s"""

_ZR = S.pooled_z("detractors", "n", "(tot_d - detractors)", "(tot_n - n)")
_ZP = S.pooled_z("detractors", "n", "p.pd", "p.pn")

PERIOD_SPIKE_TEST_SQL = f"""WITH {_POP},
q AS (SELECT fiscal_year, fiscal_quarter, count(*) AS n, count(*) FILTER (WHERE is_detractor) AS detractors
      FROM pop GROUP BY 1, 2),
last_day AS (SELECT max(nps_submitted_date) AS d FROM pop),
open_quarter AS (SELECT {S.fiscal_year("d")} AS fiscal_year, {S.fiscal_quarter("d")} AS fiscal_quarter FROM last_day
  WHERE {S.fiscal_quarter("d")} = {S.fiscal_quarter("(d + 1)")}),
others AS (SELECT q.*, o.fiscal_year IS NULL AS counts FROM q LEFT JOIN open_quarter o USING (fiscal_year, fiscal_quarter)),
t AS (SELECT *, coalesce(sum(n) FILTER (WHERE counts) OVER (), 0) + CASE WHEN counts THEN 0 ELSE n END AS tot_n,
        coalesce(sum(detractors) FILTER (WHERE counts) OVER (), 0) + CASE WHEN counts THEN 0 ELSE detractors END AS tot_d FROM others)
SELECT t.fiscal_year, t.fiscal_quarter, t.n, t.detractors, t.detractors / CAST(t.n AS DOUBLE) AS rate,
  {_ZR} AS z_vs_rest, {S.two_sided_p(_ZR)} AS p_vs_rest, {S.two_sided_p(_ZR)} < 0.05 AS significant_vs_rest,
  {_ZP} AS z_vs_prior_year, {S.two_sided_p(_ZP)} AS p_vs_prior_year
FROM t LEFT JOIN (SELECT fiscal_year + 1 AS fiscal_year, fiscal_quarter, n AS pn, detractors AS pd FROM q) p
  ON p.fiscal_year = t.fiscal_year AND p.fiscal_quarter = t.fiscal_quarter"""

_RANK_UNION = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, is_detractor, CAST({m} AS DOUBLE) AS v FROM pop WHERE {m} IS NOT NULL"
    for m in RANK_METRICS)

_U = "(r1 - n1 * (n1 + 1) / 2.0)"
_SIG = "sqrt(n1 * n2 / 12.0 * ((n1 + n2 + 1) - ties / ((n1 + n2) * (n1 + n2 - 1.0))))"
_ZU = f"((greatest({_U}, n1 * n2 - {_U}) - n1 * n2 / 2.0 - 0.5) / {_SIG})"
_R = f"(1 - 2 * {_U} / (n1 * n2))"

RANK_SUM_TESTS_SQL = f"""WITH {_POP}, lr AS ({_RANK_UNION}),
rk AS (SELECT *, (rank() OVER w + rank() OVER w + count(*) OVER (PARTITION BY metric, v) - 1) / 2.0 AS mid
       FROM lr WINDOW w AS (PARTITION BY metric ORDER BY v)),
ties AS (SELECT metric, sum(power(c, 3) - c) AS ties FROM (SELECT metric, v, count(*) AS c FROM lr GROUP BY 1, 2) GROUP BY 1),
agg AS (
  SELECT metric, sum(mid) FILTER (WHERE is_detractor) AS r1,
    count(*) FILTER (WHERE is_detractor) AS n1, count(*) FILTER (WHERE NOT is_detractor) AS n2,
    avg(v) FILTER (WHERE is_detractor) AS mean_detractor, avg(v) FILTER (WHERE NOT is_detractor) AS mean_promoter,
    quantile_cont(v, 0.5) FILTER (WHERE is_detractor) AS median_detractor,
    quantile_cont(v, 0.5) FILTER (WHERE NOT is_detractor) AS median_promoter
  FROM rk GROUP BY 1
)
SELECT metric, n1 AS n_detractor, n2 AS n_promoter, mean_detractor, mean_promoter, median_detractor, median_promoter,
  {_U} AS u, CASE WHEN {_SIG} > 0 THEN least(1.0, 2 * {S.upper_tail(_ZU)}) ELSE 1.0 END AS p_value,
  {_R} AS r, CASE WHEN abs({_R}) < 0.1 THEN 'small' WHEN abs({_R}) < 0.3 THEN 'medium' ELSE 'large' END AS effect,
  CASE WHEN mean_detractor > mean_promoter THEN 'higher' ELSE 'lower' END AS direction
FROM agg JOIN ties USING (metric) WHERE n1 >= 5 AND n2 >= 5"""

_CHI_UNION = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, nps_score_label FROM valid WHERE {d} IS NOT NULL"
    for d in SEGMENT_DIMENSIONS)

_INDEPENDENCE = f"""cells AS (SELECT dimension, value, nps_score_label, count(*) AS o FROM ({_CHI_UNION}) GROUP BY 1, 2, 3),
vals AS (SELECT DISTINCT dimension, value FROM cells),
labs AS (SELECT DISTINCT dimension, nps_score_label FROM cells),
grid AS (SELECT v.dimension, v.value, l.nps_score_label, coalesce(c.o, 0) AS o FROM vals v JOIN labs l USING (dimension)
         LEFT JOIN cells c USING (dimension, value, nps_score_label)),
e AS (SELECT *, sum(o) OVER (PARTITION BY dimension, value) * sum(o) OVER (PARTITION BY dimension, nps_score_label)
        / CAST(sum(o) OVER (PARTITION BY dimension) AS DOUBLE) AS ex FROM grid),
st AS (SELECT dimension, sum((o - ex) * (o - ex) / ex) AS chi2, count(DISTINCT value) AS r,
         count(DISTINCT nps_score_label) AS c FROM e GROUP BY 1),
names AS (SELECT unnest({list(SEGMENT_DIMENSIONS)}) AS dimension),
tests AS (
  SELECT n.dimension, CASE WHEN r >= 2 AND c >= 2 THEN round(chi2, 2) END AS chi2,
    CASE WHEN r >= 2 AND c >= 2 THEN CAST((r - 1) * (c - 1) AS INTEGER) END AS dof,
    CASE WHEN r >= 2 AND c >= 2 THEN round({S.chi2_tail('chi2', '((r - 1) * (c - 1))')}, 6) END AS p_value,
    coalesce(CASE WHEN r >= 2 AND c >= 2 THEN {S.chi2_tail('chi2', '((r - 1) * (c - 1))')} < 0.05 END, false) AS significant
  FROM names n LEFT JOIN st USING (dimension)
)"""

INDEPENDENCE_TESTS_SQL = f"WITH {S.VALID}, {_INDEPENDENCE} SELECT * FROM tests"

RANK_DIMENSIONS_SQL = f"""WITH {S.VALID}, {_INDEPENDENCE}
SELECT dimension, significant, p_value,
  CAST(row_number() OVER (ORDER BY significant DESC, p_value ASC NULLS LAST, dimension) AS INTEGER) AS position
FROM tests"""


def _proximity_sql() -> str:
    from lotpulse.plans.transactions import _NEAREST
    return _NEAREST.replace(f"{S.VALID}, ", "", 1)


_ZT = S.pooled_z("detractors_a", "n_a", "detractors_b", "n_b")

TRANSACTION_PROXIMITY_TESTS_SQL = f"""WITH {_POP}, {_proximity_sql()},
pr AS (SELECT response_id, min(days_from_nps) AS days FROM nearest WHERE days_from_nps >= 0 GROUP BY 1),
r AS (SELECT p.is_detractor, pr.days FROM pop p LEFT JOIN pr USING (response_id)),
c AS (
  SELECT 'prior_vs_none' AS test, count(*) FILTER (WHERE days IS NOT NULL) AS n_a,
    count(*) FILTER (WHERE days IS NOT NULL AND is_detractor) AS detractors_a,
    count(*) FILTER (WHERE days IS NULL) AS n_b, count(*) FILTER (WHERE days IS NULL AND is_detractor) AS detractors_b FROM r
  UNION ALL
  SELECT 'within_30_days', count(*) FILTER (WHERE days <= 30), count(*) FILTER (WHERE days <= 30 AND is_detractor),
    count(*) FILTER (WHERE days > 30), count(*) FILTER (WHERE days > 30 AND is_detractor) FROM r
)
SELECT test, n_a, detractors_a, n_b, detractors_b,
  CASE WHEN NOT skipped AND test = 'prior_vs_none' THEN {_ZT} END AS statistic,
  CASE WHEN skipped THEN NULL WHEN test = 'prior_vs_none' THEN {S.two_sided_p(_ZT)} ELSE {_FP} END AS p_value, skipped
FROM (SELECT *, n_a < 5 OR n_b < 5 OR (test = 'within_30_days' AND n_a + n_b < 20) AS skipped FROM c)"""

QUERIES = ("cohort_rate_tests", "exact_interaction_tests", "period_spike_test", "rank_sum_tests",
           "independence_tests", "rank_dimensions", "transaction_proximity_tests")
