"""Composite reports: prioritized recommendations, one table of diagnostic findings and
the layered dashboard dataset.

Each report composes the jobs of the other modules over one cached response frame; only
their small aggregated results are combined, so a report costs its parts' scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.operators.curation import valid_responses
from lotpulse.plans import account_models, comments, models, nps, segments, stats
from lotpulse.plans.transactions import nearest_for
from lotpulse.session import run_dir, written
from lotpulse.sources.export import read_json, write_json
from lotpulse.sources.tables import Tables

REPORT_YEAR = 2026
ENGAGEMENT_GAP_POINTS = 5.0
SELLER_RATIO = 1.2
RATIO_FLOOR = 0.1


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four prioritized actions: engagement gap, seller-to-buyer detractor ratio, detractor
    win rate, and whether account profiles predict detractors."""
    return recommendations_of(spark, valid_responses(Tables(spark, data_dir).survey_responses),
                              account_models.risk_model(spark, data_dir))


def recommendations_of(spark: SparkSession, valid: DataFrame, risk: DataFrame) -> DataFrame:
    """Recommendations from clean responses and the risk model's one-row verdict."""
    year = valid.where(F.col("fiscal_year") == REPORT_YEAR)
    label = F.col("nps_score_label")
    det = label == "detractor"
    # Detractor share (percent) of the responses matching ``cond``; null when none match.
    share = lambda cond: F.count_if(cond & det) * 100.0 / F.nullif(F.count_if(cond), F.lit(0))
    m = year.agg(
        share(F.col("engagement_level") == "very_high").alias("gap_hi"),
        share(F.col("engagement_level") == "low").alias("gap_lo"),
        share(F.col("transaction_role") == "seller_only").alias("seller"),
        share(F.col("transaction_role") == "buyer_only").alias("buyer"),
        F.avg(F.when(det, F.col("win_rate_pct"))).alias("win_d"),
        F.avg(F.when(label == "promoter", F.col("win_rate_pct"))).alias("win_p")).first()
    gap_hi, gap_lo, seller, buyer, win_d, win_p = (m[c] for c in ("gap_hi", "gap_lo", "seller", "buyer",
                                                                  "win_d", "win_p"))
    gap = None if gap_hi is None or gap_lo is None else gap_hi - gap_lo
    ratio = None if seller is None or buyer is None else seller / max(buyer, RATIO_FLOOR)
    verdict = risk.select("predictive", "cv_accuracy", "baseline").first()
    rows = [
        (1, "engagement", "very_high minus low detractor share (points)", gap,
         gap is not None and gap >= ENGAGEMENT_GAP_POINTS,
         "Give the most engaged accounts a named contact and proactive issue follow-up."),
        (2, "sellers", "seller-only to buyer-only detractor ratio", ratio,
         ratio is not None and ratio >= SELLER_RATIO,
         "Review the seller journey: settlement speed, fees and listing support."),
        (3, "bidding", "detractor minus promoter mean win rate (points)",
         None if win_d is None or win_p is None else win_d - win_p,
         win_d is not None and win_p is not None and win_d < win_p,
         "Help frequent losing bidders: alerts on similar lots and clearer bid increments."),
        (4, "data", "cross-validated accuracy minus baseline",
         None if verdict is None else verdict["cv_accuracy"] - verdict["baseline"],
         verdict is not None and not verdict["predictive"],
         "Profiles do not single out detractors; record service events (title, pickup, payment) per lot."),
    ]
    return spark.createDataFrame(rows, "priority int, area string, metric string, value double, "
                                       "fires boolean, action string")


def diagnostic_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter, cohort, rank-sum, interaction, proximity and logistic results in one table."""
    t = Tables(spark, data_dir)
    pop = written(stats.test_population(valid_responses(t.survey_responses)), "test_population")
    none = F.lit(None)
    quarter = stats.period_spike_of(pop).select(
        F.lit("quarter").alias("family"), F.format_string("FY%d Q%d", "fiscal_year", "fiscal_quarter").alias("subject"),
        F.col("z_vs_rest").alias("statistic"), F.col("p_vs_rest").alias("p_value"),
        F.col("significant_vs_rest").alias("significant"), none.cast("string").alias("effect"),
        F.format_string("rate %.4f over %d responses", "rate", "n").alias("detail"))
    cohort = stats.cohort_rate_tests_of(pop).select(
        F.lit("cohort").alias("family"), F.col("pair").alias("subject"), F.col("z").alias("statistic"), "p_value",
        (F.col("p_value") < stats.ALPHA).alias("significant"), "effect",
        F.format_string("%d/%d vs %d/%d", "detractors_a", "n_a", "detractors_b", "n_b").alias("detail"))
    ranks = stats.rank_sum_of(pop).select(
        F.lit("rank_sum").alias("family"), F.col("metric").alias("subject"), F.col("r").alias("statistic"),
        "p_value", (F.col("p_value") < stats.ALPHA).alias("significant"), "effect",
        F.concat(F.lit("detractors "), F.col("direction")).alias("detail"))
    exact = stats.exact_interaction_tests_of(pop).select(
        F.lit("interaction").alias("family"), F.col("pair").alias("subject"), none.cast("double").alias("statistic"),
        "p_value", "significant", none.cast("string").alias("effect"),
        F.format_string("%d/%d vs %d/%d", "detractors_a", "n_a", "detractors_b", "n_b").alias("detail"))
    prox = stats.proximity_of(pop, nearest_for(t)).select(
        F.lit("proximity").alias("family"), F.col("test").alias("subject"), "statistic", "p_value",
        F.coalesce(F.col("p_value") < stats.ALPHA, F.lit(False)).alias("significant"),
        none.cast("string").alias("effect"),
        F.format_string("%d/%d vs %d/%d", "detractors_a", "n_a", "detractors_b", "n_b").alias("detail"))
    logit = models.logistic_drivers(spark, data_dir).select(
        F.lit("logistic").alias("family"), F.col("feature").alias("subject"), F.col("coefficient").alias("statistic"),
        none.cast("double").alias("p_value"), none.cast("boolean").alias("significant"),
        none.cast("string").alias("effect"), F.format_string("rank %d, odds ratio %.3f", "rank", "odds_ratio")
        .alias("detail"))
    return reduce(DataFrame.unionByName, [quarter, cohort, ranks, exact, prox, logit])


def nested(layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """One row with a struct per layer that holds a typed list of rows per section.

    Sections are small, aggregated results. Their rows are gathered in one aggregate over the
    union of all sections, in the order of their columns.
    """
    rows = [df.select(F.struct(*df.columns).alias(f"{layer}.{section}"))
            for layer, sections in layers.items() for section, df in sections.items()]
    together = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), rows)
    lists = together.agg(*[F.sort_array(F.collect_list(F.col(f"`{c}`"))).alias(c) for c in together.columns])
    return lists.select(*[F.struct(*[F.col(f"`{layer}.{section}`").alias(section) for section in sections]).alias(layer)
                          for layer, sections in layers.items()])


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive, diagnostic, predictive, prescriptive and drill-down results in one nested row,
    for example ``descriptive.headline``; written as JSON and read back."""
    t = Tables(spark, data_dir)
    risk = written(account_models.risk_model(spark, data_dir), "risk_model")
    valid = written(valid_responses(t.survey_responses), "valid_responses")
    tags = written(comments.parse_replies_of(t.tag_replies), "comment_tags")
    dataset = nested({
        "descriptive": {
            "headline": nps.nps_headline(spark, data_dir),
            "by_fiscal_year": nps.nps_by_fiscal_year(spark, data_dir),
            "quarterly_trend": nps.nps_quarterly_trend(spark, data_dir),
            "score_distribution": nps.score_distribution(spark, data_dir),
            "by_source": nps.nps_by_source(spark, data_dir),
            "comment_stats": nps.comment_stats_by_label(spark, data_dir),
            "tag_frequencies": comments.frequencies_of(tags, comments.counted_responses(t.tag_replies)),
            "topics": comments.topics_by_label_of(comments.normalize_of(tags, t.topic_synonyms), valid)},
        "diagnostic": {
            "segment_tables": nps.segment_tables(spark, data_dir).where(F.col("fiscal_year") == REPORT_YEAR),
            "dimension_ranking": stats.rank_dimensions(spark, data_dir),
            "engagement_value": nps.engagement_value_profile(spark, data_dir),
            "behavior": nps.behavior_by_label(spark, data_dir)},
        "predictive": {"risk_model": risk, "drivers": models.logistic_drivers(spark, data_dir)},
        "prescriptive": {"recommendations": recommendations_of(spark, valid, risk)},
        "drill_down": {
            "segment_coverage": segments.segment_coverage(spark, data_dir),
            "top_accounts": segments.top_accounts(spark, data_dir),
            "tag_examples": comments.examples_of(tags, valid)}})
    path = f"{run_dir(spark, 'dashboard')}/dataset"
    write_json(dataset, path)
    return read_json(spark, path, dataset.schema)


QUERIES = ("recommendations", "diagnostic_findings", "dashboard_dataset")
