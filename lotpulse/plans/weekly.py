"""Weekly average-lot-value (ALV) jobs: summaries, breakdowns, drivers, rules and reports.

Sold lots are the current version of each lot with status 'sold', placed in the fiscal
week of the goals table by an equality join on the day. Every weekly table is one
aggregation over those lots (conditional aggregates give the wide columns in the same
pass), joined back to the goals table so that weeks without sales keep their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.operators.calendar_join import assign_week
from lotpulse.operators.curation import distinct_by_key, sold_lots
from lotpulse.plans import sqlparts as S
from lotpulse.session import run_dir, written
from lotpulse.sources.tables import Tables

WEEK = ["fiscal_year", "fiscal_week"]
INDUSTRIES = ("construction", "passenger", "trucks_med_heavy", "ag")
REGIONS = (3, 4, 5)
ALV_GOAL_CUTS = ((12_000, "EXCEEDED"), (10_000, "HIT"))
DOLLAR_DRIVERS = ("region_3_alv", "region_4_alv", "construction_alv")
SHARE_DRIVERS = ("construction_pct", "pct_items_10k_plus", "passenger_pct")
PASSENGER_CAP = 20.0
EXPLAINED_DRIVERS = ("region_3_alv", "pct_items_10k_plus", "construction_alv", "region_4_alv",
                     "passenger_pct")
GROUP_COLUMNS = [f"{x}_{m}" for x in (*INDUSTRIES, *[f"region_{r}" for r in REGIONS]) for m in ("pct", "alv")]
ENRICHED_COLUMNS = [
    "fiscal_year", "fiscal_week", "total_items_sold", "total_contract_price", "avg_lot_value", "alv_target",
    "alv_variance", "alv_variance_pct", "pct_items_10k_plus", "pct_items_under_500", *GROUP_COLUMNS,
    "top_revenue_industry", "top_revenue_pct", "top_revenue_alv", "anomaly_industry", "anomaly_alv",
    "anomaly_pct_above_typical", "goal_status", "has_auctions",
]
#: What the weekly models may use: nothing that gives away the lot value itself.
DRIVERS = ["total_items_sold", "pct_items_10k_plus", "pct_items_under_500", *GROUP_COLUMNS, "top_revenue_pct",
           "top_revenue_alv"]


# ---------------------------------------------------------------- inputs

def weeks(week_goals: DataFrame) -> DataFrame:
    return distinct_by_key(week_goals, *WEEK)


def weekly_lots(t: Tables) -> DataFrame:
    """Sold lots with their fiscal week (lots before the first week are left out)."""
    return assign_week(sold_lots(t.lots), "auction_date", t.week_goals)


def with_geography(lots: DataFrame, territories: DataFrame) -> DataFrame:
    geo = territories.select("territory_id", "district_id", "region_id")
    return lots.join(geo, "territory_id", "left")


def _price() -> Column:
    return F.col("contract_price")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


# ---------------------------------------------------------------- weekly summary

def summary_of(lots: DataFrame, week_rows: DataFrame) -> DataFrame:
    items = F.col("total_items_sold")
    agg = lots.groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum(_price()).alias("_total"),
        F.sum("bid_count").alias("_bids"),
        F.count_if(_price() >= 10_000).alias("_10k"),
        F.count_if(_price() < 500).alias("_500"))
    return (week_rows.select(*WEEK, "week_start").join(agg, WEEK, "left").select(
        *WEEK, "week_start",
        F.coalesce(items, F.lit(0)).cast("long").alias("total_items_sold"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(20,2)").alias("total_contract_price"),
        _ratio(F.col("_total"), items).alias("avg_lot_value"),
        F.coalesce(F.col("_bids"), F.lit(0)).cast("long").alias("total_bids"),
        F.coalesce(_ratio(F.col("_10k") * 100, items), F.lit(0.0)).alias("pct_items_10k_plus"),
        F.coalesce(_ratio(F.col("_500") * 100, items), F.lit(0.0)).alias("pct_items_under_500")))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal week: items sold, revenue, ALV, bids and price-band shares."""
    t = Tables(spark, data_dir)
    return summary_of(weekly_lots(t), weeks(t.week_goals))


# ---------------------------------------------------------------- by dimension

DIMENSIONS = {"industry": "industry", "category": "category", "territory": "territory_id",
              "district": "district_id", "region": "region_id"}


def by_dimension_of(lots: DataFrame) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("value"))
        for name, c in DIMENSIONS.items()])).alias("_p")
    agg = (lots.select(*WEEK, pairs, "contract_price")
           .groupBy(*WEEK, F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"))
           .agg(F.count(F.lit(1)).alias("items_sold"), F.sum(_price()).alias("_total"),
                F.count(_price()).alias("_priced")))
    week_items = F.sum("items_sold").over(Window.partitionBy(*WEEK, "dimension"))
    return agg.select(
        *WEEK, "dimension", "value", "items_sold",
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(20,2)").alias("total_contract_price"),
        _ratio(F.col("_total"), F.col("_priced")).alias("avg_lot_value"),
        (F.col("items_sold") * 100.0 / week_items).alias("pct_of_week"))


def weekly_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly items, revenue, ALV and share of the week per industry, category and place."""
    t = Tables(spark, data_dir)
    return by_dimension_of(with_geography(weekly_lots(t), t.territories))


# ---------------------------------------------------------------- enriched

def _group_measures(name: str, member: Column) -> list[Column]:
    return [F.count_if(member).alias(f"_{name}_n"),
            F.sum(F.when(member, F.coalesce(_price(), F.lit(0)))).alias(f"_{name}_sum")]


def top_revenue(lots: DataFrame) -> DataFrame:
    """Per week, the industry with the largest summed price (ties to the smaller name)."""
    rev = (lots.where(F.col("industry").isNotNull()).groupBy(*WEEK, "industry")
           .agg(F.sum(_price()).alias("_rev"), F.count(F.lit(1)).alias("_rev_n")).where(F.col("_rev").isNotNull()))
    w = Window.partitionBy(*WEEK).orderBy(F.col("_rev").desc(), F.col("industry"))
    return (rev.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*WEEK, F.col("industry").alias("top_revenue_industry"), "_rev", "_rev_n"))


def enriched_of(lots: DataFrame, week_rows: DataFrame) -> DataFrame:
    """The wide weekly table. Lots without a price count as 0 in mean lot values."""
    groups = {x: F.col("industry") == x for x in INDUSTRIES}
    groups.update({f"region_{r}": F.col("region_id") == r for r in REGIONS})
    agg = lots.groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce(_price(), F.lit(0))).alias("_total"),
        F.count_if(_price() >= 10_000).alias("_10k"), F.count_if(_price() < 500).alias("_500"),
        *[c for name, m in groups.items() for c in _group_measures(name, m)])
    items = F.col("_n")
    alv = _ratio(F.col("_total"), items)
    target = F.col("alv_target")
    wide = (week_rows.select(*WEEK, "alv_target").join(agg, WEEK, "left")
            .join(top_revenue(lots), WEEK, "left").join(anomalies_of(lots).drop("typical_alv"), WEEK, "left")
            .withColumn("avg_lot_value", alv))
    cols = {
        "total_items_sold": F.coalesce(items, F.lit(0)).cast("long"),
        "total_contract_price": F.coalesce("_total", F.lit(0)).cast("decimal(20,2)"),
        "alv_variance": F.col("avg_lot_value") - target.cast("double"),
        "alv_variance_pct": F.when(target != 0, (F.col("avg_lot_value") - target.cast("double"))
                                   * 100 / target.cast("double")),
        "pct_items_10k_plus": F.coalesce(_ratio(F.col("_10k") * 100, items), F.lit(0.0)),
        "pct_items_under_500": F.coalesce(_ratio(F.col("_500") * 100, items), F.lit(0.0)),
        "top_revenue_pct": _ratio(F.col("_rev") * 100, F.col("_total")),
        "top_revenue_alv": _ratio(F.col("_rev"), F.col("_rev_n")),
        "goal_status": F.when(F.col("avg_lot_value") >= target, "hit")
                        .when(F.col("avg_lot_value") < target, "miss"),
        "has_auctions": F.coalesce(items > 0, F.lit(False)),
    }
    for name in groups:
        cols[f"{name}_pct"] = F.coalesce(_ratio(F.col(f"_{name}_n") * 100, items), F.lit(0.0))
        cols[f"{name}_alv"] = _ratio(F.col(f"_{name}_sum"), F.col(f"_{name}_n"))
    return wide.withColumns(cols).select(*ENRICHED_COLUMNS)


def enriched_weeks(t: Tables) -> DataFrame:
    return enriched_of(with_geography(weekly_lots(t), t.territories), weeks(t.week_goals))


def weekly_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide weekly table of industry and region shares and ALVs, variance, goal status.

    Writes the table to a new folder under the shared one and returns it as read back.
    """
    enriched = enriched_weeks(Tables(spark, data_dir))
    path = run_dir(spark, "weekly_enriched")
    enriched.write.parquet(path)
    return spark.read.schema(enriched.schema).parquet(path)


def labelled_weeks(t: Tables) -> DataFrame:
    """Weeks with a hit or miss status."""
    return enriched_weeks(t).where(F.col("goal_status").isin("hit", "miss"))


# ---------------------------------------------------------------- anomalies, categories, years

def anomalies_of(lots: DataFrame) -> DataFrame:
    weekly = (lots.where(F.col("industry").isNotNull() & _price().isNotNull())
              .groupBy(*WEEK, "industry")
              .agg((F.sum(_price()).cast("double") / F.count(F.lit(1))).alias("anomaly_alv")))
    typical = F.avg("anomaly_alv").over(Window.partitionBy("industry"))
    scored = weekly.withColumn("typical_alv", typical).withColumn(
        "anomaly_pct_above_typical",
        (F.col("anomaly_alv") - F.col("typical_alv")) * 100 / F.col("typical_alv"))
    w = Window.partitionBy(*WEEK).orderBy(F.col("anomaly_pct_above_typical").desc(), "industry")
    return (scored.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*WEEK, F.col("industry").alias("anomaly_industry"), "anomaly_alv",
                    "typical_alv", "anomaly_pct_above_typical"))


def weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week with sales, the industry furthest above its own typical weekly ALV."""
    return anomalies_of(weekly_lots(Tables(spark, data_dir)))


def value_change_of(lots: DataFrame) -> DataFrame:
    """Per week and industry, its part in the change of the average lot value since the last
    week with sales: by a different share of lots (mix) and by different prices."""
    sums = (lots.where(_price().isNotNull()).groupBy(*WEEK, F.coalesce("industry", F.lit("unknown")).alias("industry"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(_price()).cast("double").alias("total")))
    # One row per week: the window over all of them stays as small as the calendar.
    in_order = Window.orderBy(*WEEK)
    totals = (sums.groupBy(*WEEK).agg(F.sum("n").alias("n1_all"), (F.sum("total") / F.sum("n")).alias("mean1"))
              .withColumns({"week_no": F.row_number().over(in_order), "n0_all": F.lag("n1_all").over(in_order),
                            "mean0": F.lag("mean1").over(in_order)}))
    numbered = sums.join(totals.select(*WEEK, "week_no"), WEEK)
    both = F.explode(F.array(F.struct(F.lit(0).alias("ahead")), F.struct(F.lit(1).alias("ahead"))))
    sides = (numbered.select("industry", "n", "total", "week_no", both.alias("_s"))
             .groupBy((F.col("week_no") + F.col("_s.ahead")).alias("week_no"), "industry").agg(*[
                 F.sum(F.when(F.col("_s.ahead") == ahead, F.col(c))).alias(f"{c}{1 - ahead}")
                 for ahead in (0, 1) for c in ("n", "total")]))
    share = {k: F.coalesce(F.col(f"n{k}"), F.lit(0)) / F.col(f"n{k}_all") for k in (0, 1)}
    rows = sides.join(totals.where("mean0 is not null"), "week_no").select(
        *WEEK, "industry", share[0].alias("share0"), share[1].alias("share1"),
        (F.col("total0") / F.col("n0")).alias("alv0"), (F.col("total1") / F.col("n1")).alias("alv1"), "mean0", "mean1")
    before, now = F.coalesce("alv0", "alv1"), F.coalesce("alv1", "alv0")
    mix = (F.col("share1") - F.col("share0")) * (before + now - F.col("mean0") - F.col("mean1")) / 2
    price = (now - before) * (F.col("share0") + F.col("share1")) / 2
    return rows.select(*WEEK, "industry", "share0", "share1", "alv0", "alv1", F.round(mix, 2).alias("mix_effect"),
                       F.round(price, 2).alias("price_effect"), F.round(F.col("mean1") - F.col("mean0"), 2).alias("alv_change"))


def lot_value_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's change in average lot value, split by industry into mix and price effects."""
    return value_change_of(weekly_lots(Tables(spark, data_dir)))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot category: sold count, mean, min and max price, fees and fee share."""
    lots = sold_lots(Tables(spark, data_dir).lots)
    agg = lots.groupBy("category").agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum(_price()).alias("_sum"),
        F.count(_price()).alias("_k"), F.min(_price()).alias("min_price"),
        F.max(_price()).alias("max_price"), F.sum("buyer_fee").alias("_fees"))
    fees = F.coalesce(F.col("_fees"), F.lit(0)).cast("decimal(20,2)")
    return agg.select(
        "category", "items_sold", _ratio(F.col("_sum"), F.col("_k")).alias("avg_price"),
        "min_price", "max_price", fees.alias("total_fees"),
        F.coalesce(F.when(F.col("_sum") != 0, fees.cast("double") * 100 / F.col("_sum").cast("double")),
                   F.lit(0.0)).alias("fee_pct"))


def fiscal_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year: weeks with sales, ALV, revenue, items, bids and the weekly ALV slope."""
    t = Tables(spark, data_dir)
    lots = weekly_lots(t)
    per_week = summary_of(lots, weeks(t.week_goals)).where(F.col("total_items_sold") > 0)
    slope = per_week.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("weeks_with_sales"),
        F.regr_slope("avg_lot_value", F.col("fiscal_week").cast("double")).alias("_slope"))
    totals = lots.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("_items"), F.sum(_price()).alias("_rev"),
        F.count(_price()).alias("_priced"), F.sum("bid_count").alias("_bids"))
    years = t.week_goals.select("fiscal_year").distinct()
    return (years.join(slope, "fiscal_year", "left").join(totals, "fiscal_year", "left").select(
        "fiscal_year",
        F.coalesce(F.col("weeks_with_sales"), F.lit(0)).cast("long").alias("weeks_with_sales"),
        F.coalesce(F.col("_items"), F.lit(0)).cast("long").alias("total_items_sold"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        _ratio(F.col("_rev"), F.col("_priced")).alias("overall_alv"),
        F.coalesce(F.col("_bids"), F.lit(0)).cast("long").alias("total_bids"),
        F.when(F.col("weeks_with_sales") >= 2, F.col("_slope")).alias("alv_trend")))


def top_industries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k industries with the most sold lots in each fiscal year."""
    counts = (weekly_lots(Tables(spark, data_dir)).where(F.col("industry").isNotNull())
              .groupBy("fiscal_year", "industry").agg(F.count(F.lit(1)).alias("items_sold")))
    w = Window.partitionBy("fiscal_year").orderBy(F.col("items_sold").desc(), "industry")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def outcome_of(alv: Column) -> Column:
    (hi, hi_name), (mid, mid_name) = ALV_GOAL_CUTS
    return F.when(alv >= hi, hi_name).when(alv >= mid, mid_name).otherwise("MISSED")


def outcome_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band each week's ALV as EXCEEDED (12,000+), HIT (10,000+) or MISSED (else or null)."""
    return weekly_summary(spark, data_dir).select(
        *WEEK, "avg_lot_value", outcome_of(F.col("avg_lot_value")).alias("outcome"))


# ---------------------------------------------------------------- drivers and rules

def thresholds_of(labelled: DataFrame) -> DataFrame:
    drivers = (*DOLLAR_DRIVERS, *SHARE_DRIVERS)
    long_rows = labelled.select("goal_status", F.explode(F.array(*[
        F.struct(F.lit(d).alias("driver"), F.col(d).cast("double").alias("v")) for d in drivers
    ])).alias("_d")).select("goal_status", "_d.driver", "_d.v")
    means = long_rows.groupBy("driver").agg(
        F.avg(F.when(F.col("goal_status") == "hit", F.col("v"))).alias("_hit"),
        F.avg(F.when(F.col("goal_status") == "miss", F.col("v"))).alias("_miss"))
    all_drivers = labelled.sparkSession.createDataFrame([(d,) for d in drivers], "driver string")
    digits = F.when(F.col("driver").isin(*DOLLAR_DRIVERS), 0).otherwise(1)
    rnd = lambda c: F.when(digits == 0, F.round(c, 0)).otherwise(F.round(c, 1))
    out = all_drivers.join(means, "driver", "left").select(
        "driver", rnd(F.col("_hit")).alias("hit_mean"), rnd(F.col("_miss")).alias("miss_mean"))
    return out.select(
        "driver", "hit_mean", "miss_mean",
        F.when(F.col("driver") == "passenger_pct", F.lit(PASSENGER_CAP))
         .otherwise((F.col("hit_mean") + F.col("miss_mean")) / 2).alias("threshold"),
        F.when(F.col("driver") == "passenger_pct", "below").otherwise("above").alias("direction"))


def driver_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit and miss means of six weekly drivers and the midpoint threshold between them."""
    return thresholds_of(labelled_weeks(Tables(spark, data_dir)))


def rules() -> dict[str, Column]:
    """The three fixed hit rules; a null input makes a rule predict a miss."""
    c, p, k, a = (F.col("construction_pct"), F.col("passenger_pct"), F.col("pct_items_10k_plus"),
                  F.col("construction_alv"))
    rule_a = (c >= 25) & (p <= 20)
    return {"A": rule_a, "B": rule_a & (k >= 25), "C": (c >= 25) & (a >= 16_000)}


def predictions_of(labelled: DataFrame) -> DataFrame:
    preds = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"),
                 F.when(F.coalesce(cond, F.lit(False)), "hit").otherwise("miss").alias("predicted"))
        for name, cond in rules().items()])).alias("_r")
    return labelled.select(*WEEK, preds, F.col("goal_status").alias("actual")).select(
        *WEEK, "_r.rule", "_r.predicted", "actual",
        (F.col("_r.predicted") == F.col("actual")).alias("correct"))


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule A, B and C predictions for each labelled week, compared with its status."""
    return predictions_of(labelled_weeks(Tables(spark, data_dir)))


def explain_of(enriched: DataFrame, thresholds: DataFrame) -> DataFrame:
    active = enriched.where("has_auctions")
    long_rows = active.select(*WEEK, "goal_status", F.explode(F.array(*[
        F.struct(F.lit(d).alias("driver"), F.col(d).cast("double").alias("value"))
        for d in EXPLAINED_DRIVERS])).alias("_d")).select(*WEEK, "goal_status", "_d.driver", "_d.value")
    met = F.when(F.col("driver") == "passenger_pct", F.col("value") < PASSENGER_CAP).otherwise(
        F.col("value") > F.col("threshold"))
    return long_rows.join(thresholds, "driver", "left").select(
        *WEEK, "driver", "value", "hit_mean", "miss_mean", "threshold",
        F.coalesce(met, F.lit(False)).alias("met"), "goal_status")


def explain_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active week and driver: value, class means, threshold and whether it was met."""
    enriched = written(enriched_weeks(Tables(spark, data_dir)), "enriched_weeks")
    labelled = enriched.where(F.col("goal_status").isin("hit", "miss"))
    return explain_of(enriched, thresholds_of(labelled))


GAP_FEATURES = [c for c in ENRICHED_COLUMNS if c not in (
    "fiscal_year", "fiscal_week", "avg_lot_value", "alv_target", "alv_variance", "alv_variance_pct",
    "top_revenue_industry", "anomaly_industry", "goal_status", "has_auctions")]


def class_mean_gaps_of(labelled: DataFrame, features: list[str] = GAP_FEATURES) -> DataFrame:
    long_rows = labelled.select("goal_status", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features
    ])).alias("_f")).select("goal_status", "_f.feature", "_f.v")
    means = long_rows.groupBy("feature").agg(
        F.avg(F.when(F.col("goal_status") == "hit", F.col("v"))).alias("hit_mean"),
        F.avg(F.when(F.col("goal_status") == "miss", F.col("v"))).alias("miss_mean"))
    names = labelled.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    diff = F.col("hit_mean") - F.col("miss_mean")
    return names.join(means, "feature", "left").select(
        "feature", "hit_mean", "miss_mean", diff.alias("difference"),
        F.when(diff > 0, "higher_in_hit").when(diff < 0, "lower_in_hit")
         .when(diff == 0, "equal").alias("direction"))


def class_mean_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly feature: mean in hit weeks, in miss weeks, their difference and direction."""
    return class_mean_gaps_of(labelled_weeks(Tables(spark, data_dir)))


def confusion_of(predictions: DataFrame) -> DataFrame:
    """Per (rule, class): confusion counts with that class as positive, and the rates."""
    per_rule = predictions.groupBy("rule").agg(
        F.count_if((F.col("predicted") == "hit") & (F.col("actual") == "hit")).alias("_hh"),
        F.count_if((F.col("predicted") == "hit") & (F.col("actual") == "miss")).alias("_hm"),
        F.count_if((F.col("predicted") == "miss") & (F.col("actual") == "hit")).alias("_mh"),
        F.count_if((F.col("predicted") == "miss") & (F.col("actual") == "miss")).alias("_mm"))
    as_hit = per_rule.select("rule", F.lit("hit").alias("class"), F.col("_hh").alias("tp"),
                             F.col("_hm").alias("fp"), F.col("_mh").alias("fn"), F.col("_mm").alias("tn"))
    as_miss = per_rule.select("rule", F.lit("miss").alias("class"), F.col("_mm").alias("tp"),
                              F.col("_mh").alias("fp"), F.col("_hm").alias("fn"), F.col("_hh").alias("tn"))
    return metrics_from_counts(as_hit.unionByName(as_miss))


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.when(b != 0, a.cast("double") / b), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and support from tp/fp/fn/tn; 0 on a zero denominator."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p, r = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    return counts.withColumns({
        "accuracy": _safe_div(tp + tn, tp + fp + fn + tn), "precision": p, "recall": r,
    }).withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                  F.col("precision") + F.col("recall"))).withColumn(
        "support", (tp + fn).cast("long"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and support of the weekly rules."""
    return confusion_of(rule_predictions(spark, data_dir))


def misclassified_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks a rule got wrong, as false hits or false misses, with their driver values."""
    labelled = written(labelled_weeks(Tables(spark, data_dir)), "labelled_weeks")
    wrong = predictions_of(labelled).where(~F.col("correct"))
    return wrong.join(labelled, WEEK).select(
        "rule", *WEEK,
        F.when(F.col("predicted") == "hit", "false_positive").otherwise("false_negative").alias("error"),
        "avg_lot_value", "construction_pct", "passenger_pct", "pct_items_10k_plus", "construction_alv"
    ).orderBy("rule", *WEEK)


# ---------------------------------------------------------------- geography matrix

GEO_KINDS = (("region", "region_id"), ("district", "district_id"), ("territory", "territory_id"))


def geo_ids(territories: DataFrame) -> dict[str, list[int]]:
    """Ids of each geography kind in the territories table (a fixed dimension table, so its
    distinct ids are a small list that defines the output schema)."""
    rows = territories.select(*[F.collect_set(c).alias(k) for k, c in GEO_KINDS]).first()
    return {k: sorted(rows[k]) for k, _ in GEO_KINDS}


def geo_matrix_of(lots: DataFrame, territories: DataFrame, week_rows: DataFrame) -> DataFrame:
    """Aggregate in long form (week, kind, id), gather each week's cells into one map (its
    size is bounded by the territories table) and project the fixed column list from it."""
    ids = geo_ids(territories)
    geo = lots.join(territories.select("territory_id", "district_id", "region_id"), "territory_id")
    cells = geo.select(*WEEK, "contract_price", F.explode(F.array(*[
        F.concat(F.lit(kind + "_"), F.col(c).cast("string")) for kind, c in GEO_KINDS])).alias("_key"))
    per_cell = cells.groupBy(*WEEK, "_key").agg(F.count(F.lit(1)).alias("_n"),
                                                F.avg(F.col("contract_price").cast("double")).alias("_alv"))
    week_n = F.sum("_n").over(Window.partitionBy(*WEEK)) / len(GEO_KINDS)
    per_cell = per_cell.withColumn("_share", F.col("_n") * 100.0 / week_n)
    maps = per_cell.groupBy(*WEEK).agg(
        F.map_from_entries(F.collect_list(F.struct("_key", F.struct("_share", "_alv")))).alias("_m"))
    cols = []
    for kind, _ in GEO_KINDS:
        for i in ids[kind]:
            cell = F.element_at(F.col("_m"), F.lit(f"{kind}_{i}"))
            cols += [F.coalesce(cell["_share"], F.lit(0.0)).alias(f"share_{kind}_{i}"),
                     F.coalesce(cell["_alv"], F.lit(0.0)).alias(f"alv_{kind}_{i}")]
    return week_rows.select(*WEEK).join(maps, WEEK, "left").select(*WEEK, *cols)


def geo_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide weekly matrix of item share and ALV per region, district and territory id."""
    t = Tables(spark, data_dir)
    return geo_matrix_of(weekly_lots(t), t.territories, weeks(t.week_goals))


def dimension_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions, districts and territories reached by sold lots."""
    t = Tables(spark, data_dir)
    geo = sold_lots(t.lots).select("territory_id").join(
        t.territories.select("territory_id", "district_id", "region_id"), "territory_id")
    return geo.agg(F.count_distinct("region_id").alias("regions"),
                   F.count_distinct("district_id").alias("districts"),
                   F.count_distinct("territory_id").alias("territories"))


# ---------------------------------------------------------------- class balance

def class_balance_of(labelled: DataFrame, responses: DataFrame) -> DataFrame:
    from lotpulse.functions.calendar import yyyymmdd
    week = labelled.select(F.lit("week_hit").alias("target"),
                           (F.col("goal_status") == "hit").cast("int").alias("y"),
                           (F.col("fiscal_year") * 100 + F.col("fiscal_week")).cast("int").alias("period"))
    det = (responses.where(F.col("nps_score_label").isin("detractor", "promoter"))
           .select(F.lit("detractor").alias("target"),
                   (F.col("nps_score_label") == "detractor").cast("int").alias("y"),
                   yyyymmdd(F.col("nps_submitted_date")).alias("period")))
    agg = week.unionByName(det).groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("positives"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    names = labelled.sparkSession.createDataFrame([("week_hit",), ("detractor",)], "target string")
    share = F.col("positives") / F.col("rows")
    out = names.join(agg, "target", "left").select(
        "target", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("positives", F.lit(0))).cast("long").alias("negatives"),
        F.when(F.col("rows") > 0, share).alias("positive_share"), "first_period", "last_period")
    return out.withColumn("baseline_accuracy", F.greatest(F.col("positive_share"), 1 - F.col("positive_share")))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, shares, period range and majority baseline for the week and survey targets."""
    from lotpulse.operators.curation import valid_responses
    t = Tables(spark, data_dir)
    return class_balance_of(labelled_weeks(t), valid_responses(t.survey_responses))


# ---------------------------------------------------------------- explanation report

REPORT_COLUMNS = ["fiscal_year", "fiscal_week", "total_items_sold", "avg_lot_value", "alv_target",
                  "goal_status", "outcome", "top_revenue_industry", "anomaly_industry",
                  "anomaly_pct_above_typical", "drivers_met", "met_drivers", "missed_drivers"]


def explanation_report_of(enriched: DataFrame, explained: DataFrame) -> DataFrame:
    drivers = explained.groupBy(*WEEK).agg(
        F.count_if("met").cast("int").alias("drivers_met"),
        F.array_sort(F.collect_list(F.when(F.col("met"), F.col("driver")))).alias("met_drivers"),
        F.array_sort(F.collect_list(F.when(~F.col("met"), F.col("driver")))).alias("missed_drivers"))
    active = enriched.where("has_auctions")
    return (active.join(drivers, WEEK, "left")
            .withColumn("outcome", outcome_of(F.col("avg_lot_value")))
            .select(*REPORT_COLUMNS))


def weekly_explanation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per active week: metrics, goal outcome, top industry, anomaly and the drivers
    met or missed. Written as CSV (driver lists joined by ';') and returned as read back."""
    from pyspark.sql import types as T

    from lotpulse.sources.export import read_csv, write_csv
    t = Tables(spark, data_dir)
    lots = with_geography(weekly_lots(t), t.territories)
    enriched = written(enriched_of(lots, weeks(t.week_goals)), "enriched_weeks")
    labelled = enriched.where(F.col("goal_status").isin("hit", "miss"))
    report = explanation_report_of(enriched, explain_of(enriched, thresholds_of(labelled)))
    path = f"{run_dir(spark, 'weekly_report')}/report"
    flat = report.withColumns({c: F.array_join(c, ";") for c in ("met_drivers", "missed_drivers")})
    write_csv(flat, path, REPORT_COLUMNS)
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name.endswith("_drivers") else f.dataType)
                           for f in report.schema.fields])
    back = read_csv(spark, path, schema)
    as_list = lambda c: F.when(F.coalesce(F.col(c), F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col(c), ";"))
    return back.withColumns({c: as_list(c) for c in ("met_drivers", "missed_drivers")})


# ---------------------------------------------------------------- reference SQL

_WEEKLY_LOTS = f"""{S.SOLD}, {S.WEEK_DAYS},
wlots AS (
  SELECT s.*, wd.fiscal_year, wd.fiscal_week, t.district_id, t.region_id
  FROM sold s JOIN week_days wd ON {S.week_of('s.auction_date')}
  LEFT JOIN territories t ON t.territory_id = s.territory_id
),
wk AS (SELECT DISTINCT ON (fiscal_year, fiscal_week) * FROM week_goals ORDER BY fiscal_year, fiscal_week)"""

_SUMMARY = """summary AS (
  SELECT w.fiscal_year, w.fiscal_week, w.week_start, count(l.lot_id) AS total_items_sold,
    CAST(coalesce(sum(l.contract_price), 0) AS DECIMAL(20,2)) AS total_contract_price,
    CASE WHEN count(l.lot_id) > 0 THEN CAST(sum(l.contract_price) AS DOUBLE) / count(l.lot_id) END AS avg_lot_value,
    CAST(coalesce(sum(l.bid_count), 0) AS BIGINT) AS total_bids,
    coalesce(CASE WHEN count(l.lot_id) > 0 THEN count(*) FILTER (WHERE l.contract_price >= 10000) * 100.0 / count(l.lot_id) END, 0) AS pct_items_10k_plus,
    coalesce(CASE WHEN count(l.lot_id) > 0 THEN count(*) FILTER (WHERE l.contract_price < 500) * 100.0 / count(l.lot_id) END, 0) AS pct_items_under_500
  FROM wk w LEFT JOIN wlots l ON l.fiscal_year = w.fiscal_year AND l.fiscal_week = w.fiscal_week
  GROUP BY 1, 2, 3
)"""

WEEKLY_SUMMARY_SQL = f"WITH {_WEEKLY_LOTS}, {_SUMMARY} SELECT * FROM summary"

LOT_VALUE_CHANGE_DRIVERS_SQL = f"""WITH {_WEEKLY_LOTS},
g AS (SELECT fiscal_year, fiscal_week, coalesce(industry, 'unknown') AS industry, count(*) AS n,
        CAST(sum(contract_price) AS DOUBLE) AS total
      FROM wlots WHERE contract_price IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT fiscal_year, fiscal_week, sum(n) AS n, sum(total) / sum(n) AS mean,
        row_number() OVER (ORDER BY fiscal_year, fiscal_week) AS i FROM g GROUP BY 1, 2),
gi AS (SELECT g.*, w.i, g.n / w.n AS share, g.total / g.n AS alv FROM g JOIN w USING (fiscal_year, fiscal_week)),
cells AS (SELECT i, industry FROM gi UNION SELECT i + 1, industry FROM gi),
x AS (SELECT b.fiscal_year, b.fiscal_week, c.industry, coalesce(g0.share, 0) AS share0, coalesce(g1.share, 0) AS share1,
        g0.alv AS alv0, g1.alv AS alv1, a.mean AS mean0, b.mean AS mean1
      FROM cells c JOIN w b ON b.i = c.i JOIN w a ON a.i = c.i - 1
      LEFT JOIN gi g0 ON g0.i = c.i - 1 AND g0.industry = c.industry
      LEFT JOIN gi g1 ON g1.i = c.i AND g1.industry = c.industry)
SELECT fiscal_year, fiscal_week, industry, share0, share1, alv0, alv1,
  round((share1 - share0) * (coalesce(alv0, alv1) + coalesce(alv1, alv0) - mean0 - mean1) / 2, 2) AS mix_effect,
  round((coalesce(alv1, alv0) - coalesce(alv0, alv1)) * (share0 + share1) / 2, 2) AS price_effect,
  round(mean1 - mean0, 2) AS alv_change
FROM x"""

_DIM_SQL = " UNION ALL ".join(
    f"SELECT fiscal_year, fiscal_week, '{name}' AS dimension, CAST({c} AS VARCHAR) AS value, "
    f"lot_id, contract_price FROM wlots" for name, c in DIMENSIONS.items())

WEEKLY_BY_DIMENSION_SQL = f"""WITH {_WEEKLY_LOTS}, pairs AS ({_DIM_SQL}),
agg AS (
  SELECT fiscal_year, fiscal_week, dimension, value, count(*) AS items_sold,
    CAST(coalesce(sum(contract_price), 0) AS DECIMAL(20,2)) AS total_contract_price,
    CASE WHEN count(contract_price) > 0 THEN CAST(sum(contract_price) AS DOUBLE) / count(contract_price) END AS avg_lot_value
  FROM pairs GROUP BY 1, 2, 3, 4
)
SELECT *, items_sold * 100.0 / sum(items_sold) OVER (PARTITION BY fiscal_year, fiscal_week, dimension) AS pct_of_week
FROM agg"""


def _grp_sql(name: str, cond: str) -> str:
    return (f"coalesce(CASE WHEN count(l.lot_id) > 0 THEN count(*) FILTER (WHERE {cond}) * 100.0 / count(l.lot_id) END, 0) AS {name}_pct, "
            f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN CAST(coalesce(sum(l.contract_price) FILTER (WHERE {cond}), 0) AS DOUBLE) "
            f"/ count(*) FILTER (WHERE {cond}) END AS {name}_alv")


_GROUPS_SQL = ", ".join([_grp_sql(x, f"l.industry = '{x}'") for x in INDUSTRIES]
                        + [_grp_sql(f"region_{r}", f"l.region_id = {r}") for r in REGIONS])

_ANOMALIES = """industry_weeks AS (
  SELECT fiscal_year, fiscal_week, industry, CAST(sum(contract_price) AS DOUBLE) / count(*) AS anomaly_alv
  FROM wlots WHERE industry IS NOT NULL AND contract_price IS NOT NULL GROUP BY 1, 2, 3
),
typical AS (
  SELECT *, avg(anomaly_alv) OVER (PARTITION BY industry) AS typical_alv FROM industry_weeks
),
anomalies AS (
  SELECT fiscal_year, fiscal_week, industry AS anomaly_industry, anomaly_alv, typical_alv,
    (anomaly_alv - typical_alv) * 100 / typical_alv AS anomaly_pct_above_typical
  FROM typical
  QUALIFY row_number() OVER (PARTITION BY fiscal_year, fiscal_week
    ORDER BY (anomaly_alv - typical_alv) * 100 / typical_alv DESC, industry) = 1
)"""

WEEKLY_ANOMALIES_SQL = f"WITH {_WEEKLY_LOTS}, {_ANOMALIES} SELECT * FROM anomalies"

_ENRICHED = f"""{_ANOMALIES},
top_rev AS (
  SELECT fiscal_year, fiscal_week, industry AS top_revenue_industry, rev, lots FROM (
    SELECT fiscal_year, fiscal_week, industry, sum(contract_price) AS rev, count(*) AS lots,
      row_number() OVER (PARTITION BY fiscal_year, fiscal_week ORDER BY sum(contract_price) DESC, industry) AS r
    FROM wlots WHERE industry IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(contract_price) IS NOT NULL) WHERE r = 1
),
base AS (
  SELECT w.fiscal_year, w.fiscal_week, w.alv_target, count(l.lot_id) AS total_items_sold,
    coalesce(sum(l.contract_price), 0) AS total,
    CASE WHEN count(l.lot_id) > 0 THEN CAST(coalesce(sum(l.contract_price), 0) AS DOUBLE) / count(l.lot_id) END AS avg_lot_value,
    coalesce(CASE WHEN count(l.lot_id) > 0 THEN count(*) FILTER (WHERE l.contract_price >= 10000) * 100.0 / count(l.lot_id) END, 0) AS pct_items_10k_plus,
    coalesce(CASE WHEN count(l.lot_id) > 0 THEN count(*) FILTER (WHERE l.contract_price < 500) * 100.0 / count(l.lot_id) END, 0) AS pct_items_under_500,
    {_GROUPS_SQL}
  FROM wk w LEFT JOIN wlots l ON l.fiscal_year = w.fiscal_year AND l.fiscal_week = w.fiscal_week
  GROUP BY 1, 2, 3
),
enriched AS (
  SELECT b.fiscal_year, b.fiscal_week, b.total_items_sold, CAST(b.total AS DECIMAL(20,2)) AS total_contract_price,
    b.avg_lot_value, b.alv_target,
    b.avg_lot_value - CAST(b.alv_target AS DOUBLE) AS alv_variance,
    CASE WHEN b.alv_target <> 0 THEN (b.avg_lot_value - CAST(b.alv_target AS DOUBLE)) * 100 / CAST(b.alv_target AS DOUBLE) END AS alv_variance_pct,
    b.pct_items_10k_plus, b.pct_items_under_500, {", ".join(f"b.{c}" for c in GROUP_COLUMNS)},
    t.top_revenue_industry,
    CASE WHEN b.total > 0 OR b.total < 0 THEN CAST(t.rev AS DOUBLE) * 100 / CAST(b.total AS DOUBLE) END AS top_revenue_pct,
    CAST(t.rev AS DOUBLE) / t.lots AS top_revenue_alv, n.anomaly_industry, n.anomaly_alv, n.anomaly_pct_above_typical,
    CASE WHEN b.avg_lot_value >= b.alv_target THEN 'hit' WHEN b.avg_lot_value < b.alv_target THEN 'miss' END AS goal_status,
    b.total_items_sold > 0 AS has_auctions
  FROM base b LEFT JOIN top_rev t ON t.fiscal_year = b.fiscal_year AND t.fiscal_week = b.fiscal_week
  LEFT JOIN anomalies n ON n.fiscal_year = b.fiscal_year AND n.fiscal_week = b.fiscal_week
),
labelled AS (SELECT * FROM enriched WHERE goal_status IN ('hit', 'miss'))"""

WEEKLY_ENRICHED_SQL = f"WITH {_WEEKLY_LOTS}, {_ENRICHED} SELECT * FROM enriched"

CATEGORY_STATS_SQL = f"""WITH {S.SOLD}
SELECT category, count(*) AS items_sold,
  CASE WHEN count(contract_price) > 0 THEN CAST(sum(contract_price) AS DOUBLE) / count(contract_price) END AS avg_price,
  min(contract_price) AS min_price, max(contract_price) AS max_price,
  CAST(coalesce(sum(buyer_fee), 0) AS DECIMAL(20,2)) AS total_fees,
  coalesce(CASE WHEN sum(contract_price) <> 0 THEN CAST(coalesce(sum(buyer_fee), 0) AS DOUBLE) * 100 / CAST(sum(contract_price) AS DOUBLE) END, 0) AS fee_pct
FROM sold GROUP BY 1"""

FISCAL_YEAR_TREND_SQL = f"""WITH {_WEEKLY_LOTS}, {_SUMMARY},
slopes AS (
  SELECT fiscal_year, count(*) AS weeks_with_sales, regr_slope(avg_lot_value, CAST(fiscal_week AS DOUBLE)) AS slope
  FROM summary WHERE total_items_sold > 0 GROUP BY 1
),
totals AS (
  SELECT fiscal_year, count(*) AS items, sum(contract_price) AS rev, count(contract_price) AS priced, sum(bid_count) AS bids
  FROM wlots GROUP BY 1
),
years AS (SELECT DISTINCT fiscal_year FROM week_goals)
SELECT y.fiscal_year, coalesce(s.weeks_with_sales, 0) AS weeks_with_sales,
  coalesce(t.items, 0) AS total_items_sold, CAST(coalesce(t.rev, 0) AS DECIMAL(20,2)) AS total_revenue,
  CASE WHEN t.priced > 0 THEN CAST(t.rev AS DOUBLE) / t.priced END AS overall_alv,
  CAST(coalesce(t.bids, 0) AS BIGINT) AS total_bids,
  CASE WHEN s.weeks_with_sales >= 2 THEN s.slope END AS alv_trend
FROM years y LEFT JOIN slopes s USING (fiscal_year) LEFT JOIN totals t USING (fiscal_year)"""

TOP_INDUSTRIES_SQL = f"""WITH {_WEEKLY_LOTS}
SELECT fiscal_year, industry, count(*) AS items_sold,
  CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY count(*) DESC, industry) AS INTEGER) AS rank
FROM wlots WHERE industry IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY fiscal_year ORDER BY count(*) DESC, industry) <= 5"""

OUTCOME_BANDS_SQL = f"""WITH {_WEEKLY_LOTS}, {_SUMMARY}
SELECT fiscal_year, fiscal_week, avg_lot_value,
  CASE WHEN avg_lot_value >= 12000 THEN 'EXCEEDED' WHEN avg_lot_value >= 10000 THEN 'HIT' ELSE 'MISSED' END AS outcome
FROM summary"""

_DRIVER_UNION = " UNION ALL ".join(
    f"SELECT '{d}' AS driver, goal_status, CAST({d} AS DOUBLE) AS v FROM labelled"
    for d in (*DOLLAR_DRIVERS, *SHARE_DRIVERS))

_THRESHOLDS = f"""drv AS ({_DRIVER_UNION}),
means AS (
  SELECT driver,
    round(avg(v) FILTER (WHERE goal_status = 'hit'), CASE WHEN driver IN {DOLLAR_DRIVERS} THEN 0 ELSE 1 END) AS hit_mean,
    round(avg(v) FILTER (WHERE goal_status = 'miss'), CASE WHEN driver IN {DOLLAR_DRIVERS} THEN 0 ELSE 1 END) AS miss_mean
  FROM drv GROUP BY driver
),
thresholds AS (
  SELECT driver, hit_mean, miss_mean,
    CASE WHEN driver = 'passenger_pct' THEN 20.0 ELSE (hit_mean + miss_mean) / 2 END AS threshold,
    CASE WHEN driver = 'passenger_pct' THEN 'below' ELSE 'above' END AS direction
  FROM means
)"""

DRIVER_THRESHOLDS_SQL = f"WITH {_WEEKLY_LOTS}, {_ENRICHED}, {_THRESHOLDS} SELECT * FROM thresholds"

_PREDICTIONS = """preds AS (
  SELECT fiscal_year, fiscal_week, rule, predicted, goal_status AS actual, predicted = goal_status AS correct
  FROM (
    SELECT *, 'A' AS rule, CASE WHEN coalesce(construction_pct >= 25 AND passenger_pct <= 20, false) THEN 'hit' ELSE 'miss' END AS predicted FROM labelled
    UNION ALL
    SELECT *, 'B', CASE WHEN coalesce(construction_pct >= 25 AND passenger_pct <= 20 AND pct_items_10k_plus >= 25, false) THEN 'hit' ELSE 'miss' END FROM labelled
    UNION ALL
    SELECT *, 'C', CASE WHEN coalesce(construction_pct >= 25 AND construction_alv >= 16000, false) THEN 'hit' ELSE 'miss' END FROM labelled
  )
)"""

RULE_PREDICTIONS_SQL = f"WITH {_WEEKLY_LOTS}, {_ENRICHED}, {_PREDICTIONS} SELECT * FROM preds"

_EXPLAIN_UNION = " UNION ALL ".join(
    f"SELECT fiscal_year, fiscal_week, goal_status, '{d}' AS driver, CAST({d} AS DOUBLE) AS value "
    f"FROM enriched WHERE has_auctions" for d in EXPLAINED_DRIVERS)

EXPLAIN_WEEKS_SQL = f"""WITH {_WEEKLY_LOTS}, {_ENRICHED}, {_THRESHOLDS}, ex AS ({_EXPLAIN_UNION})
SELECT e.fiscal_year, e.fiscal_week, e.driver, e.value, t.hit_mean, t.miss_mean, t.threshold,
  coalesce(CASE WHEN e.driver = 'passenger_pct' THEN e.value < 20 ELSE e.value > t.threshold END, false) AS met,
  e.goal_status
FROM ex e LEFT JOIN thresholds t USING (driver)"""

_GAP_UNION = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, goal_status, CAST({f} AS DOUBLE) AS v FROM labelled" for f in GAP_FEATURES)

CLASS_MEAN_GAPS_SQL = f"""WITH {_WEEKLY_LOTS}, {_ENRICHED}, g AS ({_GAP_UNION}),
m AS (
  SELECT feature, avg(v) FILTER (WHERE goal_status = 'hit') AS hit_mean,
    avg(v) FILTER (WHERE goal_status = 'miss') AS miss_mean FROM g GROUP BY 1
)
SELECT feature, hit_mean, miss_mean, hit_mean - miss_mean AS difference,
  CASE WHEN hit_mean - miss_mean > 0 THEN 'higher_in_hit' WHEN hit_mean - miss_mean < 0 THEN 'lower_in_hit'
       WHEN hit_mean - miss_mean = 0 THEN 'equal' END AS direction
FROM m"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_WEEKLY_LOTS}, {_ENRICHED}, {_PREDICTIONS},
c AS (
  SELECT rule,
    count(*) FILTER (WHERE predicted = 'hit' AND actual = 'hit') AS hh,
    count(*) FILTER (WHERE predicted = 'hit' AND actual = 'miss') AS hm,
    count(*) FILTER (WHERE predicted = 'miss' AND actual = 'hit') AS mh,
    count(*) FILTER (WHERE predicted = 'miss' AND actual = 'miss') AS mm
  FROM preds GROUP BY rule
),
k AS (
  SELECT rule, 'hit' AS class, hh AS tp, hm AS fp, mh AS fn, mm AS tn FROM c
  UNION ALL SELECT rule, 'miss', mm, mh, hm, hh FROM c
),
r AS (
  SELECT *, coalesce(CASE WHEN tp + fp + fn + tn <> 0 THEN (tp + tn) / CAST(tp + fp + fn + tn AS DOUBLE) END, 0) AS accuracy,
    coalesce(CASE WHEN tp + fp <> 0 THEN tp / CAST(tp + fp AS DOUBLE) END, 0) AS precision,
    coalesce(CASE WHEN tp + fn <> 0 THEN tp / CAST(tp + fn AS DOUBLE) END, 0) AS recall
  FROM k
)
SELECT *, coalesce(CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END, 0) AS f1,
  tp + fn AS support
FROM r"""

MISCLASSIFIED_WEEKS_SQL = f"""WITH {_WEEKLY_LOTS}, {_ENRICHED}, {_PREDICTIONS}
SELECT p.rule, p.fiscal_year, p.fiscal_week,
  CASE WHEN p.predicted = 'hit' THEN 'false_positive' ELSE 'false_negative' END AS error,
  l.avg_lot_value, l.construction_pct, l.passenger_pct, l.pct_items_10k_plus, l.construction_alv
FROM preds p JOIN labelled l USING (fiscal_year, fiscal_week) WHERE NOT p.correct"""


QUERIES = ("weekly_summary", "weekly_by_dimension", "weekly_enriched", "weekly_anomalies", "category_stats", "fiscal_year_trend", "top_industries", "outcome_bands", "driver_thresholds", "rule_predictions", "explain_weeks", "class_mean_gaps", "classification_metrics", "misclassified_weeks",
           "geo_feature_matrix", "dimension_cardinality", "class_balance", "weekly_explanation_report", "lot_value_change_drivers")

_GEO_REF = f"""geo AS (SELECT l.*, t.district_id AS d_id, t.region_id AS r_id FROM wlots l
  JOIN territories t ON t.territory_id = l.territory_id)"""

DIMENSION_CARDINALITY_SQL = f"""WITH {S.SOLD}
SELECT count(DISTINCT t.region_id) AS regions, count(DISTINCT t.district_id) AS districts,
  count(DISTINCT t.territory_id) AS territories
FROM sold s JOIN territories t USING (territory_id)"""

CLASS_BALANCE_SQL = f"""WITH {_WEEKLY_LOTS}, {_ENRICHED}, {S.VALID},
rows AS (
  SELECT 'week_hit' AS target, CAST(goal_status = 'hit' AS INTEGER) AS y, fiscal_year * 100 + fiscal_week AS period FROM labelled
  UNION ALL
  SELECT 'detractor', CAST(nps_score_label = 'detractor' AS INTEGER),
    year(nps_submitted_date) * 10000 + month(nps_submitted_date) * 100 + day(nps_submitted_date)
  FROM valid WHERE nps_score_label IN ('detractor', 'promoter')
),
names AS (SELECT unnest(['week_hit', 'detractor']) AS target),
a AS (SELECT target, count(*) AS rows, sum(y) AS positives, min(period) AS first_period, max(period) AS last_period FROM rows GROUP BY 1)
SELECT n.target, coalesce(a.rows, 0) AS rows, CAST(coalesce(a.positives, 0) AS BIGINT) AS positives,
  coalesce(a.rows, 0) - coalesce(a.positives, 0) AS negatives,
  CASE WHEN a.rows > 0 THEN a.positives / CAST(a.rows AS DOUBLE) END AS positive_share,
  CAST(a.first_period AS INTEGER) AS first_period, CAST(a.last_period AS INTEGER) AS last_period,
  greatest(a.positives / CAST(a.rows AS DOUBLE), 1 - a.positives / CAST(a.rows AS DOUBLE)) AS baseline_accuracy
FROM names n LEFT JOIN a USING (target)"""

WEEKLY_EXPLANATION_REPORT_SQL = f"""WITH {_WEEKLY_LOTS}, {_ENRICHED}, {_THRESHOLDS}, ex AS ({_EXPLAIN_UNION}),
expl AS (
  SELECT e.fiscal_year, e.fiscal_week, e.driver,
    coalesce(CASE WHEN e.driver = 'passenger_pct' THEN e.value < 20 ELSE e.value > t.threshold END, false) AS met
  FROM ex e LEFT JOIN thresholds t USING (driver)
),
met_lists AS (
  SELECT fiscal_year, fiscal_week, CAST(count(*) FILTER (WHERE met) AS INTEGER) AS drivers_met,
    coalesce(list_sort(list(driver) FILTER (WHERE met)), []) AS met_drivers,
    coalesce(list_sort(list(driver) FILTER (WHERE NOT met)), []) AS missed_drivers
  FROM expl GROUP BY 1, 2
)
SELECT e.fiscal_year, e.fiscal_week, e.total_items_sold, e.avg_lot_value, e.alv_target, e.goal_status,
  CASE WHEN e.avg_lot_value >= 12000 THEN 'EXCEEDED' WHEN e.avg_lot_value >= 10000 THEN 'HIT' ELSE 'MISSED' END AS outcome,
  e.top_revenue_industry, e.anomaly_industry, e.anomaly_pct_above_typical, d.drivers_met, d.met_drivers, d.missed_drivers
FROM enriched e LEFT JOIN met_lists d USING (fiscal_year, fiscal_week)
WHERE e.has_auctions"""

