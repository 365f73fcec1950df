"""Survey feature preparation: coercion, median fill, category codes, standard scores,
class weights and cross-validation folds.

Per-feature statistics (medians, means, deviations, class counts) are a handful of numbers
per feature; they are computed as distributed aggregates and applied as literals in one
projection, so preparing features costs one pass over the responses plus the aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.nps import DETRACTOR, PROMOTER
from lotpulse.operators.curation import valid_responses
from lotpulse.operators.positions import positions
from lotpulse.operators.ranks import exact_median
from lotpulse.plans import sqlparts as S
from lotpulse.sources.tables import Tables

NUMERIC_FEATURES = ("bought_item_count", "sold_item_count", "items_bid_on", "lifetime_bids", "wins",
                    "serious_bids", "total_transaction_count", "bought_hammer_total",
                    "sold_hammer_total", "avg_highest_bid", "win_rate_pct", "serious_bid_pct",
                    "account_tenure_days", "days_since_last_bid", "days_since_last_buy",
                    "days_since_last_sell")
CATEGORY_FEATURES = ("transaction_role", "engagement_level", "bidding_intensity_tier", "win_rate_tier",
                     "avg_bid_value_tier", "bid_recency", "account_tenure_tier")
# Columns that restate the target and must never be model inputs.
LEAKAGE = ("nps_score", "nps_score_label", "nps_comment", "has_comment")
FOLDS = 5


def _long(df: DataFrame, features: tuple[str, ...], value: str = "value") -> DataFrame:
    return df.select("response_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias(value)) for f in features
    ])).alias("_f")).select("response_id", "_f.feature", f"_f.{value}")


def feature_medians(df: DataFrame, features: tuple[str, ...]) -> dict[str, float]:
    """Exact median of each feature's non-null values (0.0 for an all-null feature)."""
    med = exact_median(_long(df, features), ["feature"], "value").collect()
    found = {r["feature"]: r["median"] for r in med}
    return {f: float(found[f]) if found.get(f) is not None else 0.0 for f in features}


def impute(df: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES) -> DataFrame:
    """Features as doubles with nulls replaced by the feature's median over ``df``."""
    bad = set(features) & set(LEAKAGE)
    if bad:
        raise ValueError(f"target-derived columns cannot be features: {sorted(bad)}")
    medians = feature_medians(df, features)
    return df.select("response_id", *[F.coalesce(F.col(f).cast("double"), F.lit(medians[f])).alias(f)
                                      for f in features])


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric survey features, coerced to double, nulls filled with the column median."""
    return impute(valid_responses(Tables(spark, data_dir).survey_responses))


def encode(df: DataFrame, columns: tuple[str, ...] = CATEGORY_FEATURES) -> DataFrame:
    """Long (response_id, feature, value, code): codes 0..k-1 in code-point order of values,
    null coded as the text 'unknown'."""
    from pyspark.sql import Window
    rows = df.select("response_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias("value"))
        for c in columns])).alias("_c")).select("response_id", "_c.feature", "_c.value")
    vocab = rows.select("feature", "value").distinct()
    codes = vocab.withColumn("code", (F.row_number().over(
        Window.partitionBy("feature").orderBy("value")) - 1).cast("int"))
    return rows.join(codes, ["feature", "value"]).select("response_id", "feature", "value", "code")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category columns coded as integers in sorted order of their values."""
    return encode(valid_responses(Tables(spark, data_dir).survey_responses))


def standard_scores(imputed: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES) -> dict[str, Column]:
    """For each feature, (x - mean) / population deviation (0 when constant)."""
    stats = imputed.agg(*[c for f in features for c in (F.avg(f).alias(f"m_{f}"),
                                                        F.stddev_pop(f).alias(f"s_{f}"))]).first()
    return {f: (F.col(f) - F.lit(stats[f"m_{f}"])) / F.lit(stats[f"s_{f}"]) if stats[f"s_{f}"] else F.lit(0.0)
            for f in features}


def standardize_wide(imputed: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES) -> DataFrame:
    """Replace each feature by its standard score."""
    return imputed.select("response_id", *[z.alias(f) for f, z in standard_scores(imputed, features).items()])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (response_id, feature, value, z) standard scores of the imputed features."""
    imputed = impute(valid_responses(Tables(spark, data_dir).survey_responses))
    return imputed.select("response_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"), z.alias("z"))
        for f, z in standard_scores(imputed).items()])))


def class_weights_of(valid: DataFrame) -> DataFrame:
    target = (F.col("nps_score_label") == DETRACTOR).cast("int")
    counts = valid.agg(F.count(F.lit(1)).alias("n"), F.count_if(target == 1).alias("n1")).first()
    n, n1 = counts["n"], counts["n1"]
    n0 = n - n1
    balanced = F.when(target == 1, F.lit(n / (2 * n1) if n1 else None)).otherwise(
        F.lit(n / (2 * n0) if n0 else None))
    positive = F.when(target == 1, F.lit(n0 / n1 if n1 else None)).otherwise(F.lit(1.0 if n1 else None))
    return valid.select("response_id", target.alias("target"), balanced.cast("double").alias("balanced_weight"),
                        positive.cast("double").alias("positive_weight"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and positive-class weights for the detractor target (passives included)."""
    return class_weights_of(valid_responses(Tables(spark, data_dir).survey_responses))


def fold_of(position: Column, size: Column, k: int = FOLDS) -> Column:
    """Fold 0..k-1 of a 1-based position when ``size`` rows are cut into k consecutive runs
    whose sizes differ by at most one (the first size % k runs are one longer)."""
    p = position - 1
    q, r = F.floor(size / k), size % k
    return F.when(p < r * (q + 1), F.floor(p / (q + 1))).otherwise(r + F.floor((p - r * (q + 1)) / q)).cast("int")


def assign_folds(rows: DataFrame, order: Column, k: int = FOLDS) -> DataFrame:
    """Add ``fold`` to (set, row_id, target) rows: per set and class, rows in ``order`` are cut
    into k consecutive runs."""
    numbered = positions(rows, ["set", "target"], [order, F.col("row_id")], "_pos")
    sizes = rows.groupBy("set", "target").agg(F.count(F.lit(1)).alias("_size"))
    return numbered.join(sizes, ["set", "target"]).select(
        "set", "row_id", "target", fold_of(F.col("_pos"), F.col("_size"), k).alias("fold"))


def detractor_rows(valid: DataFrame) -> DataFrame:
    return (valid.where(F.col("nps_score_label").isin(DETRACTOR, PROMOTER))
            .select(F.lit("detractor").alias("set"), F.col("response_id").alias("row_id"),
                    (F.col("nps_score_label") == DETRACTOR).cast("int").alias("target")))


def week_rows(labelled: DataFrame) -> DataFrame:
    return labelled.select(F.lit("week_hit").alias("set"),
                           (F.col("fiscal_year") * 100 + F.col("fiscal_week")).cast("long").alias("row_id"),
                           (F.col("goal_status") == "hit").cast("int").alias("target"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds: survey rows in a fixed hash order (a shuffle that does not
    depend on partitioning), weekly rows in row_id order."""
    from lotpulse.plans.weekly import labelled_weeks
    t = Tables(spark, data_dir)
    surveys = assign_folds(detractor_rows(valid_responses(t.survey_responses)), F.xxhash64("row_id"))
    weeks = assign_folds(week_rows(labelled_weeks(t)), F.col("row_id"))
    return surveys.unionByName(weeks)


# ---------------------------------------------------------------- reference SQL

_LONG_UNION = " UNION ALL ".join(
    f"SELECT response_id, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM valid" for f in NUMERIC_FEATURES)

_IMPUTED = f"""{S.VALID}, lng AS ({_LONG_UNION}),
med AS (SELECT feature, coalesce(quantile_cont(value, 0.5), 0) AS m FROM lng GROUP BY 1),
imp AS (SELECT l.response_id, l.feature, coalesce(l.value, m.m) AS value FROM lng l JOIN med m USING (feature))"""

IMPUTE_FEATURES_SQL = f"""WITH {_IMPUTED}
SELECT response_id, {", ".join(f"max(value) FILTER (WHERE feature = '{f}') AS {f}" for f in NUMERIC_FEATURES)}
FROM imp GROUP BY 1"""

STANDARDIZE_FEATURES_SQL = f"""WITH {_IMPUTED},
st AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM imp GROUP BY 1)
SELECT i.response_id, i.feature, i.value, CASE WHEN st.sd > 0 THEN (i.value - st.mu) / st.sd ELSE 0.0 END AS z
FROM imp i JOIN st USING (feature)"""

_CAT_UNION = " UNION ALL ".join(
    f"SELECT response_id, '{c}' AS feature, coalesce(CAST({c} AS VARCHAR), 'unknown') AS value FROM valid"
    for c in CATEGORY_FEATURES)

ENCODE_CATEGORIES_SQL = f"""WITH {S.VALID}, rows AS ({_CAT_UNION})
SELECT response_id, feature, value, CAST(dense_rank() OVER (PARTITION BY feature ORDER BY value COLLATE C) - 1 AS INTEGER) AS code
FROM rows"""

CLASS_WEIGHTS_SQL = f"""WITH {S.VALID},
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE nps_score_label = 'detractor') AS n1 FROM valid)
SELECT response_id, CAST(nps_score_label = 'detractor' AS INTEGER) AS target,
  CASE WHEN nps_score_label = 'detractor' THEN n / (2.0 * n1) ELSE n / (2.0 * (n - n1)) END AS balanced_weight,
  CASE WHEN n1 = 0 THEN NULL WHEN nps_score_label = 'detractor' THEN (n - n1) / CAST(n1 AS DOUBLE) ELSE 1.0 END AS positive_weight
FROM valid, c"""

QUERIES = ("impute_features", "encode_categories", "standardize_features", "class_weights", "stratified_folds")
