"""Driver models: logistic drivers of detractors, decision rules, forest scorecard, feature-set
comparisons and a saved, reloadable scorer.

Training frames are assembled once, written, and folded with the stratified fold operator;
MLlib estimators fit on the cluster. Only model summaries (coefficients, importances,
tree rules, per-fold accuracies) reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.functions.nps import DETRACTOR, PROMOTER
from lotpulse.operators.curation import valid_responses
from lotpulse.operators.modeling import Fitted, confusion, fold_accuracy, out_of_fold, training_frame, with_vector
from lotpulse.plans import features as FE
from lotpulse.plans.weekly import DRIVERS, INDUSTRIES, WEEK, geo_matrix_of, labelled_weeks, rules, weekly_lots
from lotpulse.plans.weekly import weeks as week_rows_of
from lotpulse.session import run_dir, written
from lotpulse.sources.tables import Tables

SEED = 42
FOREST_TREES, FOREST_DEPTH = 100, 5
FOREST_PASS_MB = 64
TREE_DEPTHS = (2, 3, 4)
CHOSEN_DEPTH = 3
LEAST_IMPORTANCE = 0.01
LEVERS = ["construction_pct", "passenger_pct", "pct_items_10k_plus"]


# ---------------------------------------------------------------- training frames

def survey_frame(t: Tables) -> DataFrame:
    """Standardized features of detractors (label 1) and promoters (label 0)."""
    valid = valid_responses(t.survey_responses)
    z = FE.standardize_wide(FE.impute(valid))
    rows = valid.where(F.col("nps_score_label").isin(DETRACTOR, PROMOTER)).select(
        "response_id", (F.col("nps_score_label") == DETRACTOR).cast("double").alias("label"))
    return with_vector(training_frame(rows.join(z, "response_id"), "response_id"), list(FE.NUMERIC_FEATURES))


def week_frame(weeks: DataFrame, features: list[str] = DRIVERS) -> DataFrame:
    """Labelled weeks with their driver features, label 1 for a hit, and folds balanced by class."""
    folded = FE.assign_folds(FE.week_rows(weeks), F.col("row_id"))
    df = (weeks.withColumn("row_id", (F.col("fiscal_year") * 100 + F.col("fiscal_week")).cast("long"))
          .join(folded.select("row_id", "fold"), "row_id")
          .withColumn("label", (F.col("goal_status") == "hit").cast("double"))
          .withColumns({f: F.col(f).cast("double") for f in features}))
    return training_frame(df, "row_id")


def on_weeks(estimator, features: list[str] = DRIVERS) -> Callable[[DataFrame], Fitted]:
    """A function that fits ``estimator`` on weeks, with missing values as those weeks' medians."""

    def fit(train: DataFrame) -> Fitted:
        medians = train.agg(*[F.median(f).alias(f) for f in features]).first()  # a row per week is little
        filled = {f: F.coalesce(F.col(f), F.lit(medians[f] or 0.0)).alias(f) for f in features}
        fitted = Fitted(None, [filled], features)
        fitted.model = estimator.fit(fitted.inputs(train))
        return fitted

    return fit


def logistic(rows: int = 1) -> LogisticRegression:
    """L2 logistic regression with inverse strength C = 1 on already standardized inputs:
    sklearn's summed loss + 0.5|w|^2 equals MLlib's mean loss + (1/2n)|w|^2, so regParam = 1/n."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(rows, 1),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=1000, tol=1e-12)


# ---------------------------------------------------------------- logistic drivers

def logistic_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized account features ranked by their L2 logistic coefficient for detractors."""
    df = survey_frame(Tables(spark, data_dir))
    n = df.count()
    model = logistic(rows=n).fit(df)
    scored = model.transform(df)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a"),
                     F.avg("label").alias("p")).first()
    base = max(acc["p"], 1 - acc["p"])
    coefs = spark.createDataFrame(
        [(f, float(c)) for f, c in zip(FE.NUMERIC_FEATURES, model.coefficients.toArray())],
        "feature string, coefficient double")
    w = Window.partitionBy(F.lit(1)).orderBy(F.abs("coefficient").desc(), "feature")
    return coefs.select("feature", "coefficient", F.exp("coefficient").alias("odds_ratio"),
                        F.row_number().over(w).cast("int").alias("rank"),
                        F.lit(acc["a"]).alias("train_accuracy"), F.lit(base).alias("baseline"),
                        F.lit(acc["a"] - base).alias("lift"))


# ---------------------------------------------------------------- weekly trees

def tree(depth: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=depth, seed=SEED)


def tree_rules(model, features: list[str]) -> list[tuple[str, float, int]]:
    """(rule text, predicted class, training rows) per leaf of a fitted MLlib tree."""
    out = []

    def walk(node, conds):
        if node.getClass().getSimpleName() == "LeafNode":
            out.append((" AND ".join(conds) or "all weeks", float(node.prediction()),
                        int(node.impurityStats().count())))
            return
        split = node.split()
        name = features[split.featureIndex()]
        thr = split.threshold()
        walk(node.leftChild(), conds + [f"{name} <= {thr:.4g}"])
        walk(node.rightChild(), conds + [f"{name} > {thr:.4g}"])
    walk(model._java_obj.rootNode(), [])
    return out


def decision_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold accuracy of shallow trees at depths 2-4 and the leaf rules of the depth-3 tree."""
    df = week_frame(labelled_weeks(Tables(spark, data_dir)))
    rows = []
    for depth in TREE_DEPTHS:
        mean, std, _ = fold_accuracy(out_of_fold(df, on_weeks(tree(depth)), list(range(FE.FOLDS))))
        rows.append(("cv", depth, mean, std, None, None, None))
    for rule, pred, count in tree_rules(on_weeks(tree(CHOSEN_DEPTH))(df).model, DRIVERS):
        rows.append(("rule", CHOSEN_DEPTH, None, None, rule, "hit" if pred == 1.0 else "miss", count))
    return spark.createDataFrame(rows, "kind string, depth int, cv_accuracy double, cv_deviation double, "
                                       "rule string, predicted string, weeks int")


def importances_of(weeks: DataFrame, trees: dict[str, tuple[int, list[str]]]) -> DataFrame:
    """For each named tree of a depth on some features: the features that decide it, by their part
    of the impurity that its splits remove, with the tree's accuracy on held-out folds."""
    rows, features = [], sorted({f for _, names in trees.values() for f in names})
    df = week_frame(weeks, features)
    for name, (depth, names) in trees.items():
        fit = on_weeks(tree(depth), names)
        accuracy = fold_accuracy(out_of_fold(df, fit, list(range(FE.FOLDS))))[0]
        found = sorted((-float(v), f) for f, v in zip(names, fit(df).model.featureImportances.toArray())
                       if v > LEAST_IMPORTANCE)
        rows += [(name, f, -v, rank, accuracy) for rank, (v, f) in enumerate(found, 1)]
    return weeks.sparkSession.createDataFrame(rows, "tree string, feature string, importance double, rank int, "
                                                    "cv_accuracy double")


def goal_driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which weekly drivers decide whether the lot-value goal is hit, with and without geography."""
    t = Tables(spark, data_dir)
    geo = geo_matrix_of(weekly_lots(t), t.territories, week_rows_of(t.week_goals))
    regions = [c for c in geo.columns if c.startswith(("share_region_", "alv_region_"))]
    industry = ["total_items_sold", *[f"{x}_{m}" for x in INDUSTRIES for m in ("pct", "alv")]]
    weeks = written(labelled_weeks(t).where("has_auctions").join(geo.select(*WEEK, *regions), WEEK), "goal_weeks")
    return importances_of(weeks, {"industry": (3, industry), "geography": (4, industry + regions)})


def ranked_importances(spark: SparkSession, names: list[str], values: list[float]) -> DataFrame:
    """Rank, percent and cumulative percent of importances."""
    imp = spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("importance").desc(), "feature")
    total = F.sum("importance").over(Window.partitionBy(F.lit(1)))
    return (imp.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("percent", F.col("importance") * 100 / total)
            .withColumn("cumulative_percent", F.sum("percent").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def forest(seed: int = SEED) -> RandomForestClassifier:
    """The weekly forest. Split statistics of one pass are capped at FOREST_PASS_MB, so the
    five concurrent fold fits of a cross-validation stay within a small heap even on wide
    geography feature sets; wider sets just take more passes."""
    return RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH,
                                  featureSubsetStrategy="sqrt", seed=seed, maxMemoryInMB=FOREST_PASS_MB)


def forest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on weekly drivers: 5-fold accuracy and a ranked importance scorecard."""
    df = week_frame(labelled_weeks(Tables(spark, data_dir)))
    mean, std, _ = fold_accuracy(out_of_fold(df, on_weeks(forest()), list(range(FE.FOLDS))))
    card = ranked_importances(spark, DRIVERS, on_weeks(forest())(df).model.featureImportances.toArray())
    return card.withColumns({"cv_accuracy": F.lit(mean), "cv_deviation": F.lit(std)})


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold forest accuracy on industry, geography and combined feature sets and on the
    levers-only set, with twice the deviation and the gain over the industry set."""
    t = Tables(spark, data_dir)
    geo = geo_matrix_of(weekly_lots(t), t.territories, week_rows_of(t.week_goals))
    industry = [c for c in DRIVERS if not c.startswith("region_")]
    kinds = {k: [c for c in geo.columns if c.startswith(("share_" + k, "alv_" + k))]
             for k in ("region", "district", "territory")}
    sets = {"industry": industry, "industry_region": industry + kinds["region"],
            "industry_district": industry + kinds["district"],
            "industry_territory": industry + kinds["territory"],
            "region_only": kinds["region"], "all_geography": industry + sum(kinds.values(), []),
            "levers_only": LEVERS}
    frame = week_frame(labelled_weeks(t).join(geo, WEEK), sorted({c for cols in sets.values() for c in cols}))

    def evaluate(item):
        name, cols = item
        mean, std, _ = fold_accuracy(out_of_fold(frame, on_weeks(forest(), cols), list(range(FE.FOLDS))))
        return name, len(cols), mean, 2 * std

    # Sets run one after another; each set's five fold fits run concurrently.
    results = [evaluate(item) for item in sets.items()]
    ref = results[0][2]
    return spark.createDataFrame([(n, k, m, s2, m - ref) for n, k, m, s2 in results],
                                 "feature_set string, features int, cv_accuracy double, "
                                 "two_deviations double, gain double")


def compare_rules_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample accuracy and confusion counts of rule C, a logistic model on standardized
    inputs and a depth-3 tree."""
    df = week_frame(labelled_weeks(Tables(spark, data_dir)))
    rule = df.withColumn("prediction", F.coalesce(rules()["C"], F.lit(False)).cast("double"))
    scaled = Pipeline(stages=[StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
                              logistic(rows=df.count()).setFeaturesCol("scaled")])
    lr = on_weeks(scaled)(df).transform(df)
    shallow = on_weeks(tree(CHOSEN_DEPTH))(df).transform(df)
    parts = [confusion(p.select("label", "prediction")).withColumn("model", F.lit(name))
             for name, p in (("rule_c", rule), ("logistic", lr), ("tree_depth_3", shallow))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("model", "accuracy", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


# ---------------------------------------------------------------- saved model

def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced detractor pipeline on all but the latest fiscal year, save it with its
    features and the values that stand in for missing ones, load it back and score that year."""
    return score_later(valid_responses(Tables(spark, data_dir).survey_responses))


def score_later(valid: DataFrame) -> DataFrame:
    """Scores of the latest fiscal year's responses by a model of the years before, saved and loaded."""
    spark, feats = valid.sparkSession, list(FE.NUMERIC_FEATURES)
    latest = valid.agg(F.max("fiscal_year")).first()[0]
    earlier = valid.where((F.col("fiscal_year") < latest) & F.col("nps_score_label").isin(DETRACTOR, PROMOTER))
    medians = FE.feature_medians(earlier, tuple(feats))

    def filled(values: dict) -> list[Column]:
        return [F.coalesce(F.col(f).cast("double"), F.lit(v)).alias(f) for f, v in values.items()]

    bad = F.col("nps_score_label") == DETRACTOR
    n, detractors = earlier.agg(F.count(F.lit(1)), F.count_if(bad)).first()
    train = earlier.select(
        *filled(medians), bad.cast("double").alias("label"),
        F.when(bad, n / max(2 * detractors, 1)).otherwise(n / max(2 * (n - detractors), 1)).alias("weight"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=200)])
    path = run_dir(spark, "detractor_model")
    pipe.fit(train).save(f"{path}/model")
    spark.createDataFrame([(json.dumps(medians),)], "medians string").write.json(f"{path}/features")
    loaded = PipelineModel.load(f"{path}/model")
    saved = json.loads(spark.read.json(f"{path}/features").first()["medians"])
    return loaded.transform(valid.where(F.col("fiscal_year") == latest).select("response_id", *filled(saved))).select(
        "response_id", F.element_at(vector_to_array("probability"), 2).alias("detractor_probability"),
        F.col("prediction").cast("int").alias("predicted_detractor"))


QUERIES = ("logistic_drivers", "decision_rules", "goal_driver_importance", "forest_scorecard", "compare_feature_sets",
           "compare_rules_to_models", "score_with_saved_model")
