"""Models on weekly drivers find the driver that decides the goal, and tell missing values from 0."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotpulse.operators.modeling import fold_accuracy, out_of_fold
from lotpulse.plans import models
from lotpulse.plans.weekly import DRIVERS


def weeks(spark, hit, n: int = 120):
    rng, rows = random.Random(3), []
    for i in range(n):
        row = {d: round(rng.uniform(1, 100), 3) for d in DRIVERS}
        rows.append((2022 + i // 52, 1 + i % 52, "hit" if hit(row) else "miss", *row.values()))
    return spark.createDataFrame(rows, "fiscal_year int, fiscal_week int, goal_status string, "
                                 + ", ".join(f"{d} double" for d in DRIVERS))


def test_the_deciding_driver_ranks_first(spark):
    data = weeks(spark, lambda row: row["ag_alv"] > 60)
    rows = models.importances_of(data, {"few": (3, ["ag_pct", "ag_alv"]), "all": (4, DRIVERS)}).collect()
    for tree in ("few", "all"):
        mine = sorted((r for r in rows if r.tree == tree), key=lambda r: r.rank)
        assert mine[0].feature == "ag_alv" and mine[0].importance > 0.9
        assert sum(r.importance for r in mine) <= 1 + 1e-9 and min(r.importance for r in mine) > 0.01
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert mine[0].cv_accuracy > 0.95


def test_forest_and_rules_on_a_planted_driver(spark):
    frame = models.week_frame(weeks(spark, lambda row: row["construction_pct"] > 40))
    assert frame.groupBy("fold").count().count() == 5
    forest = models.on_weeks(models.forest())
    assert fold_accuracy(out_of_fold(frame, forest, list(range(5))))[0] > 0.9
    importances = forest(frame).model.featureImportances.toArray()
    assert DRIVERS[importances.argmax()] == "construction_pct"
    rules = models.tree_rules(models.on_weeks(models.tree(3))(frame).model, DRIVERS)
    assert {(rule.split()[0], predicted) for rule, predicted, _ in rules} >= {("construction_pct", 1.0), ("construction_pct", 0.0)}
    assert sum(count for *_, count in rules) == 120


def test_missing_values_become_medians(spark):
    frame = models.week_frame(weeks(spark, lambda row: row["ag_alv"] > 50)).withColumn(
        "ag_alv", F.when(F.col("fiscal_week") % 4 != 0, F.col("ag_alv")))
    fitted = models.on_weeks(models.tree(3))(frame)
    median = frame.agg(F.median("ag_alv")).first()[0]
    assert {r.ag_alv for r in fitted.inputs(frame.where("ag_alv is null")).collect()} == {median}
