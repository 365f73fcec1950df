"""Model helpers: feature vectors, out-of-fold cross-validation and confusion metrics.

Cross-validation fits one MLlib model per fold on the pre-folded frame and unions
the held-out predictions, so every row gets exactly one out-of-fold prediction (MLlib's
``CrossValidator`` returns only averaged metrics).

MLlib fits run one Spark job per pass over the data (per tree level, boosting round or
optimizer step), so training frames have few partitions. Their number follows from the number
of rows, and each row's partition and place from its key: the samples that a forest draws, and
with them the model, are then the same on every run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.session import written

PARTITIONS_CONF = "spark.lotpulse.trainingPartitions"
TRAINING_PARTITIONS = 2
ROWS_PER_PARTITION = 50_000
#: From this many partitions on they grow instead, since every pass starts a task for each, ...
ENOUGH_PARTITIONS = 12
#: ... until they hold this many rows.
MOST_ROWS = 750_000


def partitions_of(rows: int) -> int:
    """Partitions of a training frame."""
    return max(TRAINING_PARTITIONS, min(-(-rows // ROWS_PER_PARTITION), ENOUGH_PARTITIONS), -(-rows // MOST_ROWS))


def training_frame(df: DataFrame, key: str) -> DataFrame:
    """``df`` written once and dealt by ``key`` over sorted partitions.

    Their number follows from the number of rows (``partitions_of``); the setting
    ``spark.lotpulse.trainingPartitions`` fixes another one. Estimators keep their own copy in
    memory while they fit and release it afterwards.
    """
    frame = written(df, "training_frame")
    given = df.sparkSession.conf.get(PARTITIONS_CONF, None)
    parts = int(given) if given else partitions_of(frame.count())
    return frame.repartition(parts, key).sortWithinPartitions(key)


def with_vector(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df)


@dataclass
class Fitted:
    """A model with the columns, in steps, that turn raw features into its inputs."""

    model: object
    steps: list[dict[str, Column]]
    features: list[str]

    def inputs(self, df: DataFrame) -> DataFrame:
        for columns in self.steps:
            df = df.select(*[c for c in df.columns if c not in columns], *columns.values())
        return with_vector(df, self.features)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.inputs(df))


def out_of_fold(df: DataFrame, fit: Callable[[DataFrame], object], folds: list[int],
                fold_col: str = "fold", parallel: int = 5) -> DataFrame:
    """Predictions of each fold by a model fitted on the other folds.

    The fold fits are independent Spark jobs and are submitted from ``parallel`` threads,
    so small fits share the cluster instead of queueing behind each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(k: int) -> DataFrame:
        model = fit(df.where(F.col(fold_col) != k))
        return model.transform(df.where(F.col(fold_col) == k))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        parts = list(pool.map(one, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def confusion(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
              by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn (positive class 1) and accuracy, precision, recall and F1."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    agg = predictions.groupBy(*(by or [])).agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    div = lambda a, b: F.coalesce(F.when(b != 0, a.cast("double") / b), F.lit(0.0))
    return agg.withColumns({"accuracy": div(tp + tn, tp + fp + fn + tn), "precision": div(tp, tp + fp),
                            "recall": div(tp, tp + fn)}).withColumn(
        "f1", div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def fold_accuracy(predictions: DataFrame, label: str = "label") -> tuple[float, float, list[float]]:
    """Mean and population deviation of per-fold accuracy (a handful of numbers)."""
    rows = (predictions.groupBy("fold").agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("a"))
            .orderBy("fold").collect())
    acc = [r["a"] for r in rows]
    mean = sum(acc) / len(acc)
    std = (sum((a - mean) ** 2 for a in acc) / len(acc)) ** 0.5
    return mean, std, acc
