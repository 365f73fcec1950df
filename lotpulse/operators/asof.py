"""As-of lookups between dated keys and dated events of the same account.

Both work on days. Events are first reduced to one row per (account, group, day), and keys
to distinct (account, day) pairs, so a window partition holds at most one row per calendar
day and side, however many events or survey answers a hot account has. Results are then
joined back to the original rows by (account, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.operators.curation import spread


def nearest_event(keys: DataFrame, events: DataFrame, by: list[str], date_col: str,
                  payload: list[str], tie_col: str) -> DataFrame:
    """For each distinct (by..., date_col) of ``keys``, the nearest event in time.

    ``events`` has ``by``, ``date_col``, ``tie_col`` and ``payload`` columns. The nearest
    event has the smallest absolute day distance; ties go to the earlier date (an event on
    the key's own day has distance 0), then the smallest ``tie_col``. Returns ``by``,
    ``date_col`` and the chosen event as struct ``hit`` with ``event_date`` and payload.
    """
    day_best = (events.groupBy(*by, F.col(date_col).alias("_d"))
                .agg(F.min(F.struct(F.col(tie_col), *[F.col(c) for c in payload if c != tie_col]))
                     .alias("_e")))
    ev = day_best.select(*by, "_d", F.lit(0).alias("_k"),
                         F.struct(F.col("_d").alias("event_date"), "_e.*").alias("_ev"))
    ks = keys.select(*by, F.col(date_col).alias("_d")).distinct().select(
        *by, "_d", F.lit(1).alias("_k"), F.lit(None).cast(ev.schema["_ev"].dataType).alias("_ev"))
    w = Window.partitionBy(*by).orderBy("_d", "_k")
    both = ev.unionByName(ks).select(
        *by, "_d", "_k",
        F.last("_ev", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_b"),
        F.first("_ev", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("_a"))
    picked = both.where(F.col("_k") == 1).select(
        *by, F.col("_d").alias(date_col),
        F.when(F.col("_a").isNull() | (F.col("_b").isNotNull() & (
            F.datediff(F.col("_d"), F.col("_b.event_date"))
            <= F.datediff(F.col("_a.event_date"), F.col("_d")))), F.col("_b"))
        .otherwise(F.col("_a")).alias("hit"))
    return picked.where(F.col("hit").isNotNull())


def running_totals(keys: DataFrame, events: DataFrame, by: list[str], date_col: str,
                   measures: dict[str, Column], last_dates: dict[str, Column], partitions: int = 0) -> DataFrame:
    """For each distinct (by..., date_col) of ``keys``: sums of event measures on or before
    that day, and the latest event day for each ``last_dates`` condition.

    ``measures`` maps output names to numeric expressions over ``events``; ``last_dates``
    maps output names to boolean conditions marking which events count. Rows are dealt over
    ``partitions``, if the session would use fewer.
    """
    daily = events.groupBy(*by, F.col(date_col).alias("_d")).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()],
        *[F.max(F.when(cond, F.col(date_col))).alias(name) for name, cond in last_dates.items()])
    ks = keys.select(*by, F.col(date_col).alias("_d")).distinct()
    filler = {name: F.lit(None).cast(daily.schema[name].dataType) for name in (*measures, *last_dates)}
    both = spread(daily.withColumn("_k", F.lit(0)).unionByName(
        ks.withColumn("_k", F.lit(1)).withColumns(filler)), partitions, *by)
    w = Window.partitionBy(*by).orderBy("_d", "_k").rowsBetween(Window.unboundedPreceding, 0)
    out = both.select(
        *by, "_d", "_k",
        *[F.sum(name).over(w).alias(name) for name in measures],
        *[F.max(name).over(w).alias(name) for name in last_dates])
    return out.where(F.col("_k") == 1).drop("_k").withColumnRenamed("_d", date_col)
