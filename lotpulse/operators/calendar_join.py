"""Assign dated rows to fiscal weeks of the goals table by an equality join.

A row belongs to the week with the latest week_start on or before its date. Instead of a
range join, the goals table is expanded to one row per day (its span is fixed by the goals
table, not by the data), and rows join on the day. Dates past the last week_start fall in
the last week; dates before the first week_start have no week. The day table is broadcast
only when its checked size is small; otherwise the join is a plain shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_DAYS = 200_000


def week_days(week_goals: DataFrame) -> DataFrame:
    """One row per day from the first to the last week_start: (day, fiscal_year, fiscal_week)."""
    weeks = week_goals.select("fiscal_year", "fiscal_week", "week_start").dropDuplicates(
        ["fiscal_year", "fiscal_week"])
    w = Window.orderBy("week_start", "fiscal_year", "fiscal_week")
    spans = weeks.withColumn("next_start", F.lead("week_start").over(w))
    # A week_start shared by two rows: the later row in (start, year, week) order wins.
    spans = spans.where(F.col("next_start").isNull() | (F.col("next_start") > F.col("week_start")))
    return spans.select(
        F.explode(F.sequence(
            F.col("week_start"),
            F.coalesce(F.date_sub(F.col("next_start"), 1), F.col("week_start")),
        )).alias("day"),
        "fiscal_year", "fiscal_week",
    )


def assign_week(df: DataFrame, date_col: Column | str, week_goals: DataFrame,
                how: str = "inner") -> DataFrame:
    """Add fiscal_year and fiscal_week of the week holding each row's date."""
    date_expr = F.col(date_col) if isinstance(date_col, str) else date_col
    first, last = week_goals.agg(F.min("week_start"), F.max("week_start")).first()
    days = week_days(week_goals).withColumnRenamed("day", "_day")
    if first is not None and (last - first).days + 1 <= MAX_BROADCAST_DAYS:
        days = F.broadcast(days)
    last_lit = F.lit(last).cast("date")
    keyed = df.withColumn("_day", F.when(date_expr > last_lit, last_lit).otherwise(date_expr))
    return keyed.join(days, "_day", how).drop("_day")
