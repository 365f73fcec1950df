"""Fiscal calendar and time-zone-free date expressions.

The fiscal year starts on 1 August and is named for the calendar year it ends in;
fiscal quarter 1 is August to October.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 8
MICROS_PER_DAY = 86_400_000_000


def fiscal_year(date_col: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return (F.year(date_col) + F.when(F.month(date_col) >= start_month, 1).otherwise(0)).cast("int")


def fiscal_quarter(date_col: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return (F.pmod(F.month(date_col) - start_month, F.lit(12)) / 3).cast("int") + 1


def utc_date(ts_col: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / MICROS_PER_DAY).cast("int"))


def before_end_of_day(ts_col: Column, date_col: Column) -> Column:
    """True when the instant falls before the end of the UTC day ``date_col``."""
    return F.unix_micros(ts_col) < (F.unix_date(date_col) + 1).cast("long") * MICROS_PER_DAY


def yyyymmdd(date_col: Column) -> Column:
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")
