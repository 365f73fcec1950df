"""Text expressions shared by the comment jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def tidy(c: Column) -> Column:
    """Stripped and lower-cased; null stays null."""
    return F.lower(strip(c))
