"""Exact rounding of ratios and money.

Shares, means and NPS are rounded half away from zero on the exact rational value with
integer arithmetic, so the printed figure never depends on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def intdiv(a, b) -> Column:
    """Integer division of two non-negative longs (SQL ``div``)."""
    return F.call_function("div", col(a).cast("long"), col(b).cast("long"))


def ratio_units(num, den, digits: int) -> Column:
    """round(num / den * 10^digits), half away from zero, as a long; null when den <= 0."""
    num, den = col(num).cast("long"), col(den).cast("long")
    scale = 10 ** digits
    q = intdiv(F.abs(num) * (2 * scale) + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -q).otherwise(q))


def ratio_round(num, den, digits: int) -> Column:
    """round(num / den, digits) half away from zero, as a double; null when den <= 0."""
    return ratio_units(num, den, digits).cast("double") / (10 ** digits)


def pct_units(count, total, digits: int = 1) -> Column:
    """100 x count / total in units of 10^-digits; 0 when total is 0."""
    return F.coalesce(ratio_units(col(count).cast("long") * 100, total, digits), F.lit(0).cast("long"))


def pct(count, total, digits: int = 1) -> Column:
    """100 x count / total rounded half away from zero; 0.0 when total is 0."""
    return pct_units(count, total, digits).cast("double") / (10 ** digits)


def cents(money) -> Column:
    """A DECIMAL(18,2) amount as whole cents (null stays null)."""
    return (col(money) * 100).cast("long")


def mean_from_cents(sum_cents, n, digits: int = 2) -> Column:
    """Mean dollar amount from summed cents and a count, rounded to 0-2 decimals."""
    if not 0 <= digits <= 2:
        raise ValueError("digits must be 0, 1 or 2")
    shift = 10 ** (2 - digits)
    return ratio_units(sum_cents, col(n).cast("long") * shift, 0).cast("double") / (10 ** digits)


def round_double(x, digits: int) -> Column:
    """Round a double half away from zero (Spark ``round`` semantics)."""
    return F.round(col(x).cast("double"), digits)
