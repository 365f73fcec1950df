"""Survey-score expressions: validity, labels and comment presence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROMOTER, PASSIVE, DETRACTOR = "promoter", "passive", "detractor"
LABELS = (DETRACTOR, PASSIVE, PROMOTER)


def valid_score(score: Column | None = None) -> Column:
    s = F.col("nps_score") if score is None else score
    return s.isNotNull() & s.between(0, 10)


def score_label(score: Column | None = None) -> Column:
    """9-10 promoter, 7-8 passive, 0-6 detractor; null outside 0-10."""
    s = F.col("nps_score") if score is None else score
    return (F.when(s.between(9, 10), F.lit(PROMOTER))
            .when(s.between(7, 8), F.lit(PASSIVE))
            .when(s.between(0, 6), F.lit(DETRACTOR)))


def has_text(text: Column | None = None) -> Column:
    """True when the text is non-null and holds a character other than white space."""
    t = F.col("nps_comment") if text is None else text
    return F.coalesce(t.rlike(r"\S"), F.lit(False))


def is_detractor(score: Column | None = None) -> Column:
    s = F.col("nps_score") if score is None else score
    return s.between(0, 6)


def is_promoter(score: Column | None = None) -> Column:
    s = F.col("nps_score") if score is None else score
    return s.between(9, 10)
