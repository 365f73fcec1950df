"""Quarter and proximity tests: incomplete quarters, sides that are too small."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotpulse.plans import stats

QUARTERS = {(2025, 1): (dt.date(2024, 10, 31), 40, 10), (2025, 2): (dt.date(2025, 1, 20), 50, 5)}


def spikes(spark, last_day, n=30, detractors=20):
    rows = []
    for (year, quarter), (day, size, bad) in {**QUARTERS, (2025, 3): (last_day, n, detractors)}.items():
        rows += [(year, quarter, day, i < bad) for i in range(size)]
    pop = spark.createDataFrame(rows, "fiscal_year int, fiscal_quarter int, nps_submitted_date date, is_detractor boolean")
    return {r.fiscal_quarter: r for r in stats.period_spike_of(pop).collect()}


def z(a, na, b, nb):
    p = (a + b) / (na + nb)
    return (a / na - b / nb) / (p * (1 - p) * (1 / na + 1 / nb)) ** 0.5


def test_an_incomplete_quarter_is_not_part_of_the_rest(spark):
    found = spikes(spark, dt.date(2025, 4, 29))
    assert found[1].z_vs_rest == pytest.approx(z(10, 40, 5, 50))
    assert found[3].z_vs_rest == pytest.approx(z(20, 30, 15, 90))
    found = spikes(spark, dt.date(2025, 4, 30))
    assert found[1].z_vs_rest == pytest.approx(z(10, 40, 25, 80))
    assert found[3].z_vs_rest == pytest.approx(z(20, 30, 15, 90))


def test_no_other_quarter_gives_nulls(spark):
    pop = spark.createDataFrame([(2025, 1, dt.date(2024, 9, 1), True)] * 3,
                                "fiscal_year int, fiscal_quarter int, nps_submitted_date date, is_detractor boolean")
    row = stats.period_spike_of(pop).first()
    assert (row.rate, row.z_vs_rest, row.p_vs_rest, row.significant_vs_rest) == (1.0, None, None, None)


@pytest.mark.parametrize("none,near,far,skipped", [(4, 9, 16, {"prior_vs_none"}), (5, 4, 30, {"within_30_days"}),
                                                   (5, 9, 10, {"within_30_days"}), (5, 10, 10, set())])
def test_small_sides_are_skipped(spark, none, near, far, skipped):
    pop = spark.range(none + near + far).select(F.col("id").alias("response_id"), (F.col("id") % 3 == 0).alias("is_detractor"))
    nearest = pop.where(F.col("response_id") >= none).select(
        "response_id", F.when(F.col("response_id") < none + near, 30).otherwise(31).alias("days_from_nps"))
    rows = {r.test: r for r in stats.proximity_of(pop, nearest).collect()}
    assert {t for t, r in rows.items() if r.skipped} == skipped
    assert (rows["prior_vs_none"].n_a, rows["prior_vs_none"].n_b) == (near + far, none)
    for test, row in rows.items():
        assert (row.p_value is None) == row.skipped
        assert (row.statistic is None) == (row.skipped or test == "within_30_days")
