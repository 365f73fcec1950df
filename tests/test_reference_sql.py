"""Every job that has reference SQL returns the same rows and columns as that SQL, on the
small scale and on the dirty copy of the tables (nulls, repeats, odd text)."""

from __future__ import annotations

import importlib

import pytest

from compare import duck_for, duck_rows, spark_rows

MODULES = ("nps", "curate", "weekly", "transactions", "segments", "stats", "bids", "comments",
           "features", "models", "mart",
           "tag_files", "restatements")
STREAMING = ("lot_versions", "refresh")


def _cases():
    cases = []
    for name in MODULES:
        mod = importlib.import_module(f"lotpulse.plans.{name}")
        cases += [(mod, q) for q in mod.QUERIES if hasattr(mod, f"{q.upper()}_SQL")]
    for name in STREAMING:
        mod = importlib.import_module(f"lotpulse.streaming.{name}")
        cases += [(mod, q) for q in mod.QUERIES if hasattr(mod, f"{q.upper()}_SQL")]
    return cases


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,query", CASES, ids=[q for _, q in CASES])
def test_matches_reference_sql(spark, data_root, folder, mod, query):
    path = f"{data_root}/{folder}"
    df = getattr(mod, query)(spark, path)
    want, cols = duck_rows(duck_for(path), getattr(mod, f"{query.upper()}_SQL"))
    assert df.columns == cols
    assert spark_rows(df) == want
