"""The current-lots table: any order of arrival, stops in between and repeated batches give one result."""

from __future__ import annotations

import datetime as dt
import random

from lotpulse.session import run_dir
from lotpulse.sources.tables import SCHEMAS
from lotpulse.streaming import lot_versions, refresh


def lot_rows(spark, versions):
    start = dt.datetime(2025, 1, 1)
    fields = SCHEMAS["lots"].fieldNames()
    rows = [{"lot_id": lot, "status": f"v{v}", "loaded_at": start + dt.timedelta(v)} for lot, v in versions]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS["lots"])


def current(spark, table):
    return sorted((r.lot_id, r.status) for r in lot_versions.current_lots_table(spark, table).collect())


def test_stops_and_late_rows(spark):
    versions = [(lot, v) for lot in range(40) for v in range(4)]
    random.Random(3).shuffle(versions)
    source, table = run_dir(spark, "lot_feed"), run_dir(spark, "lot_table")
    for i in range(4):
        lot_rows(spark, versions[i * 40:(i + 1) * 40]).coalesce(1).write.parquet(f"{source}/part{i}")
        lot_versions.run_lot_versions(spark, f"{source}/*", table, files_per_batch=1)
        newest = {}
        for lot, v in versions[:(i + 1) * 40]:
            newest[lot] = max(v, newest.get(lot, 0))
        assert current(spark, table) == sorted((lot, f"v{v}") for lot, v in newest.items())


def test_a_batch_that_runs_again_changes_nothing(spark):
    table = run_dir(spark, "lot_table")
    spark.createDataFrame([], "bucket int").write.parquet(f"{table}/written/batch=-1")
    lot_versions.merge_lots(lot_rows(spark, [(1, 0), (2, 5)]), 0, table)
    for _ in range(2):
        lot_versions.merge_lots(lot_rows(spark, [(1, 3), (1, 3), (2, 1), (3, 0)]), 1, table)
        assert current(spark, table) == [(1, "v3"), (2, "v5"), (3, "v0")]


def test_a_timed_refresh_can_be_stopped(spark, data_root):
    query = refresh.run_refresh(spark, f"{data_root}/sf0.001", run_dir(spark, "refresh"), every="1 hour")
    assert query.isActive
    query.stop()
    assert not query.isActive
