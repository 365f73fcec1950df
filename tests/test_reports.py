"""The nested dashboard dataset keeps types and can be queried by field."""

from __future__ import annotations

from lotpulse.plans import reports


def test_nested_sections(spark):
    a = spark.createDataFrame([(2, "b"), (1, None)], "n int, name string")
    b = spark.createDataFrame([(1.5, [1, 2])], "share double, ids array<long>")
    data = reports.nested({"one": {"a": a, "none": a.limit(0)}, "two": {"b": b}})
    row = data.first()
    assert data.count() == 1
    assert [tuple(r) for r in row.one.a] == [(1, None), (2, "b")] and row.one.none == []
    assert row.two.b[0].ids == [1, 2]
    assert {r.name for r in data.selectExpr("inline(one.a)").collect()} == {"b", None}
