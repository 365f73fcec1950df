"""Order-free comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("accounts", "survey_responses", "lots", "lot_bids", "tag_replies", "territories",
          "week_goals", "topic_synonyms")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in tuple(r))) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[str]]:
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows), cols
