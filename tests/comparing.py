"""Query results as comparable rows, from Spark and from DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ["ratings", "movies", "post_lines", "connections", "land_cells", "wholesale",
          "vectors", "measurements", "behavior_config", "kb_botnet", "rec_requests",
          "rating_arrivals"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str, rel: float = 1e-6):
    """Compare a Spark result with a DuckDB result as multisets, with a
    relative tolerance on floating-point values."""
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
