"""Compare a Spark result with the rows a reference SQL gives in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = [
    "businesses", "reviews", "users", "tips", "checkins", "checkin_events", "landed_files", "file_lines",
    "partner_listings",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    """Same columns (by name) and the same multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.select(*cols).collect()
    e, g = normalised(expected), normalised(got)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
