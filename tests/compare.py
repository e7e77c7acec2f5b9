"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "users", "projects", "tickets", "comments", "product_info", "notifications", "uploads", "stored_files",
    "ticket_commands", "new_tickets", "desk_commands", "view_requests",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def assert_same(df, sql: str, root: str) -> None:
    """The Spark frame and the statement hold the same rows (as multisets), same columns."""
    con = duck(root)
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark  {g}\n duckdb {w}"
