"""Helpers comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["tag_log", "tag_export", "decoded_feed", "machine_roster", "pages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def diff(actual, expected, limit: int = 5) -> str:
    a, e = normalize(actual), normalize(expected)
    sa, se = set(a), set(e)
    only_a = [r for r in a if r not in se][:limit]
    only_e = [r for r in e if r not in sa][:limit]
    return f"rows {len(a)} vs {len(e)}; only spark: {only_a}; only sql: {only_e}"
