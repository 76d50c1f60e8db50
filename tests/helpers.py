"""Shared test helpers: order-insensitive row comparison and DuckDB over the test tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("tick_rows", "tick_archives", "bar_stage", "bar_main", "job_runs")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows(seq) -> list[tuple]:
    """Rows as sorted tuples of normalised values (a multiset)."""
    return sorted((tuple(_norm(v) for v in r) for r in seq), key=_key)


def duck(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return rows(con.execute(sql).fetchall())
