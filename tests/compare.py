"""Helpers comparing a Spark result with reference SQL run by DuckDB over the same landing."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING_TABLES = [
    "directory_entries", "crm_roles", "crm_user_roles", "cloud_skus", "cloud_users",
    "ticket_snapshots", "monitor_problems", "monitor_triggers", "monitor_hosts",
    "endpoint_devices", "sheet_rows", "topic_messages",
]


def duck(landing: str, zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table as a view under its name.

    The reference SQL states its days and times in UTC itself, so ``zone`` (the
    DuckDB session time zone) must not change any result.
    """
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{zone}'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(df, con, sql: str, limit: int = 5) -> str:
    """An empty string when both sides hold the same multiset of rows and columns."""
    cols, want = duck_rows(con, sql)
    if cols != df.columns:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = spark_rows(df)
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return ""
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    return (f"{len(got)} spark rows vs {len(want)} sql rows\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
