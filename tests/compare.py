"""Helpers that run reference SQL in DuckDB and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("messages", "reminder_state", "person_rows", "payment_rows", "reminder_sends",
          "reminder_policy", "due_log", "reminder_policy_candidate")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def rows_of_df(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    if not missing and not extra:
        return ""
    return (f"expected {len(expected)} rows, got {len(actual)}; "
            f"missing {missing}; unexpected {extra}")
