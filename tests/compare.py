"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "usage_hours subscription_snapshots product_events web_page_views alias_calls web_sessions "
    "visitor_attribution crm_contacts ledger_events study_sessions credit_orders study_schedules crm_accounts app_accounts ip_ranges"
).split()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime(), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6)
    return x == y


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3g}" if isinstance(v, float) else str(v)) for v in row)


def same_rows(spark_rows, duck_rows, digits: int = 9) -> tuple[bool, str]:
    """Multiset equality; floats agree to a relative 1e-7 (sums may add in any order)."""
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    if Counter(a) == Counter(b):
        return True, ""
    if len(a) == len(b):
        sa, sb = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
        if all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(sa, sb)):
            return True, ""
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"spark={len(a)} duck={len(b)}\nonly spark: {only_a}\nonly duck: {only_b}"
