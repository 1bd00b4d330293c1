"""Compare a Spark DataFrame with rows computed by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["products", "shop_customers", "shop_orders", "order_lines", "device_readings",
          "change_log", "daily_order_facts", "usage_daily", "card_payments", "kb_docs", "kb_docs_refresh",
          "search_requests"]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(table_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalise(rows, places=6):
    out = [tuple(_plain(v) for v in r) for r in rows]

    def key(r):
        return tuple((x is None, str(_norm(x, places))) for x in r)

    return sorted(out, key=key)


def assert_same(spark_df, duck_rows, places=6):
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    want = normalise(duck_rows, places)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
