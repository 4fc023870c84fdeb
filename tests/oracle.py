"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["areas", "categories", "page_labels", "material_quotes", "gov_prices", "gov_price_ext", "steel_feed",
          "shop_changes", "registry_changes", "search_log", "pay_orders", "raw_messages", "members", "brands", "code_names",
          "error_definitions"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else f"{v:.9g}"
    if isinstance(v, Decimal):
        return f"{float(v):.9g}"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, check_names=True):
    names, expected = rows_of_duck(con, sql)
    got = rows_of_spark(df)
    if check_names:
        assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    if got != expected:
        gs, es = set(got), set(expected)
        extra = [r for r in got if r not in es][:5]
        missing = [r for r in expected if r not in gs][:5]
        raise AssertionError(f"rows differ: spark {len(got)} duckdb {len(expected)}\n"
                             f"only in spark: {extra}\nonly in duckdb: {missing}")
