"""Comparison helpers: run reference SQL in DuckDB and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["loans", "bank_transactions", "adjustments", "contracts", "accounts", "industries", "credit_reports",
          "applications", "offers", "representatives", "survey_responses", "trial_scores"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_as_dicts(rows, cols):
    return [{c: norm(r[c]) for c in cols} for r in rows]


def sql_rows(folder: str, sql: str, cols):
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = [dict(zip(names, r)) for r in res.fetchall()]
    return [{c: norm(r[c]) for c in cols} for r in out]


def assert_same(spark_rows, sql_rows_, key, cols, rel=1e-6):
    a = {tuple(r[k] for k in key): r for r in spark_rows}
    b = {tuple(r[k] for k in key): r for r in sql_rows_}
    assert len(a) == len(spark_rows), "duplicate keys in Spark result"
    assert set(a) == set(b), f"keys differ: {sorted(set(a) ^ set(b))[:10]}"
    for k in a:
        for c in cols:
            x, y = a[k][c], b[k][c]
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x == y, (k, c, x, y)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)
