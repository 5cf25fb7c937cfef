"""Runs a job and its reference SQL (DuckDB over the same Parquet tables) and
compares the results as multisets of rows, floats to nine significant digits."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def rows_spark(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def rows_sql(con, sql):
    return sorted((tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_matches(df, con, sql):
    ours, ref = rows_spark(df), rows_sql(con, sql)
    assert len(ours) == len(ref), (len(ours), len(ref))
    missing = set(ref) - set(ours)
    extra = set(ours) - set(ref)
    assert ours == ref, f"only ours: {sorted(extra, key=repr)[:3]} only reference: {sorted(missing, key=repr)[:3]}"
