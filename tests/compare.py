"""Multiset comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from feedforge.schemas import TABLES


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, (bytes, bytearray)):
        return ("bytes", bytes(v))
    if hasattr(v, "asDict"):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    return ("v", v)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql: str, sf_dir: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    names = ", ".join('"' + c + '"' for c in columns)
    rel = con.execute(f"SELECT {names} FROM ({sql}\n) AS q").fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rel), key=repr)


def assert_same(got, expected, limit: int = 5):
    if got == expected:
        return
    gs, es = {}, {}
    for r in got:
        gs[r] = gs.get(r, 0) + 1
    for r in expected:
        es[r] = es.get(r, 0) + 1
    extra = [r for r in gs if gs[r] > es.get(r, 0)][:limit]
    missing = [r for r in es if es[r] > gs.get(r, 0)][:limit]
    raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                         f"unexpected {extra}; missing {missing}")
