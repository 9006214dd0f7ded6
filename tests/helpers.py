"""Comparison helpers: Spark results against DuckDB statements over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def sql_rows(tables_dir: str, sql: str):
    res = duck(tables_dir).execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = sql_rows(tables_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
