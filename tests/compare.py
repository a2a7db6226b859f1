"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(base_dir: str, sql: str, tables=("taxi_trips", "trip_csv_lines", "load_marks", "documents", "embeddings")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(spark_df, duck_cols, duck_rows, rel_tol=1e-9):
    assert sorted(spark_df.columns) == sorted(duck_cols), (spark_df.columns, duck_cols)
    got = sorted(rows_of(spark_df, duck_cols), key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for c, a, b in zip(duck_cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
