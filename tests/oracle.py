"""Compare a Spark result with the same result computed by DuckDB from plain SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql: str):
    expected_rel = con.execute(sql)
    names = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalized(spark_rows(spark_df))
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif isinstance(x, float) and isinstance(y, int) or isinstance(x, int) and isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
