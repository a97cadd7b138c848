"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    import datetime as dt

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        t = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ("ts", t.isoformat())
    if isinstance(v, dt.datetime):
        t = v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo is not None else v
        return ("ts", t.isoformat())
    if isinstance(v, dt.date):
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(sdf) -> pd.DataFrame:
    data = [r.asDict(recursive=True) for r in sdf.collect()]
    return pd.DataFrame(data, columns=sdf.columns)


def assert_same(sdf, root: str, sql: str, rel: float = 1e-9) -> None:
    left = spark_rows(sdf)
    right = duckdb_result(root, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = rows(left, list(left.columns)), rows(right, list(left.columns))
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9), (left.columns[i], x, y)
            elif isinstance(u, tuple) and u and u[0] == "ts" and isinstance(v, tuple) and v and v[0] == "ts":
                n = min(len(u[1]), len(v[1]))
                tail = u[1][n:] + v[1][n:]
                assert u[1][:n] == v[1][:n] and tail.strip("T0:.") == "", (left.columns[i], u, v)
            else:
                assert u == v, (left.columns[i], x, y)
