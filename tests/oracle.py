"""Run a job in Spark and its expected-result SQL in DuckDB, and compare."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        text = v.isoformat(sep=" ")
        return text[:10] if text.endswith("00:00:00") else text
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b, rtol=1e-9, atol=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    return a == b


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def compare(spark_df, duck_df: pd.DataFrame, key, rtol=1e-9, atol=1e-9):
    """Same columns, same rows by key, values equal within tolerance."""
    cols = list(spark_df.columns)
    sp = pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=cols, dtype=object)
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    key_idx = [cols.index(k) for k in key]

    def keyed(rs):
        d = {}
        for r in rs:
            d.setdefault(tuple(str(r[i]) for i in key_idx), []).append(r)
        return d

    a, b = keyed(rows(sp, cols)), keyed(rows(duck_df, cols))
    assert len(sp) == len(duck_df), (len(sp), len(duck_df))
    assert set(a) == set(b), (sorted(set(a) - set(b))[:5], sorted(set(b) - set(a))[:5])
    bad = []
    for k in a:
        ra, rb = sorted(a[k], key=str), sorted(b[k], key=str)
        if len(ra) != len(rb) or not all(_close(x, y, rtol, atol) for x, y in zip(ra, rb)):
            bad.append((k, ra[:2], rb[:2]))
    assert not bad, bad[:3]
    return len(sp)
