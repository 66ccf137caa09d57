"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["tweets", "tweet_files", "relabels", "run_scores", "model_vocab", "model_embeddings",
          "model_weights"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    out = [tuple(_norm(_py(r[c])) for c in cols) for r in rows]
    return cols, sorted(out, key=repr)


def _py(v):
    if isinstance(v, list):
        return [_py(x) for x in v]
    if hasattr(v, "asDict"):
        return tuple(_py(x) for x in v)
    return v


def duck_rows(folder: str, sql: str, columns) -> list[tuple]:
    rel = duck(folder).sql(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    return sorted(out, key=repr)


def assert_same(df, folder: str, sql: str, tol: float = 1e-6):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols, got = spark_rows(df)
    want = duck_rows(folder, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    if got != want:
        for g, w in zip(got, want):
            if g != w and not _close(g, w, tol):
                raise AssertionError(f"first difference:\n spark  {g}\n duckdb {w}")


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return abs(a - b) <= tol * max(1.0, abs(b))
    return a == b
