"""Comparing query results from Spark, DuckDB and plain Python."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return rows_of([dict(zip(names, r)) for r in res.fetchall()], columns)


def _key(row, key_idx=None):
    picked = row if key_idx is None else tuple(row[i] for i in key_idx)
    return repr(picked)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return a == b


def assert_same_rows(got, want, rel=1e-9, label="", key_idx=None):
    """Compare two bags of rows (order ignored) with a float tolerance.

    ``key_idx`` names the columns that identify a row; rows are matched by them.
    """
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g = sorted(got, key=lambda r: _key(r, key_idx))
    w = sorted(want, key=lambda r: _key(r, key_idx))
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{label}: {len(bad)} rows differ, e.g. {bad[:3]}"
