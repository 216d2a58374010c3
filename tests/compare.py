"""Comparing a Spark result with an expected table, tolerant to float rounding."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(actual, expected, key, *, rel=1e-9, abs_=1e-9):
    """Both sides are lists of dicts; rows are matched on ``key`` columns."""
    assert actual or not expected, "no rows"
    columns = list(expected[0].keys()) if expected else list(actual[0].keys())
    a = {tuple(_norm(r[k]) for k in key): r for r in actual}
    e = {tuple(_norm(r[k]) for k in key): r for r in expected}
    assert len(a) == len(actual), "key not unique in actual"
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    missing = [k for k in e if k not in a]
    assert not missing, f"missing keys, e.g. {missing[:5]}"
    bad = []
    for k, er in e.items():
        ar = a[k]
        for c in columns:
            if not _close(_norm(ar[c]), _norm(er[c]), rel, abs_):
                bad.append((k, c, ar[c], er[c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"


def spark_records(df):
    return [r.asDict() for r in df.collect()]


def duck_records(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]
