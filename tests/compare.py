"""Row-set comparison of a Spark result with a reference result (pandas)."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.floating):
        v = float(v)
    if isinstance(v, np.integer):
        v = int(v)
    if isinstance(v, np.bool_):
        v = bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date()
    return v


def _key(r):
    return tuple((0, "") if x is None else (1, f"{x:.6f}" if isinstance(x, float) else str(x)) for x in r)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6):
    cols = list(actual.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    a = sorted([tuple(_norm(x) for x in r) for r in actual[cols].itertuples(index=False)], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in expected[cols].itertuples(index=False)], key=_key)
    assert len(a) == len(b), f"{len(a)} rows, reference has {len(b)}"
    for x, y in zip(a, b):
        assert all(_same(p, q, tol) for p, q in zip(x, y)), f"\n got {x}\nwant {y}\ncols {cols}"
