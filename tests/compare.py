"""Row-set comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if not hasattr(a, "hour") else a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(frame, columns: list[str]) -> list[tuple]:
    """Rows of a Spark DataFrame, an embedded-engine relation or a pandas frame, normalised."""
    if isinstance(frame, pd.DataFrame):
        recs = frame[columns].itertuples(index=False, name=None)
    elif hasattr(frame, "fetchall"):
        names = list(frame.columns)
        recs = [tuple(r[names.index(c)] for c in columns) for r in frame.fetchall()]
    else:
        recs = [tuple(r[c] for c in columns) for r in frame.collect()]
    return [tuple(_norm(v) for v in rec) for rec in recs]


def _columns(frame) -> list[str]:
    return list(frame.columns)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(actual, expected, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9, columns: list[str] | None = None):
    columns = columns or _columns(expected)
    assert _columns(actual) == columns, f"columns differ: {_columns(actual)} vs {columns}"
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if key:
        idx = [columns.index(k) for k in key]
        ka = {tuple(r[i] for i in idx): r for r in a}
        ke = {tuple(r[i] for i in idx): r for r in e}
        assert len(ka) == len(a), "key not unique in actual"
        assert set(ka) == set(ke), f"keys differ: {sorted(set(ka) ^ set(ke), key=_sort_key)[:5]}"
        pairs = [(ka[k], ke[k]) for k in ke]
    else:
        pairs = list(zip(sorted(a, key=_sort_key), sorted(e, key=_sort_key)))
    bad = [(x, y) for x, y in pairs if not all(_close(u, v, rel, abs_) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
