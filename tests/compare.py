"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, dt.date):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        if places is not None:
            return round(f, places)
        return f
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, cols, places=None):
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(_norm(x, places) for x in r))
    return sorted(out, key=repr)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, places=None, cols=None):
    cols = cols or list(spark_pdf.columns)
    assert list(duck_pdf.columns) == list(spark_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = rows(spark_pdf, cols, places), rows(duck_pdf, cols, places)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {sorted(sa - sb, key=repr)[:3]}; "
                             f"only duckdb: {sorted(sb - sa, key=repr)[:3]}")
