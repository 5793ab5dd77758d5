"""Comparing a Spark result with a reference result, ignoring row order."""

from __future__ import annotations

import decimal

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            df[c] = s.map(lambda v: None if v is None else float(v)).astype(float)
        elif str(s.dtype).startswith("datetime"):
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df


def frame_difference(actual: pd.DataFrame, expected: pd.DataFrame) -> str | None:
    """None when both frames hold the same rows (as a multiset), else a description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns {list(actual.columns)} != {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"{len(actual)} rows != {len(expected)} rows"
    a, b = _normalise(actual), _normalise(expected)
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiu" or y.dtype.kind in "fiu":
            xf, yf = x.astype(float), y.astype(float)
            bad = ~(np.isclose(xf, yf, rtol=1e-9, atol=1e-6) | (xf.isna() & yf.isna()))
        else:
            bad = ~((x.astype(str) == y.astype(str)) | (x.isna() & y.isna()))
        if bad.any():
            i = int(np.argmax(bad.to_numpy()))
            return f"column {c} row {i}: {x.iloc[i]!r} != {y.iloc[i]!r} ({int(bad.sum())} rows differ)"
    return None
