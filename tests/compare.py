"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                rel: float = 1e-9, abs_tol: float = 1e-6, ordered: bool = False) -> None:
    """Rows equal as sets (or in order), doubles within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        sort_cols = key or list(actual.columns)
        actual = actual.sort_values(sort_cols, na_position="first").reset_index(drop=True)
        expected = expected.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    bad = []
    for i in range(len(actual)):
        for c in actual.columns:
            a, e = _norm(actual.at[i, c]), _norm(expected.at[i, c])
            if a is None or e is None:
                ok = a is None and e is None
            elif isinstance(a, float) or isinstance(e, float):
                ok = math.isclose(float(a), float(e), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = a == e
            if not ok:
                bad.append((i, c, a, e))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, column, actual, expected): {bad}"
