"""Order-insensitive comparison of two result tables, for checking queries."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalized_rows(df: pd.DataFrame, digits: int = 6, ordered: bool = False) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        rows.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray, str, bytes)) and pd.isna(x))
                                else x, digits) for x in rec))
    if not ordered:
        rows.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    return rows


def diff_tables(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6, ordered: bool = False) -> str | None:
    """None when both hold the same rows (doubles rounded), else a short description."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    a, b = normalized_rows(got, digits, ordered), normalized_rows(want, digits, ordered)
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row: {x} vs {y}"
    return None
