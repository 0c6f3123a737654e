"""Comparing a Spark result with a DuckDB statement over the same tables.

Used by the test suite: rows are compared as multisets, doubles with a small
relative tolerance, NaN and null alike.
"""

from __future__ import annotations

import math
import os

import pandas as pd

TABLES = ["tests", "test_channels", "run_windows", "step_events", "readings", "aux_readings",
          "export_state", "excluded_tests"]


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if v is pd.NA or (isinstance(v, type(pd.NaT)) and v is pd.NaT):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Differences between two frames as multisets of rows (empty when equal)."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
        got, want = got[common], want[common]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g = sorted(([_norm(v) for v in r] for r in got.itertuples(index=False)), key=_key)
    w = sorted(([_norm(v) for v in r] for r in want.itertuples(index=False)), key=_key)
    bad = 0
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs: {a} vs {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
