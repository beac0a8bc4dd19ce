"""Comparison helpers: run a DuckDB statement over the same tables and diff."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd

from forgelake.plans import oracles
from forgelake.sources.tables import INPUT_TABLES, table_path


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base, t)}')")
    return con.execute(sql).df()


def oracle(base: str, name: str) -> pd.DataFrame:
    return duck(base, oracles.statement(name))


_TS = "%Y-%m-%d %H:%M:%S.%f"


def _scalar(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, datetime.datetime):
        return v.strftime(_TS)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).strftime(_TS)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return repr([_scalar(x) if not isinstance(x, (int, float, str)) else x for x in v])
    if isinstance(v, dict):
        return repr({k: _scalar(x) for k, x in v.items()})
    return v


def _normalise(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.map(lambda v: None if pd.isna(v) else v.strftime(_TS))
        elif out[c].dtype == object:
            out[c] = out[c].map(_scalar)
    return out.sort_values(key).reset_index(drop=True)


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str]) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _normalise(actual, key)
    e = _normalise(expected, key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            pd.testing.assert_series_equal(av.astype(float), ev.astype(float), check_names=False, rtol=1e-9)
        else:
            left = av.astype(object).where(av.notna(), None).tolist()
            right = ev.astype(object).where(ev.notna(), None).tolist()
            if left != right:
                bad = [i for i, (x, y) in enumerate(zip(left, right)) if x != y][:5]
                raise AssertionError(f"column {c} differs at rows {bad}: "
                                     f"{[left[i] for i in bad]} vs {[right[i] for i in bad]}")


def assert_matches_oracle(df, base: str, name: str, key: list[str]) -> None:
    assert_frames_equal(df.toPandas(), oracle(base, name), key)
