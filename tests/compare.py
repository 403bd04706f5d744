"""Helpers to compare a Spark result with a DuckDB reference result."""

from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("constituents", "gift_summary", "gifts")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if s.dtype == object and s.map(lambda v: isinstance(v, Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v)).astype("float64")
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and s.map(lambda v: hasattr(v, "year") and not isinstance(v, str)).any():
            s = pd.to_datetime(s)
        if str(s.dtype).startswith("datetime64"):
            s = s.astype("datetime64[us]")
        out[c] = s
    return out


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    if df.empty:
        return df.reset_index(drop=True)
    rounded = df.apply(lambda s: s.round(6) if s.dtype.kind == "f" else s)
    key = rounded.astype(str).agg("|".join, axis=1)
    return df.assign(_k=key).sort_values("_k").drop(columns="_k").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got, want = _normalize(got), _normalize(want)
    keys = list(got.columns)
    got = _sorted(got)
    want = _sorted(want)
    for c in keys:
        a, b = got[c], want[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a, b = a.astype(float), b.astype(float)
            same = np.isclose(a, b, rtol=rel, atol=1e-9) | (a.isna() & b.isna())
        else:
            same = (a == b) | (a.isna() & b.isna())
        assert bool(same.all()), f"column {c}: {int((~same).sum())} rows differ"
