"""Running reference SQL in DuckDB and comparing results with Spark's."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _split(v, floats):
    """Nested value as text with float slots; the floats go to ``floats``."""
    if v is None:
        return "None"
    if isinstance(v, (float, np.floating)):
        floats.append(float(v))
        return "#"
    if isinstance(v, dict):
        return "{" + ", ".join(f"{k}: {_split(x, floats)}" for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return _split(v.asDict(), floats)
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ", ".join(_split(x, floats) for x in v) + "]"
    return repr(v)


class Nested:
    """A nested value compared by shape exactly and by floats with tolerance."""

    def __init__(self, v):
        self.floats: list[float] = []
        self.shape = _split(v, self.floats)

    def __lt__(self, other):
        return (self.shape, self.floats) < (other.shape, other.floats)

    def __eq__(self, other):
        if not isinstance(other, Nested) or self.shape != other.shape:
            return False
        a, b = np.array(self.floats), np.array(other.floats)
        return bool(np.all((np.isnan(a) & np.isnan(b)) | np.isclose(a, b, rtol=1e-9, atol=1e-9)))

    def __repr__(self):
        return f"{self.shape} {self.floats[:6]}"


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(
                s.dropna().iloc[0] if s.notna().any() else None, (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else Nested(v))
        elif s.dtype == object and s.notna().any() and hasattr(
                s.dropna().iloc[0], "isoformat") and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s)
    return out


def assert_same(spark_df, expected: pd.DataFrame, float_cols=None, rtol=1e-9,
                atol=1e-9):
    """Order-insensitive comparison of a Spark result with a pandas frame."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if float_cols is None:
        float_cols = [c for c in got.columns
                      if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(exp[c])]
    keys = [c for c in got.columns if c not in float_cols]
    nested = [c for c in keys if got[c].map(lambda v: isinstance(v, Nested)).any()]
    keys = [c for c in keys if c not in nested] + nested
    order = [c for c in keys if c not in nested] + float_cols
    got = got.sort_values(order, na_position="first", kind="stable").reset_index(drop=True)
    exp = exp.sort_values(order, na_position="first", kind="stable").reset_index(drop=True)
    for c in keys:
        g, e = got[c], exp[c]
        both_null = g.isna() & e.isna()
        same = both_null | pd.Series([a == b for a, b in zip(g, e)], index=g.index)
        assert same.all(), (c, str(got[~same].head(2).to_dict("records"))[:1500],
                            str(exp[~same].head(2).to_dict("records"))[:1500])
    for c in float_cols:
        g = pd.to_numeric(got[c], errors="coerce").to_numpy(dtype=float)
        e = pd.to_numeric(exp[c], errors="coerce").to_numpy(dtype=float)
        ok = (np.isnan(g) & np.isnan(e)) | np.isclose(g, e, rtol=rtol, atol=atol)
        assert ok.all(), (c, np.nonzero(~ok)[0][:5], g[~ok][:5], e[~ok][:5])
