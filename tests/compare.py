"""Compare a Spark result with the same result stated in SQL over DuckDB."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(data_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (bytes, bytearray, memoryview)):
            df[c] = s.map(lambda v: bytes(v) if v is not None else None)
    return df


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, and the same multiset of rows (floats within ``rel``)."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(exp[c])]
    keys = [c for c in got.columns if c not in floats]
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in keys:
        g, e = got[c], exp[c]
        both_null = g.isna() & e.isna()
        equal = (g.astype(object) == e.astype(object)) | both_null
        bad = (~equal).to_numpy().nonzero()[0]
        assert len(bad) == 0, f"column {c} differs at rows {bad[:5]}: {g.iloc[bad[:5]].tolist()} vs {e.iloc[bad[:5]].tolist()}"
    for c in floats:
        g = got[c].astype(float).to_numpy()
        e = exp[c].astype(float).to_numpy()
        assert np.array_equal(np.isnan(g), np.isnan(e)), f"null pattern of {c} differs"
        m = ~np.isnan(g)
        assert np.allclose(g[m], e[m], rtol=rel, atol=0), f"column {c} differs"
