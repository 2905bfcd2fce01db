import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


TABLES = ["wide_views", "wide_views_next", "hourly_views", "feed_export"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object or str(out[c].dtype).startswith("datetime"):
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else str(v)[:10] if hasattr(v, "year") else str(v))
    keys = list(out.columns)
    return out.sort_values(keys, key=lambda s: s.astype(str), na_position="last").reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, b = _norm(actual), _norm(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) or pd.api.types.is_numeric_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            ok = np.isclose(xv, yv, rtol=tol, atol=tol) | (np.isnan(xv) & np.isnan(yv))
            assert ok.all(), f"column {c}: {xv[~ok][:3]} vs {yv[~ok][:3]}"
        else:
            xs = x.astype(str).to_numpy()
            ys = y.astype(str).to_numpy()
            assert (xs == ys).all(), f"column {c}: {xs[xs != ys][:3]} vs {ys[xs != ys][:3]}"
