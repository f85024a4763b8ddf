"""Compare results with reference SQL over the same tables."""

import math

import duckdb
import pandas as pd

TABLES = ["chart_entries", "country_names", "filter_requests", "chart_lines", "track_genres"]


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "year"):
        return str(v)[:10]
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str(list(v))
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(_cell)
    cols = list(out.columns)
    return out.sort_values(cols, na_position="first").reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-5):
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(normalise(got), normalise(want), check_dtype=False, check_exact=False, rtol=rtol)
