"""Run a library job and its DuckDB SQL (over the same Parquet tables) and compare."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Row

SQL_DIR = Path(__file__).resolve().parent.parent / "postlens" / "plans" / "sql"
TABLES = ("feed_posts", "search_pages", "csv_uploads", "sentiment_words", "valence_shifters",
          "stopword_lists", "emoji_names")


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(base_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).df()


def _plain(v):
    if isinstance(v, Row):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in v]
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(_plain)
    return df


def differences(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order, floats within tol), else a message."""
    a, b = _normalise(actual), _normalise(expected)
    if list(a.columns) != list(b.columns):
        return f"columns {list(a.columns)} != {list(b.columns)}"
    if len(a) != len(b):
        return f"{len(a)} rows != {len(b)} rows"
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    others = [c for c in a.columns if c not in floats]

    def keyed(df):
        key = df[others].astype(str).agg("\x01".join, axis=1) if others else pd.Series([""] * len(df))
        return df.assign(_k=key.values).sort_values(["_k", *floats]).reset_index(drop=True)

    a, b = keyed(a), keyed(b)
    diff = a["_k"] != b["_k"]
    if diff.any():
        i = int(diff.idxmax())
        return f"{int(diff.sum())} rows differ, first: {a.loc[i].to_dict()} != {b.loc[i].to_dict()}"
    for c in floats:
        x, y = a[c].astype(float), b[c].astype(float)
        bad = ~(((x - y).abs() <= tol * (1 + y.abs())) | (x.isna() & y.isna()))
        if bad.any():
            i = int(bad.idxmax())
            return f"{c}: {x[i]} != {y[i]} ({int(bad.sum())} rows)"
    return None
