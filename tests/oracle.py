"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_duck(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            micros = s.astype("datetime64[us]").astype("int64")
            out[c] = pd.Series([int(m) if ok else None for m, ok in zip(micros, s.notna())], dtype=object)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else bool(v))
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = pd.Series([None if pd.isna(v) else round(float(v), 9) for v in s], dtype=object)
        else:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (int, np.integer)):
        return round(float(v), 9)
    if hasattr(v, "date") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return int(pd.Timestamp(v).value // 1000)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    n = _normalise(df, columns)
    out = [tuple(r) for r in n.itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(spark_df.columns)
    left = rows(spark_df.toPandas(), columns)
    right = rows(duck_df, columns)
    if left != right:
        ls, rs = set(left), set(right)
        only_l = [r for r in left if r not in rs][:5]
        only_r = [r for r in right if r not in ls][:5]
        raise AssertionError(
            f"{len(left)} Spark rows vs {len(right)} DuckDB rows\n"
            f"only in Spark: {only_l}\nonly in DuckDB: {only_r}"
        )
