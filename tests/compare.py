"""Compare a Spark job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "race_calendar", "entry_lists", "qualifying_runs", "starting_grids", "race_results",
    "history_rows", "odds_pages",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 1e-9, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import numpy as np
        if isinstance(v, np.integer):
            return int(v)
        if isinstance(v, np.floating):
            return _norm(float(v))
        if isinstance(v, np.bool_):
            return bool(v)
    except ImportError:
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, str(v)) for v in t)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None, tol: float = 1e-6):
    got_pdf = spark_df.toPandas()
    columns = columns or list(got_pdf.columns)
    assert list(expected.columns) == columns or set(columns) <= set(expected.columns), (
        f"columns differ: {list(expected.columns)} vs {columns}")
    got = sorted(rows_of(got_pdf, columns), key=_key)
    exp = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"{c}: {a} != {b} in {g} vs {e}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {e}"
