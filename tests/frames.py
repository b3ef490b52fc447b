"""Comparison of a Spark result with a reference result, cell by cell."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "readings",
    "reading_dump",
    "surveys",
    "vote_export",
    "sensor_measures",
    "reason_measures",
    "vote_categories",
]


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per stored table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:  # pandas has dates as timestamps
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) for x in v):
            return {k: _norm(x) for k, x in sorted(v)}
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, duck_rel_df: pd.DataFrame, tol: float = 1e-6) -> None:
    """The Spark frame and the reference frame hold the same rows (any order)."""
    columns = list(spark_df.columns)
    assert list(duck_rel_df.columns) == columns, (list(duck_rel_df.columns), columns)
    got = sorted(rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns), key=_sort_key)
    want = sorted(rows_of(duck_rel_df.to_dict("records"), columns), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
