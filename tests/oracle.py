"""Comparison of a Spark result with DuckDB SQL over the same Parquet logs."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LOG_TABLES = ["feed_actions", "message_actions", "feed_dumps", "experiments"]


def duckdb_result(source_dir: str, sql: str, views: bool = True) -> pd.DataFrame:
    con = duckdb.connect()
    for t in LOG_TABLES if views else ():
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Same column names and the same multiset of rows, doubles within ``rel``."""
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = spark_df.toPandas()
    g, e = _rows(got, columns), _rows(expected, columns)
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} expected"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(columns, rg, re_):
            assert _same(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n{rg}\n{re_}"
