"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from panelcast.sources.tables import RAW_TABLES


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+.6e}")
                 for v in row)


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9, exact_floats: bool = False):
    """Same columns, same number of rows, equal values (floats within ``rel``)."""
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = sorted(_rows(got), key=_key)
    w = sorted(_rows(want), key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, bool) or isinstance(y, bool):
                assert x == y, (a, b)
            elif isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                elif exact_floats or (float(x).is_integer() and float(y).is_integer()):
                    assert float(x) == float(y), (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)
    return got
