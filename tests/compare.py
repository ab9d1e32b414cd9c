"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["quotes", "bar_exports", "equity_files", "deal_history", "setup_log", "level_lists",
          "level_edits", "instrument_specs"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist()) if hasattr(v, "__len__") else v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x))
                 for x in row)


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    cols = spark_df.columns
    s = rows(spark_df.toPandas(), cols)
    d = rows(duck_df, cols)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for a, b in zip(s, d):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                if hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, type(y)):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                assert x == y, (a, b)
