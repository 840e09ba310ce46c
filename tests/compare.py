"""Helpers to compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["user_balance", "user_profile", "fund_yield", "bank_rate", "balance_upload"]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` over the tables in ``root``, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__.startswith("float"):
        return _norm(float(v), digits)
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return bool(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset_diff(spark_rows, duck_rows, digits: int = 9):
    """Rows only on the left and only on the right, after normalising values."""
    from collections import Counter

    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    return list((a - b).elements()), list((b - a).elements())
