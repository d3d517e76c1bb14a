"""Run reference SQL in DuckDB over the Parquet tables and compare results
with a Spark DataFrame as unordered multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(df, sql: str, data_dir: str, digits: int = 9) -> tuple[bool, str]:
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalise(got, digits), normalise(expected, digits)
    if a == b:
        return True, f"{len(got)} rows match"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, f"{len(got)} vs {len(expected)} rows; only in Spark {only_spark}; only in SQL {only_sql}"
