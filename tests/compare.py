"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(df, sql: str, data_dir: str, limit: int = 5) -> str:
    """Empty when the two results are equal as multisets, else a short report."""
    cols, expected = duckdb_rows(sql, data_dir)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} sql {cols}"
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    got = Counter(spark_rows(df))
    if want == got:
        return ""
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return (
        f"{sum(want.values())} expected rows, {sum(got.values())} rows\n"
        f"missing: {missing}\nunexpected: {extra}"
    )
