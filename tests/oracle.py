"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 2)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 2)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def canonical(rows: list[dict], columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 0.011 + 1e-9 * abs(a)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def mismatches(spark_rows: list[dict], sql_rows: list[dict], columns: list[str]) -> list:
    left = canonical(spark_rows, columns)
    right = canonical(sql_rows, columns)
    if len(left) != len(right):
        return [("row count", len(left), len(right))]
    return [(x, y) for x, y in zip(left, right) if not close(x, y)]
