"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in ("supplier_master", "supply_chain_records", "record_feed"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 6) -> tuple[Counter, Counter]:
    a, b = normalized(spark_rows, digits), normalized(duck_rows, digits)
    return a - b, b - a
