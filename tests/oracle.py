"""Helpers comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from strata.sources import SCHEMAS, table_path

# Tables that only some queries read.
OTHER_TABLES = ["release_builds", "release_changes", "report_snapshots"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*SCHEMAS, *OTHER_TABLES]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
