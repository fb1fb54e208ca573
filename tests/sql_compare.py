"""Run oracle SQL in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["txn_messages", "rate_docs", "warehouse_txn", "landing_files", "source_txn_csv", "replay_marks", "customer", "nation"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str) -> tuple[collections.Counter, collections.Counter]:
    """(rows only in Spark, rows only in the SQL result); both empty when they agree."""
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(con.execute(sql).fetchall())
    return got - want, want - got
