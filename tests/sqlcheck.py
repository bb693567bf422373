"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("employers", "intake_files", "roster_rows", "registry_docs", "run_log")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if hasattr(value, "__int__") and not isinstance(value, (str, bytes, dt.date)):
        return int(value)
    return value


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same(df, data_dir: str, sql: str):
    got = spark_rows(df)
    want = duckdb_rows(data_dir, sql, df.columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:5]}; unexpected {len(extra)}: {list(extra)[:5]}")
