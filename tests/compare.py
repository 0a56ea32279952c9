"""Multiset comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["tracking_messages", "tracking_events", "job_table", "funnel_report", "tracking_arrivals"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name + '.parquet')}'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return float(f"{float(value):.10g}")
    return value


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ignore: tuple = ()):
    cols, expected = duck(folder, sql)
    assert [c for c in df.columns] == cols, f"columns {df.columns} != {cols}"
    keep = [c for c in cols if c not in ignore]
    idx = [cols.index(c) for c in keep]
    want = Counter(tuple(norm(r[i]) for i in idx) for r in expected)
    got = Counter(spark_rows(df, keep))
    missing, extra = want - got, got - want
    assert not missing and not extra, f"{len(missing)} missing e.g. {list(missing)[:3]}; {len(extra)} extra e.g. {list(extra)[:3]}"
