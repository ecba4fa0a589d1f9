"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["export_files", "vote_rows", "list_rows", "legacy_rows", "watch_pages",
          "list_snapshots", "snapshot_films"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    scols, srows = spark_rows(df)
    dcols, drows = duck(tables_dir, sql)
    drows = [tuple(_norm(x) for x in r) for r in drows]
    assert scols == dcols, (scols, dcols)
    if ordered:
        assert srows == drows
        return
    cs, cd = Counter(srows), Counter(drows)
    only_spark = list((cs - cd).elements())[:5]
    only_duck = list((cd - cs).elements())[:5]
    assert cs == cd, f"rows differ: spark-only {only_spark}, sql-only {only_duck}"
