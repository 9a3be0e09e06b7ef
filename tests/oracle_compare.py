"""Compare a Spark job with its DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import Row


def normalize(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 9)
    return v


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(normalize(x) for x in r) for r in df.collect()]


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return False, f"columns differ: spark {s_cols} duckdb {d_cols}"
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs == cd:
        return True, f"{len(s_rows)} rows agree"
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    return False, (f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; "
                   f"only in spark: {only_s}; only in duckdb: {only_d}")
