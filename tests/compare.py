"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "pel_pending", "mor_pending", "pel_checks", "pel_submittals",
    "mor_submittals", "lcs_submittals_all", "duplicate_submittals",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return (v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, int, str)):
        return v
    return str(v)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    assert scols == dcols, (scols, dcols)
    s = Counter(tuple(_norm(v) for v in r) for r in srows)
    d = Counter(tuple(_norm(v) for v in r) for r in drows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"spark-only {only_s} duckdb-only {only_d} (spark {len(srows)} rows, duckdb {len(drows)})"
    return len(srows)
