"""Comparing a Spark job's rows with a DuckDB statement's rows.

Rows are compared as multisets after normalising values: decimals by value,
floats to 9 significant digits, lists to tuples, timestamps without zone.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("sheet_rows", "deliveries", "landed_files", "ledger", "period_requests", "trip_csv_lines")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_rows(sql: str, folder: str | Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, folder: str | Path, limit: int = 5) -> dict:
    """Column names and multiset differences between the job and the statement."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    a = Counter(tuple(norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(norm(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    return {
        "columns_equal": [c.lower() for c in s_cols] == [c.lower() for c in d_cols],
        "spark_columns": s_cols,
        "sql_columns": d_cols,
        "spark_rows": len(s_rows),
        "sql_rows": len(d_rows),
        "only_spark": only_spark[:limit],
        "only_sql": only_sql[:limit],
        "n_only_spark": len(only_spark),
        "n_only_sql": len(only_sql),
    }
