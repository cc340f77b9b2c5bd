"""Comparing a Spark result with the rows of a DuckDB check query over
the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["visit_actions", "action_log_lines", "user_profiles", "product_catalog",
          "analysis_tasks", "profile_exports", "stored_reports"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


SPARK_TO_DUCKDB = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "date": "DATE", "timestamp_ntz": "TIMESTAMP",
    "double": "DOUBLE", "boolean": "BOOLEAN",
}


def duckdb_type(spark_type: str) -> str:
    if spark_type.startswith("array<"):
        return duckdb_type(spark_type[6:-1]) + "[]"
    return SPARK_TO_DUCKDB.get(spark_type, spark_type)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    types = [str(d[1]) for d in rel.description]
    return cols, types, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sort_key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def compare(df, data_dir: str, sql: str) -> str | None:
    """None when the Spark DataFrame and the SQL give the same multiset of
    rows with the same column names; otherwise a short description."""
    cols, types, expected = duckdb_rows(data_dir, sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    spark_types = [duckdb_type(t) for _, t in df.dtypes]
    if spark_types != types:
        return f"types differ: spark {spark_types} vs sql {types}"
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=sort_key)
    if got == want:
        return None
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return f"{len(got)} rows vs {len(want)}; spark only {extra}; sql only {missing}"
