"""Helpers comparing a job's rows with the rows of its DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("profile_messages", "profile_events", "profile_dumps", "snapshot_docs", "stored_reports", "event_log", "profile_archive")


def normalize(value):
    """A hashable, order-free representation of a nested value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_key(rows):
    return sorted((normalize(r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, data_dir: str, sql: str):
    """(equal, spark_only, duckdb_only, column mismatch) for a job frame and SQL."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = df.collect()
    a, b = rows_key(got), rows_key(expected)
    if cols != df.columns:
        return False, [], [], (df.columns, cols)
    if a == b:
        return True, [], [], None
    sa, sb = {repr(x) for x in a}, {repr(x) for x in b}
    return False, [x for x in a if repr(x) not in sb][:3], [x for x in b if repr(x) not in sa][:3], None
