"""Order-insensitive comparison of Spark results with results of plain SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SNAPSHOT_TABLES = ["materials", "customers", "shop_orders", "order_items", "staff_users",
                   "order_requests", "order_events", "order_lookups", "profile_edits",
                   "material_changes", "staff_events"]


def canonical(value):
    """A hashable, type-neutral form of a result value (nested rows and lists included)."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        d = decimal.Decimal(repr(round(value, 6)))
        return ("num", str(d.normalize()) if d != 0 else "0")
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return value


def sort_key(row):
    return repr(row)


def duckdb_rows(sql: str, data_dir: str, tables=SNAPSHOT_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, sql: str, data_dir: str):
    names, expected = duckdb_rows(sql, data_dir)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = sorted((canonical(r) for r in spark_df.collect()), key=sort_key)
    want = sorted((canonical(r) for r in expected), key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, f"\nspark : {g}\nduckdb: {w}"
