"""Compare a Spark DataFrame with a SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if columns is not None:
        assert df.columns == columns
    if got != expected:
        gs, es = set(got), set(expected)
        only_spark = [r for r in got if r not in es][:5]
        only_sql = [r for r in expected if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(expected)} from SQL; "
            f"only in Spark: {only_spark}; only in SQL: {only_sql}")
