"""Compare a Spark result with reference SQL run by DuckDB over the same
Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

FEED = ["postal_codes", "postal_codes_refresh", "postal_codes_snapshots", "history_day", "forecast_history_day",
        "history_hour", "forecast_history_hour", "forecast_day", "forecast_hour"]


def duck(feed_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED:
        path = os.path.join(feed_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 8) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(feed_dir: str, sql: str):
    con = duck(feed_dir)
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_rows, sql_rows_, tol=1e-6):
    assert len(spark_rows) == len(sql_rows_), (len(spark_rows), len(sql_rows_))
    for a, b in zip(spark_rows, sql_rows_):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (int, float)):
                assert abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (a, b)
            elif isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
                assert x.replace(tzinfo=None) == y.replace(tzinfo=None), (a, b)
            else:
                assert x == y, (a, b)


def check_against_sql(df, feed_dir: str, sql: str):
    assert_same(rows_of(df), sql_rows(feed_dir, sql))
