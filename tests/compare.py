"""Multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

from ledgerline.schemas import SHEET_TABLES


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(decimal.Decimal("0.000001")), "f")
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in SHEET_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, collections.Counter(tuple(normalise(v) for v in row) for row in cur.fetchall())


def spark_rows(df):
    return df.columns, collections.Counter(tuple(normalise(v) for v in row) for row in df.collect())


def assert_same(df, con, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols
    only_spark = list((s_rows - d_rows).elements())[:5]
    only_duck = list((d_rows - s_rows).elements())[:5]
    assert s_rows == d_rows, f"only in Spark: {only_spark}; only in reference: {only_duck}"
