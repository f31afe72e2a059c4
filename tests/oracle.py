"""Multiset comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df``; timestamps as epoch microseconds so any year survives."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        if t.startswith("TIMESTAMP"):
            sel.append(f'epoch_us("{n}") AS "{n}"')
        else:
            sel.append(f'"{n}"')
    rows = con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return names, [tuple(_norm(v) for v in r) for r in rows]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    names, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    ce, cg = collections.Counter(expected), collections.Counter(got)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} n_exp={len(expected)} n_got={len(got)}"
    return len(got)
