"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets
of rows. Instants become epoch microseconds and dates text on both sides, so the
comparison does not depend on either engine's time zone handling."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            cols.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            cols.append(q)
    return [tuple(r) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp")) if isinstance(f.dataType, T.TimestampType) else \
                F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> None:
    got, want = multiset(spark_rows(spark_df)), multiset(duck_rows(con, sql))
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(f"rows differ: {sum((got - want).values())} extra, {sum((want - got).values())} missing\n"
                             f"extra: {extra}\nmissing: {missing}")
