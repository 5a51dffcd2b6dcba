"""Compare a Spark result with the rows a DuckDB query gives over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from crustline.tables import INPUT_TABLES, table_path

TOLERANCE = 1e-6


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sortable(x):
    if x is None:
        return (1, "", "")
    if isinstance(x, float):
        return (0, "float", round(x, 4))
    if isinstance(x, tuple):
        return (0, "tuple", tuple(_sortable(y) for y in x))
    return (0, type(x).__name__, x)


def _key(row):
    return tuple(_sortable(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= TOLERANCE * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(folder: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()), key=_key)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple]) -> None:
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} rows against {len(sql_rows)}"
    for a, b in zip(spark_rows, sql_rows):
        assert _close(a, b), f"{a} != {b}"


def assert_matches_sql(df, folder: str, sql: str) -> None:
    assert_same_rows(rows_of_spark(df), rows_of_sql(folder, sql))
