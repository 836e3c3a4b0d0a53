"""Comparison of a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = ("registrations", "income_responses", "export_requests", "previous_registrations")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.UTC).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def differences(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of what differs."""
    if spark_rows == duck_rows:
        return ""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark={len(spark_rows)} duckdb={len(duck_rows)} only_spark={only_spark} only_duckdb={only_duck}"
