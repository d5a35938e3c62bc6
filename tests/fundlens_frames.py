"""Helpers for tests: table bundles from rows, and comparable rows from Spark and DuckDB."""

from __future__ import annotations

import decimal
import math
from datetime import date, datetime

import duckdb

from fundlens.schema import SCHEMAS, TABLE_NAMES, Tables


def make_tables(spark, **rows) -> Tables:
    """A table bundle from Python rows; tables not given are empty."""
    return Tables.from_mapping(
        {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in TABLE_NAMES}
    )


def duck_over(tables: Tables):
    """A DuckDB connection with each table of a bundle registered under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in tables.items():
        con.register(f"_{name}_arrow", df.toArrow())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}_arrow")
    return con


def norm(value):
    """A comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return "0" if value == 0 else str(value.normalize())
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
