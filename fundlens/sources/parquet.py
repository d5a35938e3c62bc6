"""Parquet scans and snapshots of the twelve tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlens.schema import SCHEMAS, TABLE_NAMES, Tables


def table_path(path: str, name: str) -> str:
    """Location of one table under a folder: ``<path>/<name>.parquet``."""
    return os.path.join(path, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; nothing is inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Typed, lazy scans of all twelve tables under ``path``.

    Each scan only lists its files; a query reads just the columns and row
    groups its plan needs, because Catalyst prunes columns and pushes
    filters into the Parquet reader.
    """
    return Tables.from_mapping({n: read_table(spark, path, n) for n in TABLE_NAMES})
