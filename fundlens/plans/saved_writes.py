"""Saving the effect of a batch write, and reading tables with it applied.

New rows are stored beside the tables they belong to and only tables that lost or
changed rows are written whole. A marker written last makes all of a write visible at
once: an event appears together with its campaign link, an expense with its owner row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators.writes import WriteResult
from fundlens.plans.storage import path_exists, write_marker
from fundlens.schema import SCHEMAS, TABLE_NAMES, Tables

COMMITTED = "_committed"


def save_write(before: Tables, result: WriteResult, folder: str) -> DataFrame:
    """Write what changed against ``before`` to a new folder; returns the stored outcome."""
    spark = before.campaigns.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    for name, df in result.tables.items():
        if name in result.added:
            result.added[name].write.parquet(os.path.join(folder, "added", name))
        elif df is not before.get(name):
            df.write.parquet(os.path.join(folder, "rewritten", name))
    for name, df in {"outcome": result.outcome, **result.follow_ups}.items():
        df.write.parquet(os.path.join(folder, "outcomes", name))
    write_marker(spark, os.path.join(folder, COMMITTED))
    return spark.read.parquet(os.path.join(folder, "outcomes", "outcome"))


def apply_saved(spark: SparkSession, before: Tables, folder: str) -> Tables:
    """The tables after a saved write; a write that was never finished is refused."""
    if not path_exists(spark, os.path.join(folder, COMMITTED)):
        raise FileNotFoundError(f"no finished write in {folder}")
    changes = {}
    for name in TABLE_NAMES:
        read = spark.read.schema(SCHEMAS[name])
        added = os.path.join(folder, "added", name)
        rewritten = os.path.join(folder, "rewritten", name)
        if path_exists(spark, added):
            changes[name] = before.get(name).unionByName(read.parquet(added))
        elif path_exists(spark, rewritten):
            changes[name] = read.parquet(rewritten)
    return before.with_tables(**changes)
