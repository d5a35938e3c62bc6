"""Bringing stored tables up to a newer export, with a record of every changed row.

A store is a folder of versions. Each refresh writes a new version beside the former
one and becomes visible by one small file moved into place last, so readers see either all
of it or none. A table without changes is not copied: the new version points to its old files.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.plans.judged import TABLES_AT_ONCE
from fundlens.plans.storage import folder_names, publish
from fundlens.sources.parquet import table_path

DELETED, INSERTED, CHANGED = "deleted", "inserted", "changed"
# Bits for the versions that hold a row.
OLD, NEW = 1, 2


def _version(folder: str, number: int) -> str:
    """The file that makes a version visible; it has the location of each table."""
    return os.path.join(folder, f"version-{number}.json")


def latest_version(spark: SparkSession, folder: str) -> int:
    """The newest complete version of a store, 0 if it has none."""
    found = (re.fullmatch(r"version-(\d+)\.json", name) for name in folder_names(spark, folder))
    return max((int(m[1]) for m in found if m), default=0)


def _locations(spark: SparkSession, folder: str, number: int) -> dict[str, str]:
    return json.loads(spark.read.text(_version(folder, number), wholetext=True).first().value)


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All tables of the newest complete version."""
    number = latest_version(spark, folder)
    if not number:
        raise FileNotFoundError(f"no complete version in {folder}")
    return {n: spark.read.parquet(p) for n, p in _locations(spark, folder, number).items()}


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two versions of a table, matched by its first column.

    Returns ``row_key``, ``change`` and the whole row ``old`` and ``new``, null where there
    is none. Null equals null, and text must be equal letter by letter. Repeated rows count
    once. Rows that share a key but differ are compared as sets: those found in only one
    version are deleted or inserted, paired to a change where both have one such row.
    """
    key = old.columns[0]
    # All rows of a key meet in one shuffle, as plain columns; the rest is done where they are.
    both = (
        old.withColumn("_side", F.lit(OLD))
        .union(new.withColumn("_side", F.lit(NEW)))
        .repartition(F.col(key))
    )
    single = (
        both.groupBy(F.col(key).alias("row_key"), F.struct(*old.columns).alias("row"))
        .agg(F.bit_or("_side").alias("side"))
        .where(F.col("side") != (OLD | NEW))
    )
    same_key = Window.partitionBy("row_key")

    def of(side: int) -> Column:
        return F.when(F.col("side") == side, F.col("row"))

    placed = single.withColumns(
        {
            "n_old": F.count(of(OLD)).over(same_key), "n_new": F.count(of(NEW)).over(same_key),
            "old": F.max(of(OLD)).over(same_key), "new": F.max(of(NEW)).over(same_key),
        }
    )
    paired = (F.col("n_old") == 1) & (F.col("n_new") == 1)
    return placed.where(~paired | (F.col("side") == OLD)).select(
        "row_key",
        F.when(paired, CHANGED).when(F.col("side") == OLD, DELETED).otherwise(INSERTED).alias("change"),
        F.when(paired, F.col("old")).otherwise(of(OLD)).alias("old"),
        F.when(paired, F.col("new")).otherwise(of(NEW)).alias("new"),
    )


def refresh(
    spark: SparkSession,
    folder: str,
    export: Mapping[str, DataFrame],
    initial: Mapping[str, str] | None = None,
) -> DataFrame:
    """Make a store hold an export's rows; returns ``table_name``, ``row_key``, ``change``.

    ``initial`` has the locations of the tables before the first refresh. Tables that the
    export lacks stay as they are. Every change is stored with its old and new row under
    ``changes`` in the data of the new version. If the job stops midway, the former version stays in
    use and the next refresh starts afresh; of two at once, the second fails.
    """
    number = latest_version(spark, folder)
    before = _locations(spark, folder, number) if number else dict(initial or {})
    after = dict(before)
    # Each attempt has a folder of its own, so one that stopped midway is never read.
    work = os.path.join(folder, f"data-{number + 1}-{uuid.uuid4().hex}")

    def one(name: str) -> DataFrame:
        rows = export[name]
        old = spark.read.parquet(before[name]) if name in before else rows.limit(0)
        path = os.path.join(work, "changes", table_path("", name))
        row_changes(old, rows.select(old.columns)).write.parquet(path)
        changes = spark.read.parquet(path)
        if name not in before or not changes.isEmpty():
            after[name] = table_path(work, name)
            rows.select(old.columns).write.parquet(after[name])
        return changes.select(F.lit(name).alias("table_name"), "row_key", "change")

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        found = list(pool.map(one, export))
    publish(spark, os.path.join(work, "tables.json"), _version(folder, number + 1), json.dumps(after))
    return reduce(DataFrame.union, found)
