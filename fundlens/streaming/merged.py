"""Merging the small files that a stream leaves behind, one folder per micro-batch.

A merge writes the rows of all finished batches to a few files in a folder named for the
last batch it holds. Readers take the newest finished merge and only the batches after
it, so they see every row once at any moment: before, while and after a merge is written.
Batches that arrive meanwhile are simply read from their own folders. The folders of
merged batches are left in place, for readers that began earlier; whoever runs the stream
may delete them once no such reader is left.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from fundlens.plans.storage import folder_names, path_exists

ROWS_PER_FILE = 1_000_000


def newest_merge(spark: SparkSession, folder: str, part: str) -> tuple[int, str | None]:
    """The last batch that the newest finished merge holds, and where it is."""
    base = os.path.join(folder, f"{part}-merged")
    best: tuple[int, str | None] = (-1, None)
    for name in sorted(folder_names(spark, base)):
        found = re.fullmatch(r"upto-(\d+)-(\d+)", name)
        path = os.path.join(base, name)
        if found and int(found[1]) > best[0] and path_exists(spark, os.path.join(path, "_SUCCESS")):
            best = (int(found[1]), path)
    return best


def later_batches(spark: SparkSession, folder: str, part: str, after: int) -> dict[int, str]:
    """The folders of the batches after a given one."""
    base = os.path.join(folder, part)
    found = {}
    for name in folder_names(spark, base):
        number = re.fullmatch(r"batch_id=(\d+)", name)
        if number and int(number[1]) > after:
            found[int(number[1])] = os.path.join(base, name)
    return found


def read_part(
    spark: SparkSession, folder: str, part: str, schema: str, upto: int | None = None
) -> DataFrame:
    """All rows of a stream's table, up to and with batch ``upto`` if given."""
    after, path = newest_merge(spark, folder, part)
    rows = spark.read.schema(schema).parquet(path) if path else None
    batches = later_batches(spark, folder, part, after)
    paths = [p for n, p in sorted(batches.items()) if upto is None or n <= upto]
    if paths:
        reader = spark.read.option("basePath", os.path.join(folder, part)).schema(schema)
        rows = reader.parquet(*paths) if rows is None else rows.unionByName(reader.parquet(*paths))
    return spark.createDataFrame([], schema) if rows is None else rows


def finished_batch(spark: SparkSession, folder: str) -> int:
    """The last batch that the stream's checkpoint counts as done, -1 for none."""
    commits = folder_names(spark, os.path.join(folder, "checkpoint", "commits"))
    return max((int(n) for n in commits if n.isdigit()), default=-1)


def merge(
    spark: SparkSession,
    folder: str,
    part: str,
    schema: str,
    order: str,
    rows_per_file: int = ROWS_PER_FILE,
    upto: int | None = None,
) -> None:
    """Merge all batches up to ``upto``, by default the last that the stream has finished.

    Rows are sorted by ``order`` between files, so that filters on it skip most of them.
    After a stop midway the unfinished folder is never read, and the next merge begins anew.
    """
    last = finished_batch(spark, folder) if upto is None else upto
    after, _ = newest_merge(spark, folder, part)
    if last <= after or not later_batches(spark, folder, part, after):
        return
    rows = read_part(spark, folder, part, schema, upto=last)
    files = max(1, -(-rows.count() // rows_per_file))
    base, attempt = os.path.join(folder, f"{part}-merged"), 0
    while path_exists(spark, os.path.join(base, f"upto-{last}-{attempt}")):
        attempt += 1
    path = os.path.join(base, f"upto-{last}-{attempt}")
    dealt = rows.coalesce(1) if files == 1 else rows.repartitionByRange(files, order)
    dealt.write.parquet(path)
