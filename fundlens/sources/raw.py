"""Strict loading of exported files, and snapshots of the whole bundle."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.integrity import over_limit_column, union_all
from fundlens.plans.judged import TABLES_AT_ONCE, judged_counts, unsorted_writes, write_judged
from fundlens.plans.storage import path_exists
from fundlens.schema import SCHEMAS, TABLE_NAMES, Tables, limits_of
from fundlens.sources.parquet import read_table, table_path


class CountMismatch(RuntimeError):
    """A written table does not have as many rows as its source."""


class SchemaMismatch(ValueError):
    """A file lacks a declared column or holds it with another type."""


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Refuse a table if any of its files lacks a declared column or types it differently."""
    files = spark.read.parquet(table_path(path, name)).inputFiles()
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda file: _check_file(spark, file, name), files))


def _check_file(spark: SparkSession, file: str, name: str) -> None:
    found = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def load_raw_tables(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read the twelve tables with their declared schemas; quarantine over-limit rows.

    Every file is checked against the declared schema first and a mismatch
    fails the job. Each table is then read and written once, as a judged table
    in which rows with a value over its limit are refused, with the table and
    the first such column named. Returns per table rows_read, rows_loaded and
    rows_quarantined, counted from what was written.
    """
    if path_exists(spark, out):
        raise FileExistsError(out)
    for name in TABLE_NAMES:
        check_schema(spark, path, name)

    def load(name: str) -> None:
        too_long = over_limit_column(name).isNotNull() if limits_of(name) else F.lit(False)
        rows = read_table(spark, path, name).withColumn("rule", F.when(too_long, "length"))
        write_judged(rows, name, out)

    with unsorted_writes(spark), ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(load, TABLE_NAMES))
    counts = union_all(
        [judged_counts(spark, out, n, "rows_loaded", "rows_quarantined") for n in TABLE_NAMES]
    )
    read = F.col("rows_loaded") + F.col("rows_quarantined")
    return counts.select("table_name", read.alias("rows_read"), "rows_loaded", "rows_quarantined")


def save_tables_snapshot(t: Tables, folder: str) -> DataFrame:
    """Write every table whole to a new folder and return per-table rows written.

    An existing folder is refused before anything is written. Counts are
    read back from the written files and compared with those of the source;
    a difference fails the job.
    """
    spark = t.campaigns.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    for name, df in t.items():
        df.select(*SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(
            table_path(folder, name)
        )

    def counts(frames: list[tuple[str, DataFrame]]) -> DataFrame:
        return union_all(
            [
                df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))
                for name, df in frames
            ]
        )

    written = counts([(name, read_table(spark, folder, name)) for name in TABLE_NAMES])
    wrong = written.exceptAll(counts(t.items())).collect()
    if wrong:
        raise CountMismatch(f"{folder}: {', '.join(r.table_name for r in wrong)}")
    return written


# ---------------------------------------------------------------- results as plain SQL
# The load and snapshot summaries restated in plain SQL over the tables
# registered under their own names.


def _load_summary_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        limits = limits_of(name)
        over = " OR ".join(f"length({c}) > {n}" for c, n in limits.items()) or "FALSE"
        parts.append(
            f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
            f"COUNT(*) FILTER (WHERE NOT COALESCE({over}, FALSE)) AS rows_loaded, "
            f"COUNT(*) FILTER (WHERE COALESCE({over}, FALSE)) AS rows_quarantined FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_RAW_TABLES_SQL = _load_summary_sql()

SAVE_TABLES_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_written FROM {name}" for name in TABLE_NAMES
)
