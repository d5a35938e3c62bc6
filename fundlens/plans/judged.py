"""Tables whose rows were judged by rules, each row written once beside its verdict.

A judged table is one Parquet folder partitioned by ``status``: ``kept`` rows are the
clean table, ``refused`` rows also carry the table's name, the first broken ``rule``, the
column that is too long, if any, and ``copies``, the number of equal rows the record
stands for. Rows that share their key with another row wait under ``shared`` until they
are compared; as a rule they are few, so the table itself is read and written once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fundlens.functions import owner_count
from fundlens.operators.integrity import any_null, bad_tier, over_limit_column
from fundlens.schema import KEYS, REFERENCES, SCHEMAS, TABLE_NAMES, Tables, limits_of
from fundlens.sources.parquet import table_path

KEPT, REFUSED, SHARED = "kept", "refused", "shared"
# Tables that one job reads and writes at the same time, to keep the cluster busy.
TABLES_AT_ONCE = 4
WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
NOTES = [
    StructField("table_name", StringType()),
    StructField("rule", StringType()),
    StructField("column_name", StringType()),
    StructField("copies", LongType()),
    StructField("status", StringType()),
]


def row_rule(
    df: DataFrame, name: str, parents: Mapping[str, DataFrame], order: tuple[str, ...]
) -> DataFrame:
    """Add ``rule``, the first in ``order`` that a row breaks whatever the other rows hold.

    ``parents`` has the tables that references are looked up in.
    """
    broken: dict[str, Column] = {}
    if name in KEYS:
        broken["null_key"] = any_null(KEYS[name])
    if limits_of(name):
        broken["length"] = over_limit_column(name).isNotNull()
    if name == "donors":
        broken["tier"] = bad_tier(F.col("tier"))
    if name == "incurs":
        broken["owner"] = owner_count("location", "campaign_id", "employee_id") != 1
    for k, ref in enumerate(r for r in REFERENCES if r.table == name):
        keys = parents[ref.parent].select(F.col(ref.key).alias(ref.column)).distinct()
        df = df.join(keys.withColumn(f"_found{k}", F.lit(True)), ref.column, "left")
        orphan = F.col(ref.column).isNotNull() & F.col(f"_found{k}").isNull()
        broken["foreign_key"] = broken.get("foreign_key", F.lit(False)) | orphan
    rules = [F.when(broken[rule], F.lit(rule)) for rule in order if rule in broken]
    return df.withColumn("rule", F.coalesce(*rules))


def flag_shared(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Add ``shared``: whether another row has the same key. Only key columns are counted."""
    held = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    flagged = df.join(held.select(*key, F.lit(True).alias("shared")), list(key), "left")
    return flagged.withColumn("shared", F.coalesce("shared", F.lit(False)))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep one file open per status, so they need not sort their rows by it first.

    Such a sort would hold all rows of a task, texts included, in memory.
    """
    before = spark.conf.get(WRITERS_KEY)
    spark.conf.set(WRITERS_KEY, str(max(int(before), len((KEPT, REFUSED, SHARED)))))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_KEY, before)


def write_judged(rows: DataFrame, name: str, out: str) -> None:
    """Write rows with a ``rule``, null for none, and optional ``copies`` and ``shared``."""
    refused = F.col("rule").isNotNull()
    too_long = over_limit_column(name) if limits_of(name) else F.lit(None)
    status = F.when(refused, REFUSED).otherwise(KEPT)
    if "shared" in rows.columns:
        status = F.when(F.col("shared"), SHARED).otherwise(status)
    rows.select(
        *SCHEMAS[name].fieldNames(),
        F.when(refused, F.lit(name)).alias("table_name"),
        "rule",
        F.when(F.col("rule") == "length", too_long).cast("string").alias("column_name"),
        (F.col("copies") if "copies" in rows.columns else F.lit(1)).cast("long").alias("copies"),
        status.alias("status"),
    ).write.mode("append").partitionBy("status").parquet(table_path(out, name))


def read_judged(spark: SparkSession, out: str, name: str, status: str) -> DataFrame:
    """The rows of one status: the table's columns if kept, else with their notes."""
    schema = StructType(SCHEMAS[name].fields + NOTES)
    rows = spark.read.schema(schema).parquet(table_path(out, name)).where(F.col("status") == status)
    return rows.select(*SCHEMAS[name].fieldNames()) if status == KEPT else rows.drop("status")


def kept_tables(spark: SparkSession, out: str) -> Tables:
    """All tables of a folder of judged tables, without their refused rows."""
    return Tables.from_mapping({n: read_judged(spark, out, n, KEPT) for n in TABLE_NAMES})


def judged_counts(spark: SparkSession, out: str, name: str, kept: str, refused: str) -> DataFrame:
    """One row: the table's name and how many rows were kept and refused, from the files."""
    rows = spark.read.schema(StructType(NOTES)).parquet(table_path(out, name))

    def total(status: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("copies"))), F.lit(0))

    return rows.agg(
        F.lit(name).alias("table_name"),
        total(KEPT).cast("bigint").alias(kept),
        total(REFUSED).cast("bigint").alias(refused),
    )
