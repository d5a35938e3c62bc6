"""Load all tables into an empty store, parents first, with every rule applied."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.integrity import (
    apply_participation,
    check_violation_sql,
    length_violation_sql,
    reference_violation_sql,
    union_all,
)
from fundlens.plans.judged import (
    KEPT,
    SHARED,
    TABLES_AT_ONCE,
    flag_shared,
    judged_counts,
    kept_tables,
    read_judged,
    row_rule,
    unsorted_writes,
    write_judged,
)
from fundlens.plans.storage import path_exists
from fundlens.schema import KEYS, LOAD_ORDER, REFERENCES, SCHEMAS, Tables

COUNTED = "counted_volunteers.parquet"
# The order in which a row's broken rules are named. Shared keys are settled last.
RULE_ORDER = ("length", "null_key", "foreign_key", "tier", "owner")


def bulk_load_with_rules(t: Tables, out: str) -> DataFrame:
    """Load the tables, parents first, into the new folder ``out`` and count their rows.

    A row is rejected, first rule named, for 'length', 'null_key', 'foreign_key' (a
    non-NULL reference naming no *loaded* parent, so children of rejected parents
    fail too), 'tier' (donors) or 'owner' (incurs). Of the rows that pass and share a
    key one loads; the others are rejected for 'duplicate_key'. Volunteers load with
    their stored counter, which each loaded enrolment then raises by one, and a
    derived tier. ``loaded_tables`` reads the result.
    """
    spark = t.campaigns.sparkSession
    if path_exists(spark, out):
        raise FileExistsError(out)
    children = [n for n in LOAD_ORDER if any(ref.table == n for ref in REFERENCES)]
    parents = [n for n in LOAD_ORDER if n not in children]
    loaded: dict[str, DataFrame] = {}

    def load(name: str) -> None:
        df, key = t.get(name), KEYS.get(name)
        rows = row_rule(flag_shared(df, key) if key else df, name, loaded, RULE_ORDER)
        if key:
            rows = rows.withColumn("shared", F.col("shared") & F.col("rule").isNull())
        write_judged(rows, name, out)
        if key:
            shared = read_judged(spark, out, name, SHARED).select(*df.columns)
            write_judged(_one_per_key(shared, key), name, out)

    with unsorted_writes(spark), ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(load, parents))
        loaded.update({n: read_judged(spark, out, n, KEPT) for n in parents})
        list(pool.map(load, children))
    volunteers = apply_participation(
        loaded["volunteers"], read_judged(spark, out, "participates_in", KEPT), loaded["campaigns"]
    )
    volunteers.write.parquet(os.path.join(out, COUNTED))
    counts = union_all(
        [judged_counts(spark, out, name, "rows_loaded", "rows_rejected") for name in LOAD_ORDER]
    )
    offered = F.col("rows_loaded") + F.col("rows_rejected")
    return counts.select(
        "table_name", offered.alias("rows_offered"), "rows_loaded", "rows_rejected"
    )


def loaded_tables(spark: SparkSession, out: str) -> Tables:
    """The tables of a finished load, volunteers with their raised counters."""
    volunteers = spark.read.schema(SCHEMAS["volunteers"]).parquet(os.path.join(out, COUNTED))
    return kept_tables(spark, out).with_tables(volunteers=volunteers)


def _one_per_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The smallest row of each key, in column order with NULLs first, and the refused rest.

    Copies first collapse into one row with their number, before the shuffle, and the
    smallest row is found by a ``min`` aggregate, so no key's rows are ever gathered
    in one task.
    """
    cols = rows.columns
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    row = F.struct(*cols)
    winners = counted.groupBy(*key).agg(F.min(row).alias("_winner"))
    wins = row.eqNullSafe(F.col("_winner"))

    def record(rule, copies):
        return F.struct(F.lit(rule).cast("string").alias("rule"), copies.alias("copies"))

    loads = F.when(wins, record(None, F.lit(1).cast("long")))
    others = record("duplicate_key", F.col("_n") - F.when(wins, 1).otherwise(0))
    judged = counted.join(winners, list(key)).select(
        *cols, F.explode(F.array(loads, others)).alias("_v")
    )
    return judged.where("_v.copies > 0").select(*cols, "_v.rule", "_v.copies")


def _bulk_load_sql() -> str:
    loaded = []
    for name in LOAD_ORDER:
        key = KEYS.get(name)
        eligible = f"NOT ({length_violation_sql(name)})"
        if key:
            eligible += " AND " + " AND ".join(f"{c} IS NOT NULL" for c in key)
            order = ", ".join(f"{f} ASC NULLS FIRST" for f in SCHEMAS[name].fieldNames())
            number = f"ROW_NUMBER() OVER (PARTITION BY {', '.join(key)} ORDER BY {order})"
        else:
            number = "1"
        keep = f"NOT ({reference_violation_sql(name, 'd', '_loaded')}) AND NOT ({check_violation_sql(name)})"
        ranked = f"SELECT *, {number} AS rn FROM {name} d WHERE {eligible} AND {keep}"
        loaded.append(f"{name}_loaded AS (SELECT * FROM ({ranked}) WHERE rn = 1)")
    counts = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows_offered, "
        f"(SELECT COUNT(*) FROM {name}_loaded) AS rows_loaded, "
        f"(SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM {name}_loaded) AS rows_rejected"
        for name in LOAD_ORDER
    )
    return "WITH " + ",\n".join(loaded) + "\n" + counts


# The per-table counts of the bulk load, in plain SQL: each table keeps one
# row per key among the rows that pass all other rules, and its references must
# name loaded parent rows.
BULK_LOAD_WITH_RULES_SQL = _bulk_load_sql()
