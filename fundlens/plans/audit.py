"""Whole-table integrity reports and the clean/quarantine split."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.integrity import (
    DONOR_TIER_VIOLATIONS_SQL,
    EXPENSE_OWNER_VIOLATIONS_SQL,
    FOREIGN_KEY_VIOLATIONS_SQL,
    PRIMARY_KEY_VIOLATIONS_SQL,
    any_null,
    check_violation_sql,
    donor_tier_violations,
    expense_owner_violations,
    foreign_key_violations,
    length_violation_sql,
    over_limit_column,
    primary_key_violations,
    reference_violation_sql,
    union_all,
)
from fundlens.plans.judged import (
    SHARED,
    TABLES_AT_ONCE,
    flag_shared,
    judged_counts,
    read_judged,
    row_rule,
    unsorted_writes,
    write_judged,
)
from fundlens.plans.storage import path_exists
from fundlens.schema import KEYS, TABLE_NAMES, Tables, limits_of


def integrity_audit(t: Tables) -> DataFrame:
    """Violation counts per table and rule, for rules with at least one violation.

    duplicate_key and null_key count the rows of the key report, foreign_key
    counts offending child rows, tier and owner count rows, and length counts
    rows with any value over its limit.
    """
    keys = primary_key_violations(t).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations")
    )
    refs = foreign_key_violations(t).groupBy("table_name").agg(
        F.lit("foreign_key").alias("rule"), F.sum("rows").alias("violations")
    )
    tier = donor_tier_violations(t).agg(
        F.lit("donors").alias("table_name"),
        F.lit("tier").alias("rule"),
        F.count(F.lit(1)).alias("violations"),
    )
    owner = expense_owner_violations(t).agg(
        F.lit("incurs").alias("table_name"),
        F.lit("owner").alias("rule"),
        F.count(F.lit(1)).alias("violations"),
    )
    lengths = []
    for table, df in t.items():
        if limits_of(table):
            lengths.append(
                df.filter(over_limit_column(table).isNotNull()).agg(
                    F.lit(table).alias("table_name"),
                    F.lit("length").alias("rule"),
                    F.count(F.lit(1)).alias("violations"),
                )
            )
    parts = [keys, refs, tier, owner] + lengths
    return (
        union_all(
            [p.select("table_name", "rule", F.col("violations").cast("bigint")) for p in parts]
        )
        .filter(F.col("violations") > 0)
    )


def _integrity_audit_sql() -> str:
    lengths = []
    for table in TABLE_NAMES:
        limits = limits_of(table)
        if limits:
            over = " OR ".join(f"length({c}) > {n}" for c, n in limits.items())
            lengths.append(
                f"SELECT '{table}', 'length', COUNT(*) FROM {table} WHERE {over} HAVING COUNT(*) > 0"
            )
    return "\nUNION ALL\n".join(
        [
            f"SELECT table_name, rule, COUNT(*) AS violations "
            f"FROM ({PRIMARY_KEY_VIOLATIONS_SQL}) GROUP BY table_name, rule",
            f"SELECT table_name, 'foreign_key', SUM(rows) "
            f"FROM ({FOREIGN_KEY_VIOLATIONS_SQL}) GROUP BY table_name",
            f"SELECT 'donors', 'tier', COUNT(*) FROM ({DONOR_TIER_VIOLATIONS_SQL}) HAVING COUNT(*) > 0",
            f"SELECT 'incurs', 'owner', COUNT(*) FROM ({EXPENSE_OWNER_VIOLATIONS_SQL}) "
            f"HAVING COUNT(*) > 0",
        ]
        + lengths
    )


# The audit restated in plain SQL from the per-rule reports' SQL.
INTEGRITY_AUDIT_SQL = _integrity_audit_sql()


# The order in which a row's broken rules are named; shared keys come after 'null_key'.
RULE_ORDER = ("null_key", "foreign_key", "tier", "owner", "length")


def quarantine_invalid_rows(t: Tables, out: str) -> DataFrame:
    """Split each table into clean and quarantined rows in a new folder of judged tables.

    A row is quarantined, first broken rule named, for: 'null_key', 'duplicate_key'
    (its key is held by rows that differ), 'foreign_key' (a non-NULL reference
    naming no parent in the input tables), 'tier', 'owner' or 'length'. Exact copies
    in keyed tables drop to one. References are checked against the input tables,
    not the cleaned ones. Returns the number of rows of each kind per table.
    """
    spark = t.campaigns.sparkSession
    if path_exists(spark, out):
        raise FileExistsError(out)
    parents = dict(t.items())

    def split(name: str) -> None:
        df, key = t.get(name), KEYS.get(name)
        if not key:
            write_judged(row_rule(df, name, parents, RULE_ORDER), name, out)
            return
        rows = row_rule(flag_shared(df, key), name, parents, RULE_ORDER)
        # A key with a NULL may also have copies.
        rows = rows.withColumn("shared", F.col("shared") | any_null(key))
        write_judged(rows, name, out)
        shared = read_judged(spark, out, name, SHARED).select(*df.columns, "rule").distinct()
        holders = shared.groupBy(*key).agg(F.count(F.lit(1)).alias("_holders"))
        judged = shared.join(holders, list(key), "left").withColumn(
            "rule",
            F.when(F.col("_holders") > 1, F.lit("duplicate_key")).otherwise(F.col("rule")),
        )
        write_judged(judged, name, out)

    with unsorted_writes(spark), ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(split, TABLE_NAMES))
    parts = []
    for name, df in t.items():
        counts = judged_counts(spark, out, name, "rows_clean", "rows_quarantined")
        rows_in = df.agg(F.count(F.lit(1))).scalar()
        dropped = F.col("rows_in") - F.col("rows_clean") - F.col("rows_quarantined")
        parts.append(
            counts.withColumn("rows_in", rows_in).select(
                "table_name", "rows_in", "rows_clean", "rows_quarantined",
                dropped.alias("copies_dropped"),
            )
        )
    return union_all(parts)


def _quarantine_sql() -> str:
    parts = []
    for table in TABLE_NAMES:
        key = KEYS.get(table)
        if key:
            cols = ", ".join(key)
            some_null = " OR ".join(f"d.{c} IS NULL" for c in key)
            rows = (
                f"(SELECT d.*, h.holders FROM (SELECT DISTINCT * FROM {table}) d "
                f"LEFT JOIN (SELECT {cols}, COUNT(*) AS holders FROM (SELECT DISTINCT * FROM {table}) "
                f"GROUP BY {cols}) h ON " + " AND ".join(f"h.{c} = d.{c}" for c in key) + ")"
            )
            key_bad = f"({some_null}) OR COALESCE(d.holders > 1, FALSE)"
        else:
            rows = f"(SELECT * FROM {table})"
            key_bad = "FALSE"
        bad = (
            f"({key_bad}) OR ({reference_violation_sql(table, 'd')}) OR ({check_violation_sql(table)}) "
            f"OR ({length_violation_sql(table)})"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows_in, "
            f"COUNT(*) FILTER (WHERE NOT ({bad})) AS rows_clean, "
            f"COUNT(*) FILTER (WHERE {bad}) AS rows_quarantined, "
            f"(SELECT COUNT(*) FROM {table}) - COUNT(*) AS copies_dropped FROM {rows} d"
        )
    return "\nUNION ALL\n".join(parts)


# The per-table counts of the quarantine split, in plain SQL.
QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()
