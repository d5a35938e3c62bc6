"""Integrity rules and derived columns.

Audits return one row per violation and run over whole tables; the same rules
gate batches in the write operators. Every rule is a filter, an aggregate or
an anti join, so each audit costs at most one shuffle per table or reference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from fundlens.functions import derived_tier, key_text, owner_count
from fundlens.schema import (
    DONOR_TIERS,
    KEYS,
    MONEY_INTEGER_DIGITS,
    REFERENCES,
    SCHEMAS,
    TS,
    Tables,
    limits_of,
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- keys


def any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def primary_key_violations(t: Tables) -> DataFrame:
    """Key values held by two or more rows, and per table the rows with a NULL key.

    One aggregate per table: groups with a NULL key column are summed into one
    'null_key' row; non-NULL groups of two or more rows are 'duplicate_key'.
    """
    out = []
    for table, key in KEYS.items():
        counts = t.get(table).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
        nulls = (
            counts.filter(any_null(key))
            .agg(F.sum("copies").alias("copies"))
            .filter(F.col("copies") > 0)
            .select(
                F.lit(table).alias("table_name"),
                F.lit("null_key").alias("rule"),
                F.lit(None).cast("string").alias("row_key"),
                F.col("copies").cast("bigint").alias("copies"),
            )
        )
        dups = counts.filter(~any_null(key) & (F.col("copies") > 1)).select(
            F.lit(table).alias("table_name"),
            F.lit("duplicate_key").alias("rule"),
            key_text(*key).alias("row_key"),
            F.col("copies").cast("bigint").alias("copies"),
        )
        out += [dups, nulls]
    return union_all(out)


def foreign_key_violations(t: Tables) -> DataFrame:
    """Per reference, each non-NULL value naming no parent, with its child row count.

    Child values are counted per value first (map-side partial aggregation),
    then anti joined to the parent keys, so a hot value costs one row.
    """
    out = []
    for ref in REFERENCES:
        child = (
            t.get(ref.table)
            .filter(F.col(ref.column).isNotNull())
            .groupBy(F.col(ref.column).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parent = t.get(ref.parent).select(F.col(ref.key).alias("missing_id"))
        out.append(
            child.join(parent, "missing_id", "left_anti").select(
                F.lit(ref.table).alias("table_name"),
                F.lit(ref.column).alias("column_name"),
                F.col("missing_id").cast("bigint").alias("missing_id"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return union_all(out)


# ---------------------------------------------------------------- checks


def bad_tier(tier: Column) -> Column:
    """A non-NULL donor tier that is not exactly one of the four allowed values."""
    return tier.isNotNull() & ~tier.isin(*DONOR_TIERS)


def donor_tier_violations(t: Tables) -> DataFrame:
    """Donors whose tier is non-NULL and not PLATINUM, GOLD, SILVER or BRONZE."""
    return t.donors.filter(bad_tier(F.col("tier"))).select("donor_id", "tier")


def expense_owner_violations(t: Tables) -> DataFrame:
    """Owner rows that name none, two or three of office, campaign and employee."""
    return (
        t.incurs.withColumn("owners", owner_count("location", "campaign_id", "employee_id"))
        .filter(F.col("owners") != 1)
        .select("expense_id", "location", "campaign_id", "employee_id", "owners")
    )


def over_limit_column(table: str) -> Column:
    """Name of the first column over its character limit, or NULL."""
    checks = [
        F.when(F.length(F.col(c)) > n, F.lit(c)) for c, n in limits_of(table).items()
    ]
    if not checks:
        return F.lit(None).cast("string")
    return F.coalesce(*checks)


def length_violations(t: Tables) -> DataFrame:
    """Rows with any value over its limit: table, first offending column, count per column."""
    out = []
    for table, df in t.items():
        if not limits_of(table):
            continue
        out.append(
            df.select(over_limit_column(table).alias("column_name"))
            .filter(F.col("column_name").isNotNull())
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "rows")
        )
    return union_all(out)


# ---------------------------------------------------------------- counters


def derive_volunteer_tier(volunteers: DataFrame) -> DataFrame:
    """Each volunteer's tier derived from the stored counter; the stored tier is overridden."""
    return volunteers.withColumn("tier", derived_tier(F.col("num_participated_in")))


def participation_deltas(new_links: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Counted enrolments per volunteer: distinct pairs whose campaign exists."""
    return (
        new_links.select("campaign_id", "volunteer_id")
        .distinct()
        .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .groupBy("volunteer_id")
        .agg(F.count(F.lit(1)).alias("delta"))
    )


def apply_participation(
    volunteers: DataFrame, new_links: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Raise each volunteer's counter by its new enrolments and recompute the tier.

    One aggregate per batch replaces a per-row trigger. Pairs naming an absent
    volunteer or campaign are ignored, a repeated pair counts once, and a NULL
    counter stays NULL. Returns the volunteers table with all its columns.
    """
    deltas = participation_deltas(new_links, campaigns)
    counter = F.col("num_participated_in") + F.coalesce(F.col("delta"), F.lit(0))
    return (
        volunteers.join(deltas, "volunteer_id", "left")
        .withColumn("num_participated_in", counter.cast("bigint"))
        .withColumn("tier", derived_tier(F.col("num_participated_in")))
        .select(*volunteers.columns)
    )


# ---------------------------------------------------------------- batch input


def assign_ids(batch: DataFrame, existing: DataFrame, key: str, start=None) -> DataFrame:
    """New ids ``start + seq``: parallel, repeatable and independent of partitioning.

    ``start`` defaults to the largest existing key (0 for an empty table),
    computed as a one-row aggregate, so no new id meets an existing key.
    """
    if start is not None:
        return batch.withColumn("new_id", F.lit(int(start)).cast("bigint") + F.col("seq"))
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_start"))
    return batch.withColumn("new_id", top.scalar() + F.col("seq"))


# A number as text: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _coerce_column(value: Column, dtype) -> tuple[Column, Column]:
    """(typed value, failed rule or NULL) for one input column and target type."""
    text = F.trim(value.cast("string"))
    if isinstance(dtype, DecimalType):
        shaped = text.rlike(NUMBER_PATTERN)
        wide = text.try_cast(DecimalType(38, 2))
        limit = F.lit(10**MONEY_INTEGER_DIGITS).cast(DecimalType(38, 2))
        rule = (
            F.when(value.isNull(), F.lit(None))
            .when(~shaped, F.lit("type"))
            .when(wide.isNull() | (F.abs(wide) >= limit), F.lit("overflow"))
        )
        return F.when(rule.isNull(), wide.cast(dtype)), rule
    if isinstance(dtype, LongType):
        typed = text.try_cast(dtype)
    elif isinstance(dtype, TimestampNTZType):
        typed = text.try_cast(TS)
    else:
        return value.cast("string"), F.lit(None).cast("string")
    rule = F.when(value.isNotNull() & typed.isNull(), F.lit("type"))
    return typed, rule


def coerce_batch(batch: DataFrame, table: str) -> DataFrame:
    """Typed table columns from a batch, plus the first failing column and its rule.

    Input columns may be text or already typed. Blanks around numbers and
    timestamps are ignored; money rounds half away from zero to two places.
    Rules: 'type' (not a valid number or timestamp), 'overflow' (money with
    more than 13 integer digits), 'length' (text over its limit); NULL passes.
    Columns of the table missing from the batch are NULL. Adds the columns
    ``_fail_column``, ``_fail_rule``, ``_type_fail`` and ``_length_fail``.
    """
    schema = SCHEMAS[table]
    limits = limits_of(table)
    present = set(batch.columns)
    typed_cols, rules = [], []
    for f in schema.fields:
        if f.name not in present:
            typed_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            rules.append((f.name, F.lit(None).cast("string")))
            continue
        src = F.col(f.name)
        if isinstance(f.dataType, StringType):
            typed = src.cast("string")
            rule = F.lit(None).cast("string")
            if f.name in limits:
                rule = F.when(F.length(typed) > limits[f.name], F.lit("length"))
        else:
            typed, rule = _coerce_column(src, f.dataType)
        typed_cols.append(typed.alias(f.name))
        rules.append((f.name, rule))
    fail_column = F.coalesce(*[F.when(r.isNotNull(), F.lit(n)) for n, r in rules])
    fail_rule = F.coalesce(*[r for _, r in rules])
    type_fail = reduce(
        lambda a, b: a | b, [F.coalesce(r.isin("type", "overflow"), F.lit(False)) for _, r in rules]
    )
    length_fail = reduce(
        lambda a, b: a | b, [F.coalesce(r == "length", F.lit(False)) for _, r in rules]
    )
    extra = [c for c in batch.columns if c not in schema.fieldNames()]
    return batch.select(
        *[F.col(c) for c in extra],
        *typed_cols,
        fail_column.alias("_fail_column"),
        fail_rule.alias("_fail_rule"),
        type_fail.alias("_type_fail"),
        length_fail.alias("_length_fail"),
    )


def coerce_types(batch: DataFrame, table: str) -> DataFrame:
    """Per batch row: seq, accepted, first failing column in table order, and its rule."""
    checked = coerce_batch(batch, table)
    return checked.select(
        "seq",
        F.col("_fail_rule").isNull().alias("accepted"),
        F.col("_fail_column").alias("column_name"),
        F.col("_fail_rule").alias("rule"),
    )


def coerced_rows(batch: DataFrame, table: str) -> DataFrame:
    """The accepted batch rows in the table's types, with seq."""
    checked = coerce_batch(batch, table)
    return checked.filter(F.col("_fail_rule").isNull()).select(
        "seq", *SCHEMAS[table].fieldNames()
    )


# ---------------------------------------------------------------- results as plain SQL
# The audits restated in plain SQL over the tables registered under their own
# names, built from the same key, reference and limit declarations.


def _key_text_sql(key: tuple[str, ...]) -> str:
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)


def _primary_key_sql() -> str:
    parts = []
    for table, key in KEYS.items():
        cols = ", ".join(key)
        some_null = " OR ".join(f"{c} IS NULL" for c in key)
        parts.append(
            f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, "
            f"{_key_text_sql(key)} AS row_key, COUNT(*) AS copies FROM {table} "
            f"WHERE NOT ({some_null}) GROUP BY {cols} HAVING COUNT(*) > 1"
        )
        parts.append(
            f"SELECT '{table}', 'null_key', CAST(NULL AS VARCHAR), COUNT(*) FROM {table} "
            f"WHERE {some_null} HAVING COUNT(*) > 0"
        )
    return "\nUNION ALL\n".join(parts)


def _foreign_key_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, "
        f"c.{r.column} AS missing_id, COUNT(*) AS rows FROM {r.table} c "
        f"WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {r.parent} p WHERE p.{r.key} = c.{r.column}) GROUP BY c.{r.column}"
        for r in REFERENCES
    )


def length_violation_sql(table: str) -> str:
    """SQL condition: some value of the row is over its length limit."""
    checks = [f"COALESCE(length({c}) > {n}, FALSE)" for c, n in limits_of(table).items()]
    return " OR ".join(checks) or "FALSE"


def reference_violation_sql(table: str, alias: str, suffix: str = "") -> str:
    """SQL condition: a non-NULL reference names no row of ``<parent><suffix>``."""
    checks = [
        f"({alias}.{r.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {r.parent}{suffix} p WHERE p.{r.key} = {alias}.{r.column}))"
        for r in REFERENCES
        if r.table == table
    ]
    return " OR ".join(checks) or "FALSE"


def check_violation_sql(table: str) -> str:
    """SQL condition: the row breaks its table's check (donor tier, expense owner)."""
    if table == "donors":
        return f"COALESCE(tier NOT IN ({', '.join(repr(x) for x in DONOR_TIERS)}), FALSE)"
    if table == "incurs":
        return (
            "((location IS NOT NULL)::INT + (campaign_id IS NOT NULL)::INT"
            " + (employee_id IS NOT NULL)::INT) <> 1"
        )
    return "FALSE"


PRIMARY_KEY_VIOLATIONS_SQL = _primary_key_sql()

FOREIGN_KEY_VIOLATIONS_SQL = _foreign_key_sql()

DONOR_TIER_VIOLATIONS_SQL = f"""
SELECT donor_id, tier FROM donors
WHERE tier IS NOT NULL AND tier NOT IN ({", ".join(f"'{x}'" for x in DONOR_TIERS)})
"""

EXPENSE_OWNER_VIOLATIONS_SQL = """
SELECT expense_id, location, campaign_id, employee_id, owners
FROM (SELECT *, CAST((location IS NOT NULL)::INT + (campaign_id IS NOT NULL)::INT
                     + (employee_id IS NOT NULL)::INT AS INTEGER) AS owners
      FROM incurs)
WHERE owners <> 1
"""

DERIVE_VOLUNTEER_TIER_SQL = """
SELECT volunteer_id, num_participated_in,
       CASE WHEN num_participated_in >= 3 THEN 'Experienced' ELSE 'Beginner' END AS tier
FROM volunteers
"""
