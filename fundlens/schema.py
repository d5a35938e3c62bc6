"""Declared schemas, keys, references and length limits of the twelve tables.

Everything that describes the data model lives here so that loading, validation
and the write operators agree on one definition.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(15, 2)
LONG = LongType()
TEXT = StringType()
TS = TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "campaigns": _struct(
        ("campaign_id", LONG),
        ("cost", MONEY),
        ("name", TEXT),
        ("description", TEXT),
        ("start_date", TS),
        ("end_date", TS),
    ),
    "gatherings": _struct(
        ("event_id", LONG),
        ("name", TEXT),
        ("location", TEXT),
        ("description", TEXT),
        ("event_time", TS),
        ("fundraised_amount", MONEY),
    ),
    "holds": _struct(("campaign_id", LONG), ("event_id", LONG)),
    "volunteers": _struct(
        ("volunteer_id", LONG),
        ("name", TEXT),
        ("num_participated_in", LONG),
        ("tier", TEXT),
        ("contact_info", TEXT),
    ),
    "participates_in": _struct(("campaign_id", LONG), ("volunteer_id", LONG)),
    "scheduled_for": _struct(("volunteer_id", LONG), ("event_id", LONG)),
    "donors": _struct(
        ("donor_id", LONG),
        ("name", TEXT),
        ("contact_info", TEXT),
        ("tier", TEXT),
    ),
    "funds": _struct(
        ("deposit_id", LONG),
        ("campaign_id", LONG),
        ("donor_id", LONG),
        ("amount", MONEY),
        ("deposit_date", TS),
        ("payment_method", TEXT),
    ),
    "expenses": _struct(
        ("expense_id", LONG),
        ("amount", MONEY),
        ("expense_date", TS),
        ("purpose", TEXT),
        ("expense_type", TEXT),
    ),
    "incurs": _struct(
        ("expense_id", LONG),
        ("location", TEXT),
        ("campaign_id", LONG),
        ("employee_id", LONG),
    ),
    "employees": _struct(("employee_id", LONG), ("name", TEXT), ("salary", MONEY)),
    "manages": _struct(("employee_id", LONG), ("campaign_id", LONG)),
}

# Parents before children: the order in which a bulk load must apply tables.
LOAD_ORDER: tuple[str, ...] = (
    "campaigns",
    "gatherings",
    "volunteers",
    "donors",
    "employees",
    "expenses",
    "holds",
    "participates_in",
    "scheduled_for",
    "funds",
    "incurs",
    "manages",
)

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Primary keys, in column order. incurs has none.
KEYS: dict[str, tuple[str, ...]] = {
    "campaigns": ("campaign_id",),
    "gatherings": ("event_id",),
    "volunteers": ("volunteer_id",),
    "donors": ("donor_id",),
    "funds": ("deposit_id",),
    "expenses": ("expense_id",),
    "employees": ("employee_id",),
    "holds": ("campaign_id", "event_id"),
    "participates_in": ("campaign_id", "volunteer_id"),
    "scheduled_for": ("volunteer_id", "event_id"),
    "manages": ("employee_id", "campaign_id"),
}

# Link tables whose repeated pairs count once in every report.
LINK_TABLES: tuple[str, ...] = ("holds", "participates_in", "scheduled_for", "manages")


@dataclass(frozen=True)
class Reference:
    """A foreign key: child.column names parent.key."""

    table: str
    column: str
    parent: str
    key: str


REFERENCES: tuple[Reference, ...] = (
    Reference("holds", "campaign_id", "campaigns", "campaign_id"),
    Reference("participates_in", "campaign_id", "campaigns", "campaign_id"),
    Reference("funds", "campaign_id", "campaigns", "campaign_id"),
    Reference("incurs", "campaign_id", "campaigns", "campaign_id"),
    Reference("manages", "campaign_id", "campaigns", "campaign_id"),
    Reference("holds", "event_id", "gatherings", "event_id"),
    Reference("scheduled_for", "event_id", "gatherings", "event_id"),
    Reference("participates_in", "volunteer_id", "volunteers", "volunteer_id"),
    Reference("scheduled_for", "volunteer_id", "volunteers", "volunteer_id"),
    Reference("funds", "donor_id", "donors", "donor_id"),
    Reference("incurs", "expense_id", "expenses", "expense_id"),
    Reference("incurs", "employee_id", "employees", "employee_id"),
    Reference("manages", "employee_id", "employees", "employee_id"),
)

# Declared text limits, in characters: (table, column) -> limit.
LENGTH_LIMITS: dict[tuple[str, str], int] = {
    ("campaigns", "name"): 200,
    ("gatherings", "name"): 200,
    ("volunteers", "name"): 200,
    ("donors", "name"): 200,
    ("employees", "name"): 200,
    ("gatherings", "location"): 100,
    ("incurs", "location"): 100,
    ("volunteers", "tier"): 50,
    ("volunteers", "contact_info"): 50,
    ("donors", "tier"): 50,
    ("donors", "contact_info"): 50,
    ("expenses", "expense_type"): 75,
    ("funds", "payment_method"): 150,
}

# The four donor tiers a donor may carry; NULL is also allowed.
DONOR_TIERS: tuple[str, ...] = ("PLATINUM", "GOLD", "SILVER", "BRONZE")

# Money is DECIMAL(15,2): at most 13 digits before the point.
MONEY_INTEGER_DIGITS = 13


def limits_of(table: str) -> dict[str, int]:
    """Column -> character limit for one table, in column order."""
    return {
        f.name: LENGTH_LIMITS[(table, f.name)]
        for f in SCHEMAS[table].fields
        if (table, f.name) in LENGTH_LIMITS
    }


def referrers_of(parent: str) -> tuple[Reference, ...]:
    """All references that point at a parent table."""
    return tuple(r for r in REFERENCES if r.parent == parent)


@dataclass(frozen=True)
class Tables:
    """The twelve tables as DataFrames. Immutable: writes return a new bundle."""

    campaigns: DataFrame
    gatherings: DataFrame
    holds: DataFrame
    volunteers: DataFrame
    participates_in: DataFrame
    scheduled_for: DataFrame
    donors: DataFrame
    funds: DataFrame
    expenses: DataFrame
    incurs: DataFrame
    employees: DataFrame
    manages: DataFrame

    def get(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        return getattr(self, name)

    def with_tables(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    @classmethod
    def from_mapping(cls, frames: dict[str, DataFrame]) -> "Tables":
        missing = [n for n in TABLE_NAMES if n not in frames]
        if missing:
            raise KeyError(f"missing tables: {', '.join(missing)}")
        return cls(**{n: frames[n] for n in TABLE_NAMES})
