"""Column expressions shared by the operators. All run inside Spark's codegen."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.schema import TS

EXPERIENCED = "Experienced"
BEGINNER = "Beginner"
# A volunteer becomes Experienced from this many participations on.
EXPERIENCED_FROM = 3


def derived_tier(counter: Column) -> Column:
    """'Experienced' from three participations on, else 'Beginner' (also for NULL)."""
    return F.when(counter >= EXPERIENCED_FROM, F.lit(EXPERIENCED)).otherwise(F.lit(BEGINNER))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero; NULL if either is."""
    return F.timestamp_diff("DAY", start, end)


def money_text(amount: Column) -> Column:
    """Thousands separators, exactly two decimals and a leading minus: -1,234.50."""
    return F.format_number(amount, 2)


def bar(amount: Column, scale) -> Column:
    """One '#' per whole unit of scale, truncated toward zero; '' when zero or negative."""
    units = (amount / F.lit(Decimal(str(scale)))).cast("bigint")
    return F.when(units > 0, F.repeat(F.lit("#"), units.cast("int"))).otherwise(F.lit(""))


def matched_text(column: str) -> Column:
    """Text for matching: one space for any white space, none at the ends, no case; NULL if blank."""
    plain = F.lower(F.trim(F.regexp_replace(column, r"[ \t\r\n]+", " ")))
    return F.nullif(plain, F.lit(""))


def key_text(*cols: str) -> Column:
    """A key's values as decimal text joined by '|' in column order."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def owner_count(*cols: str) -> Column:
    """Number of non-NULL columns among the given ones, as an int."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total.cast("int")


def as_timestamp(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text as a wall-clock timestamp."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def ts_literal(value) -> Column:
    """A timestamp_ntz literal, the same in every time zone, that Catalyst pushes to the scan."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast(TS)


def day_of(value) -> Column:
    """Midnight of the day of a timestamp, as a timestamp_ntz literal."""
    ts = as_timestamp(value)
    return F.lit(f"{ts:%Y-%m-%d} 00:00:00").cast(TS)
