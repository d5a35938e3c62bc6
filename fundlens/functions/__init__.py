"""Reusable column expressions."""

from fundlens.functions.columns import (
    BEGINNER,
    EXPERIENCED,
    as_timestamp,
    bar,
    day_of,
    derived_tier,
    key_text,
    money_text,
    owner_count,
    ts_literal,
    whole_days,
)

__all__ = [
    "BEGINNER",
    "EXPERIENCED",
    "as_timestamp",
    "bar",
    "day_of",
    "derived_tier",
    "key_text",
    "money_text",
    "owner_count",
    "ts_literal",
    "whole_days",
]
