"""fundlens: fundraising and volunteer analytics on Spark DataFrames."""

from fundlens.schema import SCHEMAS, TABLE_NAMES, Tables
from fundlens.sources import load_tables

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_tables"]
