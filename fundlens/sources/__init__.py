"""Readers and writers: Parquet folders, snapshots, raw-file checks and JDBC."""

from fundlens.sources.parquet import load_tables, read_table, table_path

__all__ = ["load_tables", "read_table", "table_path"]
