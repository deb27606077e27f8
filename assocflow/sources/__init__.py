"""Readers and writers: parquet tables, headed CSV folders and file streams."""

from assocflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
