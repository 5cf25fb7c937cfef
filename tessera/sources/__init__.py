"""Typed readers and writers."""

from tessera.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
