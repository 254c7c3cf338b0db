"""Declared schemas and readers for the input tables."""

from tablewright.sources.tables import SCHEMAS, read_table, read_stream, table_path

__all__ = ["SCHEMAS", "read_table", "read_stream", "table_path"]
