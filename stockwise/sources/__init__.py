"""Reading and writing the extract tables."""

from stockwise.sources.tables import read_table, TABLES

__all__ = ["read_table", "TABLES"]
