"""Readers for the landed tables, CSV result sheets and JSON timing feeds."""

from pitwall.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
