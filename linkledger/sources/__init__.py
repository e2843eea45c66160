"""Typed sources and sinks of the link tables."""

from linkledger.sources.tables import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]
