"""Readers for the raw inputs: broker log messages, collector posts, the
database change log, dashboard requests and the analyzer dictionary."""

from storepulse.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
