"""Loading tables and turning raw stream messages into typed, validated rows."""

from saaslens.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
