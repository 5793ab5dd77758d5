"""Table sources: the raw retail tables, the product catalog and generators."""

from martlake.sources.raw import RawTables, read_raw, read_table

__all__ = ["RawTables", "read_raw", "read_table"]
