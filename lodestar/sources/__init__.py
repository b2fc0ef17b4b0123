"""Readers for the sales sources: Parquet extracts, JDBC, CSV, Excel and REST."""

from lodestar.sources.tables import SOURCE_SCHEMAS, SOURCE_TABLES, read_source, read_sources

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "read_source", "read_sources"]
