"""Readers for source tables: Parquet extracts and partitioned JDBC reads."""

from nestforge.sources.tables import (
    SchemaError,
    apply_declared_schema,
    read_parquet_table,
    read_table,
    schema_report,
)

__all__ = [
    "SchemaError",
    "apply_declared_schema",
    "read_parquet_table",
    "read_table",
    "schema_report",
]
