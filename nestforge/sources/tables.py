"""Read a source table by its declared schema.

Whatever the store holds, the result has exactly the declared columns, in
declared order and type.  Extra columns are dropped (and so never read: the
projection reaches the scan).  An optional column the table lacks becomes a
typed NULL; a required one fails at plan time, before any row is read, naming
the table and the column.
"""

from __future__ import annotations

import os

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nestforge.functions.columns import optional_column
from nestforge.spec import Table


class SchemaError(ValueError):
    """A source table lacks a required column or holds it with another type."""


# Stored types that read losslessly as each declared type.
_WIDENS_TO = {
    "bigint": {"bigint", "int", "smallint", "tinyint"},
    "int": {"int", "smallint", "tinyint"},
    "string": {"string"},
    "boolean": {"boolean"},
    "date": {"date"},
    "timestamp_ntz": {"timestamp_ntz"},
}


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def readable_as(stored: T.DataType, declared: str) -> bool:
    """True when a column stored with ``stored`` type reads as ``declared``."""
    return _type_name(stored) in _WIDENS_TO.get(declared, {declared})


def apply_declared_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, typed and ordered.

    Column names match exactly (case counts).  Missing optional columns are
    typed NULLs; a missing required column, or one whose stored type does not
    read as the declared type, raises :class:`SchemaError`.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols: list[SparkColumn] = []
    for c in table.columns:
        if c.name not in stored:
            if c.required:
                raise SchemaError(
                    f"table {table.name} lacks required column {c.name}"
                )
            cols.append(optional_column(df, c.name, c.dtype))
            continue
        if not readable_as(stored[c.name], c.dtype):
            raise SchemaError(
                f"table {table.name} column {c.name} is "
                f"{_type_name(stored[c.name])}, declared {c.dtype}"
            )
        col = df[c.name]
        if _type_name(stored[c.name]) != c.dtype:
            col = col.cast(c.dtype)
        cols.append(col.alias(c.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet extract of ``table`` by its declared schema."""
    return apply_declared_schema(spark.read.parquet(path), table)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` by the table's declared schema."""
    return read_parquet_table(spark, os.path.join(folder, f"{table.name}.parquet"), table)


def schema_report(spark: SparkSession, tables: dict[Table, DataFrame]) -> DataFrame:
    """One row per declared column: is it present, and does it read as declared.

    Columns: table_name, column_name, required, status ('present' or
    'absent'), readable (NULL when absent).  Only schemas are inspected; no
    data is read.
    """
    rows = []
    for table, df in tables.items():
        stored = {f.name: f.dataType for f in df.schema.fields}
        for c in table.columns:
            present = c.name in stored
            rows.append(
                (
                    table.name,
                    c.name,
                    c.required,
                    "present" if present else "absent",
                    readable_as(stored[c.name], c.dtype) if present else None,
                )
            )
    schema = (
        "table_name string, column_name string, required boolean, "
        "status string, readable boolean"
    )
    return spark.createDataFrame(rows, schema)
