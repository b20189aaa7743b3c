"""Shape source rows as (sub-)documents: select, rename and convert fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from nestforge.functions.columns import iso_date
from nestforge.spec import Entity


def field_columns(df: DataFrame, entity: Entity) -> list[Column]:
    """The entity's scalar fields as columns of ``df``, renamed and converted."""
    cols = []
    for f in entity.fields:
        c = df[f.column]
        if f.iso_date:
            c = iso_date(c)
        cols.append(c.alias(f.name))
    return cols


def project(df: DataFrame, entity: Entity) -> DataFrame:
    """One flat document per row: the entity's fields, in order, nothing else.

    ``df`` should already carry the declared schema (see
    :func:`nestforge.sources.apply_declared_schema`), so absent optional
    columns are typed NULLs here.
    """
    return df.select(*field_columns(df, entity))
