"""Scalar column helpers used when shaping rows into documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iso_date(col: Column | str) -> Column:
    """A DATE as 'YYYY-MM-DD' text; NULL stays NULL.

    A plain cast is used: it formats the stored day number directly, so the
    text never depends on the session time zone (``date_format`` goes
    through a timestamp and can shift the day).
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def optional_column(df: DataFrame, name: str, dtype: str) -> Column:
    """``df[name]`` when the table has a column of exactly that name, else a
    NULL column of type ``dtype``.

    The name must match exactly; a column that differs only in case does not
    stand in for it.
    """
    if name in df.columns:
        return df[name].cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)
