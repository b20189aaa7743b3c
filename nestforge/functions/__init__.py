"""Column-level helpers: ISO dates, optional columns and JSON document sizes."""

from nestforge.functions.columns import iso_date, optional_column

__all__ = ["iso_date", "optional_column"]
