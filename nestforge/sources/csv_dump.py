"""Read source tables from the CSV dump of a database.

A dump tells NULL from empty text: an empty field without quotes is NULL, ``""``
is empty text.  Quoted text may hold line breaks of any kind.  Flags are ``t``
and ``f``, dates and timestamps ISO text with a space between them.

Records are checked while they are landed as Parquet, in one pass.  Nothing else
has been written then, so a dump that does not fit its tables changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nestforge.session import run_dir
from nestforge.sources.tables import apply_declared_schema
from nestforge.spec import Table

_MISFIT = "__misfit"
#: A database cannot hold this character in text, so it can stand for NULL.
_NULL = "\x00"
OPTIONS = {
    "header": "true", "enforceSchema": "false", "multiLine": "true", "quote": '"', "escape": '"', "lineSep": "\n",
    "nullValue": _NULL, "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _MISFIT,
}
# How the text of each declared type looks.
FORMS = {
    "bigint": r"^-?\d+$",
    "int": r"^-?\d+$",
    "boolean": r"^[tf]$",
    "date": r"^\d{4}-\d\d-\d\d$",
    "timestamp_ntz": r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$",
}


class MisfitError(ValueError):
    """Records of a dump do not fit their table."""


def typed(text: Column, dtype: str) -> Column:
    """A field's text as a value of ``dtype``; NULL if it does not have its form."""
    if dtype not in FORMS:
        return text
    return F.when(text.rlike(FORMS[dtype]), text.try_cast(dtype))


def land_csv_table(spark: SparkSession, path: str, table: Table, out: str) -> DataFrame:
    """Write the CSV file or folder at ``path`` as Parquet to ``out``, a fresh
    folder, and return it by the declared schema of ``table``.

    Columns are found by their names in the header, in any order; the files of a
    folder must have the same header.  Raises :class:`MisfitError` naming the
    table if a record has too few or too many fields, or a field not of its
    column's type.  One task reads a file, as line breaks do not tell where
    records begin, so large tables should be dumped into several files.
    """
    reader = spark.read.options(**OPTIONS)
    header = reader.csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in (*header, _MISFIT)])
    text = reader.schema(schema).csv(path)
    kinds = {c.name: c.dtype for c in table.columns if c.name in header}
    values = text.select(*[typed(F.col(f"`{c}`"), kind).alias(c) for c, kind in kinds.items()],
                         *[F.col(f"`{c}`").alias(f"{_MISFIT}_{c}") for c in kinds], _MISFIT)
    wrong = {c: F.col(c).isNull() & F.col(f"{_MISFIT}_{c}").isNotNull() for c in kinds}
    found = Observation()
    count = lambda misfit: F.count(F.when(misfit, 1))
    observed = values.observe(found, count(F.col(_MISFIT).isNotNull()).alias("number of fields"),
                              *[count(misfit).alias(c) for c, misfit in wrong.items()])
    apply_declared_schema(observed.select(*kinds), table).write.parquet(out)
    misfits = ", ".join(f"{what}: {n}" for what, n in found.get.items() if n)
    if misfits:
        raise MisfitError(f"table {table.name} has records that do not fit ({misfits})")
    return apply_declared_schema(spark.read.parquet(out), table)


def read_csv_dump(spark: SparkSession, folder: str, tables: tuple[Table, ...]) -> dict[str, DataFrame]:
    """All ``tables`` from ``<folder>/<table>.csv``, checked and landed in the
    shared folder; the tables are read at the same time."""
    out = run_dir(spark, "csv_dump")
    land = lambda t: (t.name, land_csv_table(spark, f"{folder}/{t.name}.csv", t, f"{out}/{t.name}.parquet"))
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return dict(pool.map(land, tables))
