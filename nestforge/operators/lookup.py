"""Look documents up by a dotted field path, with or without a path index.

A path such as ``admissions.diagnoses.icdCode`` passes through arrays.  The
scan lookups test every document with higher-order functions (``exists``),
which read only the fields on the path from columnar storage.  A path index
is a table of distinct ``(value, patientId)`` pairs stored sorted by value.  So
a lookup by value reads only the row groups whose statistics admit it, then
only the parts of the collection that may hold the documents it names.

Two paths joined by ``+``, such as ``admissions.diagnoses.icdCode+admissions.admitTime``,
stand for the pairs of values that meet in one element of the array they share.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def values_at(path: str) -> Column:
    """The flat array of values found at ``path`` (one level of arrays per
    segment after the first); for joined paths, an array of structs."""
    if "+" in path:
        (root, inner, leaf), (_, field) = (p.split(".") for p in path.split("+"))
        return F.flatten(F.transform(root, lambda e: F.transform(
            e[inner], lambda x: F.struct(x[leaf].alias(leaf), e[field].alias(field)))))
    parts = path.split(".")
    if len(parts) == 1:
        return F.array(F.col(parts[0]))
    col = F.col(parts[0])
    for part in parts[1:-1]:
        col = F.flatten(col[part])
    return col[parts[-1]]


def any_value(path: str, predicate: Callable[[Column], Column]) -> Column:
    """True when some value at ``path`` satisfies ``predicate``; never NULL."""
    return F.coalesce(F.exists(values_at(path), predicate), F.lit(False))


def find_equal(docs: DataFrame, path: str, value) -> DataFrame:
    """Documents holding ``value`` at ``path`` (exact comparison), each once."""
    if "." not in path:
        return docs.where(F.col(path) == F.lit(value))
    return docs.where(any_value(path, lambda v: v == F.lit(value)))


def find_range(docs: DataFrame, path: str, lo, hi) -> DataFrame:
    """Documents with a value ``v`` at ``path`` such that ``lo <= v < hi``; the
    same value must meet both bounds."""
    return docs.where(any_value(path, lambda v: (v >= F.lit(lo)) & (v < F.lit(hi))))


def index_entries(docs: DataFrame, path: str, id_field: str = "patientId") -> DataFrame:
    """Distinct ``(value, <id_field>)`` pairs for ``path``, NULL values left out."""
    exploded = docs.select(F.explode(values_at(path)).alias("value"), F.col(id_field))
    return exploded.where(F.col("value").isNotNull()).distinct()


def path_schema(schema: StructType, path: str, id_field: str = "patientId") -> StructType:
    """``schema`` reduced to ``id_field`` and the fields on ``path``.

    Reading stored documents with it leaves all other columns untouched, also
    the ones beside the path inside nested arrays.
    """

    def only(kind: DataType, paths: list[list[str]]) -> DataType:
        if isinstance(kind, ArrayType):
            return ArrayType(only(kind.elementType, paths), kind.containsNull)
        if not paths[0]:
            return kind
        names = dict.fromkeys(p[0] for p in paths)
        return StructType([StructField(n, only(kind[n].dataType, [p[1:] for p in paths if p[0] == n]), kind[n].nullable) for n in names])

    own = only(schema, [p.split(".") for p in path.split("+")]).fields
    return StructType(own + [schema[id_field]] * (own[0].name != id_field))


def sort_index(entries: DataFrame, id_field: str = "patientId") -> DataFrame:
    """Range-partition and sort index entries by value, then id.

    Partitioning on both columns splits a value held by many documents over
    several files; sorting inside each file keeps Parquet row-group min/max
    statistics tight, so an equality or range probe skips most row groups.
    The number of files follows the size of the index.
    """
    return entries.repartitionByRange("value", id_field).sortWithinPartitions("value", id_field)
