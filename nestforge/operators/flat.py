"""Embedded rows without building documents.

A child row appears in a document once per chain of parent rows that holds
it: a diagnosis under an admission id held by two admission rows, of a
patient id held by two patients rows, is embedded four times.  Joins on the
flat tables give exactly these multiplicities, so counts and flattened views
of the documents can be computed by joins and aggregates over key columns,
without collecting arrays or moving unrelated columns such as note text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestforge.operators.nesting import drop_unmatched_null_keys


def attach_parent(
    rows: DataFrame,
    key: str,
    parent: DataFrame,
    parent_key: str,
    carry: dict[str, str],
    null_safe: bool = True,
) -> DataFrame:
    """Join ``rows`` to every ``parent`` row with the same key (an inner join,
    so a row appears once per matching parent row), adding the parent
    columns named in ``carry`` (output name -> parent column)."""
    rows = drop_unmatched_null_keys(rows, key, parent, parent_key, null_safe)
    p = parent.select(parent[parent_key].alias("__pk"), *[parent[c].alias(n) for n, c in carry.items()])
    cond = rows[key].eqNullSafe(p["__pk"]) if null_safe else rows[key] == p["__pk"]
    return rows.join(p, cond, "inner").drop("__pk")


def key_weights(parent: DataFrame, parent_key: str, weight: Column | None = None) -> DataFrame:
    """Per distinct key: ``__w``, the number of documents a child with that key
    lands in (the sum of the parent rows' own weights, or their count)."""
    w = F.sum(weight) if weight is not None else F.count(F.lit(1))
    return parent.groupBy(parent[parent_key].alias("__wk")).agg(w.cast("bigint").alias("__w"))


def weighted(
    rows: DataFrame, key: str, weights: DataFrame, null_safe: bool = True
) -> DataFrame:
    """``rows`` with ``__w``: how many documents embed each row (0 if none)."""
    cond = rows[key].eqNullSafe(weights["__wk"]) if null_safe else rows[key] == weights["__wk"]
    joined = rows.join(weights, cond, "left")
    return joined.select(*[rows[c] for c in rows.columns], F.coalesce(weights["__w"], F.lit(0)).alias("__w"))
