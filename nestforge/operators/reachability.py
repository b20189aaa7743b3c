"""Which child rows reach a root row through their parent keys.

A patient document embeds a diagnosis row only if the row's admission_id
names an admission row whose patient_id names a patients row.  These
operators expose that chain as semi and anti joins so the rows a document
holds, and the rows it silently drops, can be listed and counted.

Keys compare NULL-safely when asked: a NULL key then reaches only a NULL
parent key.  NULL-keyed rows that cannot match are settled through a
broadcast of at most one row (see
:func:`nestforge.operators.nesting.null_parent_marker`) before anything is
shuffled, so they never gather in one partition of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestforge.operators.nesting import drop_unmatched_null_keys, null_parent_marker


def _match(child: DataFrame, key: str, parent_keys: DataFrame, pkey: str, null_safe: bool):
    if null_safe:
        return child[key].eqNullSafe(parent_keys[pkey])
    return child[key] == parent_keys[pkey]


def reaching(child: DataFrame, key: str, parent: DataFrame, parent_key: str, null_safe: bool = True) -> DataFrame:
    """Rows of ``child`` whose ``key`` some ``parent`` row holds, each as often
    as stored (a semi join never multiplies)."""
    rows = drop_unmatched_null_keys(child, key, parent, parent_key, null_safe)
    keys = parent.select(parent[parent_key].alias("__reach_key"))
    return rows.join(keys, _match(rows, key, keys, "__reach_key", null_safe), "left_semi")


def not_reaching(child: DataFrame, key: str, parent: DataFrame, parent_key: str, null_safe: bool = True) -> DataFrame:
    """Rows of ``child`` whose ``key`` no ``parent`` row holds (an anti join)."""
    keys = parent.select(parent[parent_key].alias("__reach_key"))
    if null_safe:
        # A NULL key is unmatched unless a parent key is NULL; settle those
        # rows against the one-row marker so the anti join sees no NULLs.
        marker = F.broadcast(null_parent_marker(parent, parent_key))
        tagged = child.join(marker, child[key].eqNullSafe(marker["__null_key"]), "left")
        nulls = tagged.where(child[key].isNull() & F.col("__null_parent").isNull())
        rest = tagged.where(child[key].isNotNull()).select(*[child[c] for c in child.columns])
        unmatched = rest.join(keys, rest[key] == keys["__reach_key"], "left_anti")
        return unmatched.unionByName(nulls.select(*[child[c] for c in child.columns]))
    return child.join(keys, child[key] == keys["__reach_key"], "left_anti")


def reach_flags(parent: DataFrame, parent_key: str, grand: DataFrame | None, up_key: str | None, null_safe: bool = True) -> DataFrame:
    """One row per distinct ``parent_key`` value: ``__reached`` is true when at
    least one parent row with that key reaches the root.

    ``grand`` is the parent's own parent (``None`` when the parent is the
    root, which always reaches itself); ``up_key`` is the parent column that
    references it.  One left join against the grandparents' distinct keys
    marks each parent row; the flags are then aggregated per key.
    """
    if grand is None:
        flagged = parent.select(parent[parent_key].alias("__k"), F.lit(True).alias("__r"))
    else:
        hits = grand.select(grand[up_key].alias("__gk")).distinct().withColumn("__hit", F.lit(True))
        cond = parent[up_key].eqNullSafe(hits["__gk"]) if null_safe else parent[up_key] == hits["__gk"]
        joined = parent.select(parent_key, up_key).join(hits, cond, "left")
        flagged = joined.select(
            F.col(parent_key).alias("__k"), F.coalesce(F.col("__hit"), F.lit(False)).alias("__r")
        )
    return flagged.groupBy("__k").agg(F.max("__r").alias("__reached"))


def orphans_with_reason(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str,
    grand: DataFrame | None = None, up_key: str | None = None, null_safe: bool = True,
) -> DataFrame:
    """Child rows no root document will hold, each with ``reason``.

    'no_parent': no parent row has the child's key.  'orphan_parent': parent
    rows with the key exist but none reaches the root.  Every child row is
    either here or in the reachable rows, exactly once.
    """
    flags = reach_flags(parent, parent_key, grand, up_key, null_safe)
    keyed = child.where(child[key].isNotNull())
    joined = keyed.join(flags, keyed[key] == flags["__k"], "left").select(*[keyed[c] for c in child.columns], "__reached")
    # All rows without a key have the same answer: one row at most, sent to them.
    unkeyed, of_null = child.where(child[key].isNull()), F.broadcast(flags.where(F.col("__k").isNull() & F.lit(null_safe)))
    settled = unkeyed.join(of_null, unkeyed[key].eqNullSafe(of_null["__k"]), "left").select(*[unkeyed[c] for c in child.columns], "__reached")
    out = joined.unionByName(settled).where(~F.coalesce(F.col("__reached"), F.lit(False)))
    reason = F.when(F.col("__reached").isNull(), F.lit("no_parent")).otherwise(F.lit("orphan_parent"))
    return out.select(*child.columns, reason.alias("reason"))
