"""Embed child rows in their parents as arrays of structs.

The core operator is :func:`nest`.  The rows of every child table keyed on
the same parent key are unioned and shuffled once on that key; one
aggregation then collects, per key, one array per child table.  Parent rows
are joined to those arrays, so each parent row -- repeated rows included --
gets the full arrays, a parent without children gets empty arrays, and
child rows whose key no parent holds vanish.  Siblings never multiply,
because each child table is aggregated into its own array before the join.

Repeated parent rows are streamed through the join rather than collected,
so a key held by a great many parent rows costs memory for its arrays only
once, and AQE can split such a skewed join partition.  What a key's
documents must hold -- all of its children -- is gathered in one task, as
it becomes one value.

NULL keys.  Keys are grouped and joined as (value or stand-in, is-NULL)
pairs, which is NULL-safe equality, and the aggregation's partitioning is
reused by the join.  Before the shuffle, NULL-keyed children are dropped
unless some parent has a NULL key (checked through a broadcast of at most
one row), so a table full of NULL keys never piles up in one task for
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestforge.operators.projection import field_columns
from nestforge.spec import Entity

_KEY = "__nest_key"
_KEY_NULL = "__nest_key_null"


@dataclass(frozen=True)
class Child:
    """Rows to embed: ``frame`` holds ``key`` and ``element``, the struct to embed."""

    frame: DataFrame
    key: str
    element: Column
    name: str
    null_safe: bool = True


def group_rows(df: DataFrame, key: str, name: str = "rows", *, sort: bool = True) -> DataFrame:
    """One row per distinct ``key`` value (NULL included): the key and the
    list of all rows with it, as structs of every column, repeats kept."""
    rows = F.collect_list(F.struct(*[df[c] for c in df.columns]))
    if sort:
        rows = F.sort_array(rows)
    return df.groupBy(df[key].alias(key)).agg(rows.alias(name))


def null_parent_marker(parent: DataFrame, parent_key: str) -> DataFrame:
    """At most one row, holding a NULL key, when some parent has a NULL key."""
    return (
        parent.select(parent[parent_key].alias("__null_key"))
        .where(F.col("__null_key").isNull())
        .distinct()
        .withColumn("__null_parent", F.lit(True))
    )


def drop_unmatched_null_keys(
    child: DataFrame,
    key: str,
    parent: DataFrame,
    parent_key: str,
    null_safe: bool = True,
    marker: DataFrame | None = None,
) -> DataFrame:
    """Remove NULL-keyed child rows that no parent can take.

    With ``null_safe`` they are kept only if a parent has a NULL key; that is
    decided by a left join against :func:`null_parent_marker`, which holds at
    most one row and is therefore broadcast (pass ``marker`` to share one
    among several children of the same parent).  Without ``null_safe`` they
    are always removed.
    """
    if not null_safe:
        return child.where(child[key].isNotNull())
    marker = F.broadcast(marker if marker is not None else null_parent_marker(parent, parent_key))
    joined = child.join(marker, child[key].eqNullSafe(marker["__null_key"]), "left")
    return joined.where(child[key].isNotNull() | F.col("__null_parent")).select(
        *[child[c] for c in child.columns]
    )


def _null_free(key: Column, dtype) -> list[Column]:
    """A key as two never-NULL columns: the value (a fixed stand-in when
    NULL) and whether it was NULL.  Equal pairs mean NULL-safe equal keys,
    and grouping and joining on the same pair keep one partitioning."""
    stand_in = F.lit("0").cast(dtype)
    return [F.coalesce(key, stand_in).alias(_KEY), key.isNull().alias(_KEY_NULL)]


def nest(
    parent: DataFrame,
    parent_key: str,
    children: list[Child],
    *,
    sort: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Attach to every row of ``parent`` one array per child, by key.

    Returns all columns of ``parent`` followed by one array column per child
    (named ``child.name``), never NULL.  Keys compare with ``=``, or with
    NULL-safe equality for children marked ``null_safe``.  With ``sort`` each
    array is sorted by its elements (fields in order, NULLs first), which
    makes the output independent of partitioning; otherwise element order is
    the order rows arrive in.

    A task holds the children of its keys in memory.  ``tasks`` deals them to so
    many; by default the session's number of shuffle partitions decides.
    """
    key_type = parent.schema[parent_key].dataType
    typed = []
    marker = null_parent_marker(parent, parent_key)
    for ch in children:
        rows = drop_unmatched_null_keys(ch.frame, ch.key, parent, parent_key, ch.null_safe, marker)
        elem = rows.select(*_null_free(rows[ch.key], key_type), ch.element.alias("e"))
        typed.append((elem, elem.schema["e"].dataType))

    def slots(fill: int) -> list[Column]:
        return [
            (F.col("e") if i == fill else F.lit(None).cast(dtype)).alias(f"__c{i}")
            for i, (_, dtype) in enumerate(typed)
        ]

    union = None
    for i, (elem, _) in enumerate(typed):
        part = elem.select(_KEY, _KEY_NULL, *slots(i))
        union = part if union is None else union.unionByName(part)

    aggs = []
    for i, ch in enumerate(children):
        arr = F.collect_list(f"__c{i}")
        aggs.append((F.sort_array(arr) if sort else arr).alias(ch.name))
    # Shuffle the child rows themselves on the key, then aggregate:
    # collecting lists map-side would only repack every row into partial
    # buffers that the shuffle carries anyway.  The aggregation reuses the
    # partitioning, so this adds no exchange.
    # Rows whose key no parent holds leave before it, so that a placeholder key
    # on very many of them never becomes an array.  An inner join does that: a
    # semi join would be moved below the union, and so read and shuffle the
    # parent keys again for every child table.
    held = parent.select(*_null_free(parent[parent_key], key_type))
    if tasks:
        # Both sides, or the join would take the smaller number of tasks for both.
        held, dealt = (side.repartition(tasks, _KEY, _KEY_NULL) for side in (held, union))
    else:
        dealt = union.repartition(_KEY, _KEY_NULL)
    reached = dealt.join(held.distinct(), [_KEY, _KEY_NULL])
    arrays = reached.groupBy(_KEY, _KEY_NULL).agg(*aggs)

    keyed = parent.select(*[parent[c] for c in parent.columns], *_null_free(parent[parent_key], key_type))
    joined = keyed.join(arrays, [_KEY, _KEY_NULL], "left")
    out = [F.col(c) for c in parent.columns]
    for ch, (_, dtype) in zip(children, typed):
        empty = F.array().cast(T.ArrayType(dtype, containsNull=False))
        out.append(F.coalesce(F.col(ch.name), empty).alias(ch.name))
    return joined.select(*out)


def nest_entity(
    entity: Entity, frames: dict[str, DataFrame], up_key: str | None = None, *, sort: bool = True, tasks: int | None = None
) -> DataFrame:
    """Rows of ``entity`` as documents, with every embedded child array.

    ``frames`` maps table names to DataFrames in their declared schema.  The
    result holds the entity's fields, then its child arrays; with ``up_key``
    it also holds that source column as ``__up``, the key by which the
    entity is itself embedded in its parent.  ``tasks`` is as for :func:`nest`.
    """
    df = frames[entity.table.name]
    carry = []
    if up_key is not None:
        carry.append(df[up_key].alias("__up"))
    parent_keys = sorted({e.parent_key for e in entity.children})
    carry += [df[k].alias(f"__pk_{k}") for k in parent_keys]
    base = df.select(*carry, *field_columns(df, entity))
    for k in parent_keys:
        kids = []
        for emb in entity.children:
            if emb.parent_key != k:
                continue
            rows = nest_entity(emb.entity, frames, emb.child_key, sort=sort, tasks=tasks)
            element = F.struct(*[rows[c] for c in rows.columns if not c.startswith("__")])
            kids.append(Child(rows, "__up", element, emb.name, emb.null_safe))
        base = nest(base, f"__pk_{k}", kids, sort=sort, tasks=tasks)
    names = [e.name for e in entity.children]
    keep = (["__up"] if up_key is not None else []) + entity.field_names + names
    return base.select(*keep)
