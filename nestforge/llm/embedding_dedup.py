"""Near-duplicate vectors: random-hyperplane hashing, exact check, components.

Equal vectors are first collapsed into one weighted vector.  Each is then
hashed by the signs of its products with random hyperplanes, in several
independent tables.  Vectors that share a bucket are compared exactly, and
their links are joined into connected components.

The number of hyperplanes follows the number of vectors, so that a bucket
holds about ``BUCKET_ROWS`` of evenly spread vectors.  The number of tables
follows from the chance to miss a pair at the threshold.  Buckets that come
out larger are compared block by block in separate tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestforge.llm.common import materialize, vector_matrix
from nestforge.llm.components import connected_components

BUCKET_ROWS = 2048
#: Largest share of pairs at the threshold that may be missed.
MISS = 1e-4


def tables_and_planes(rows: int, threshold: float, miss: float = MISS) -> tuple[int, int]:
    """Tables and hyperplanes per table for ``rows`` vectors."""
    planes = min(30, max(1, round(math.log2(max(rows, 1) / BUCKET_ROWS)))) if rows > BUCKET_ROWS else 0
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return (1 if same == 1 else math.ceil(math.log(miss) / math.log(1 - same))), planes


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite, without nulls and not zero."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return F.coalesce(x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0), F.lit(False))


def _signatures(tables: int, planes: int, seed: int):
    def sign(batches):
        for batch in batches:
            kept, matrix = vector_matrix(batch.column("vector"))
            if not len(kept):
                continue
            normals = np.random.default_rng(seed).standard_normal((matrix.shape[1], tables * planes))
            bits = (matrix @ normals >= 0).reshape(len(kept), tables, planes)
            codes = (bits * (1 << np.arange(planes))).sum(axis=2).astype(np.int32)
            unit = matrix / np.sqrt(((matrix / np.abs(matrix).max(axis=1, keepdims=True)) ** 2).sum(axis=1, keepdims=True))
            unit /= np.abs(matrix).max(axis=1, keepdims=True)
            rows = batch.take(pa.array(kept))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("weight"), pa.array([u.tobytes() for u in unit], pa.binary()),
                 pa.array(list(codes), pa.list_(pa.int32()))], ["id", "weight", "unit", "codes"])

    return sign


def _links(threshold: float):
    """Compare the rows of one bucket (or one pair of its blocks)."""

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        weight = group.column("weight").to_numpy()
        table = group.column("bucket_table")[0].as_py()
        first, second = group.column("first")[0].as_py(), group.column("second")[0].as_py()
        block = group.column("block").to_numpy()
        codes = np.array(group.column("codes").to_pylist(), np.int32).reshape(len(ids), -1)[:, :table]
        unit = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(ids), -1)
        rough = unit.astype(np.float32)
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        near = rough[left] @ rough[right].T
        linked = near >= threshold
        # Single precision decides all but the pairs close to the threshold.
        r, c = np.nonzero(np.abs(near - threshold) < 1e-4)
        for i in range(0, len(r), 1 << 16):
            a, b = left[r[i : i + (1 << 16)]], right[c[i : i + (1 << 16)]]
            linked[r[i : i + (1 << 16)], c[i : i + (1 << 16)]] = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        linked &= left[:, None] != right[None, :]
        # A pair that met in an earlier table was counted there.
        counted = linked.copy()
        for t in range(table):
            counted &= codes[left, t][:, None] != codes[right, t][None, :]
        links = np.zeros(len(ids), np.int64)
        links[left] += counted @ weight[right]
        if first != second:
            links[right] += weight[left] @ counted
        # Spread the smallest id over the links until nothing changes.
        root, before = ids.copy(), None
        top = np.iinfo(np.int64).max
        while before is None or (root != before).any():
            before = root.copy()
            root[left] = np.minimum(root[left], np.where(linked, root[right][None, :], top).min(axis=1, initial=top))
            root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], top).min(axis=0, initial=top))
        out = (links > 0) | (root != ids)
        return pa.table({"id": ids[out], "links": links[out], "root": root[out]})

    return compare


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, seed: int = 7) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    ``vectors`` holds ``id`` (whole number) and ``vector`` (numbers).  Result,
    one row per input row: id, n_links (other rows linked directly),
    component_id (smallest id reachable over links) and kept (whether the row
    has that id).

    Cosines are computed in double precision; no pair below the threshold is
    ever linked, and a pair at the threshold is missed with probability
    ``MISS`` at most.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing.  Equal vectors always link.
    Rows that repeat an id each count as a vector.  A null id stays null and
    its row links with nothing.  Other columns are ignored.
    """
    rows = vectors.select(F.col("id").cast("long").alias("id"), "vector",
                          (usable("vector") & F.col("id").isNotNull()).alias("usable"))
    keyed = rows.where("usable").withColumn("key", F.xxhash64("vector"))
    classes = materialize(keyed.groupBy("key", "vector").agg(F.min("id").alias("class"), F.count("*").alias("weight")),
                          "vector-classes")
    tables, planes = tables_and_planes(classes.count(), threshold)
    signed = classes.select(F.col("class").alias("id"), "vector", "weight").mapInArrow(
        _signatures(tables, planes, seed), "id long, weight long, unit binary, codes array<int>")
    placed = signed.select("*", F.posexplode("codes").alias("bucket_table", "bucket"))
    sizes = (signed.select(F.posexplode("codes").alias("bucket_table", "bucket")).groupBy("bucket_table", "bucket")
             .agg(F.ceil(F.count("*") / F.lit(2 * BUCKET_ROWS)).cast("int").alias("blocks")))
    # Block a of a bucket meets every block b: once within itself, once with each other.
    placed = (placed.join(sizes, ["bucket_table", "bucket"])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    found = materialize(placed.drop("blocks", "other").groupBy("bucket_table", "bucket", "first", "second")
                        .applyInArrow(_links(threshold), "id long, links long, root long"), "vector-links")
    degree = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("linked"))
    component = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    by_class = (classes.join(degree, "class", "left")
                .join(component.withColumnRenamed("node", "class"), "class", "left")
                .select("key", "vector", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                        F.coalesce("component", "class").alias("component_id")))
    linked = keyed.select("id", "key", "vector").join(by_class, ["key", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
