"""Exact top-k search: the highest inner products of a query set.

Queries are packed into tiles and the searched vectors into shards.  Every
tile meets every shard in one matrix product; each product keeps its k best
rows per query, and the lists are merged per lane of shards first and per
query last.  No list longer than k per query leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestforge.llm.common import vector_matrix

TILE_ROWS = 512
SHARD_ROWS = 2048
LANE_ROWS = 8192
#: Every lane receives all queries, so their number is limited.
MAX_LANES = 4096


def quantized(vector: str = "vector", factor: int = 1024):
    """``floor(factor * x)`` for every component, or NULL for a vector that is
    NULL, empty or holds a NULL, NaN or infinite component."""
    x = F.col(vector)
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(factor)).cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return F.when(x.isNotNull() & (F.size(x) > 0) & ~F.coalesce(bad, F.lit(True)), scaled)


def _packed(rows_per_block: int):
    """Pack (id, vector, lane) rows of a partition into blocks of one lane."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(lane: int) -> pa.RecordBatch:
            parts = held.pop(lane)
            ids, matrix = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            return pa.RecordBatch.from_arrays(
                [pa.array([lane], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([matrix.tobytes()], pa.binary())], ["lane", "ids", "matrix"])

        for batch in batches:
            kept, matrix = vector_matrix(batch.column("vector"))
            ids = batch.column("id").to_numpy(zero_copy_only=False)[kept].astype(np.int64)
            lanes = batch.column("lane").to_numpy(zero_copy_only=False)[kept]
            for lane in np.unique(lanes).tolist():
                at = np.flatnonzero(lanes == lane)
                for i in range(0, len(at), rows_per_block):
                    cut = at[i : i + rows_per_block]
                    held.setdefault(lane, []).append((ids[cut], matrix[cut]))
                    if sum(len(p[0]) for p in held[lane]) >= rows_per_block:
                        yield block(lane)
        for lane in list(held):
            yield block(lane)

    return pack


def _best(k: int):
    """Multiply each query tile with its shard and keep k rows per query."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, v_ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                q = np.frombuffer(row["q_matrix"]).reshape(len(q_ids), -1)
                v = np.frombuffer(row["matrix"]).reshape(len(v_ids), -1)
                if q.shape[1] != v.shape[1]:
                    raise ValueError("queries and vectors differ in length")
                # Whole numbers stay exact in double precision up to 2**53.
                if np.abs(q).max() * np.abs(v).max() * q.shape[1] >= 2.0**53:
                    scores = q.astype(np.int64) @ v.astype(np.int64).T
                    lowest = np.iinfo(np.int64).min
                else:
                    scores, lowest = q @ v.T, -np.inf
                scores[q_ids[:, None] == v_ids[None, :]] = lowest
                cut = min(k, len(v_ids))
                floor = np.partition(scores, len(v_ids) - cut, axis=1)[:, len(v_ids) - cut]
                r, c = np.nonzero((scores >= floor[:, None]) & (scores > lowest))
                s = scores[r, c].astype(np.int64)
                order = np.lexsort((v_ids[c], -s, r))
                r, c, s = r[order], c[order], s[order]
                place = np.arange(len(r)) - np.searchsorted(r, r)
                r, c, s = r[place < k], c[place < k], s[place < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(r), row["lane"], np.int32)), pa.array(q_ids[r]), pa.array(v_ids[c]), pa.array(s)],
                    ["lane", "query_id", "vec_id", "score"])

    return best


def _merged(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The k best rows per key: highest score first, then smallest id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both inputs hold ``id`` (whole number) and ``vector`` (numbers, whole for
    exact scores).  Result: query_id, rank (from 1), vec_id, score; ties go to
    the smaller vec_id.  Queries with fewer than ``k`` candidates return all.

    A vector is no candidate for a query of its own id.  Vectors that are
    null, empty or hold null or non-finite components, and rows without an
    id, take no part.  If several query rows share an id, the smallest vector
    is the query; repeated searched rows each count.  Other columns are
    ignored; empty inputs give an empty result.  Vectors of unequal length
    raise an error.
    """
    queries = (queries.where("id IS NOT NULL AND vector IS NOT NULL").groupBy(F.col("id").cast("long").alias("id"))
               .agg(F.min("vector").alias("vector")))
    vectors = vectors.where("id IS NOT NULL AND vector IS NOT NULL").select(F.col("id").cast("long"), "vector")
    rows = vectors.count()
    lanes = min(MAX_LANES, max(1, -(-rows // LANE_ROWS)))
    block = "lane int, ids binary, matrix binary"
    shards = (vectors.withColumn("lane", F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int"))
              .repartition(lanes, "lane").mapInArrow(_packed(SHARD_ROWS), block))
    tiles = (queries.withColumn("lane", F.lit(0)).mapInArrow(_packed(TILE_ROWS), block)
             .select(F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"),
                     F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")))
    found = shards.join(tiles, "lane").mapInArrow(_best(k), "lane int, query_id long, vec_id long, score long")
    return _merged(_merged(found, k, "query_id", "lane"), k, "query_id").select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
