"""Cluster vectors around centroids in whole numbers, skipping most comparisons.

Every vector's distances to a few fixed pivots are measured once.  With the
pivots as corners of a simplex they give the vector's place relative to it:
coordinates along the simplex, and a height above it.  For two vectors placed
like this, the straight line between their places is never longer than their
true distance, and the line to the mirrored height never shorter.  In every
round only the centroids that these bounds leave over are compared with a
vector exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestforge.llm.common import materialize, vector_matrix

PIVOTS = 16
#: A pivot closer to the others' plane than this share of its distance is left out.
LEAST_HEIGHT = 0.1
#: Allowed rounding error of a bound, relative to the distances it came from.
SLACK = 1e-6
#: Squared distances of larger components could pass the range of 64 bits.
LARGEST = 2**26


class Simplex(NamedTuple):
    """Pivots, and their own places relative to each other: row ``i`` of
    ``corners`` is the place of pivot ``i + 1``, the first pivot being at 0."""

    pivots: np.ndarray
    corners: np.ndarray

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the simplex and the height above it, a row per vector."""
        squares = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(float)
        along = np.zeros((len(vectors), len(self.corners)))
        for i, corner in enumerate(self.corners):
            # A corner has no coordinates beyond its own, so they follow one by one.
            apart = squares[:, 0] - squares[:, i + 1] + (corner**2).sum()
            along[:, i] = (apart / 2 - along[:, :i] @ corner[:i]) / corner[i]
        height = np.sqrt(np.maximum(squares[:, 0] - (along**2).sum(axis=1), 0))
        return np.column_stack([along, height])


def simplex_of(candidates: np.ndarray, most: int = PIVOTS) -> Simplex:
    """A simplex of up to ``most`` of the candidates, leaving out those in one plane."""
    found = Simplex(candidates[:1], np.zeros((0, 0)))
    for row in candidates[1:]:
        place = found.places(row[None])[0]
        if len(found.pivots) < most and place[-1] > LEAST_HEIGHT * np.linalg.norm(place):
            corners = np.pad(found.corners, ((0, 0), (0, 1)))
            found = Simplex(np.vstack([found.pivots, row]), np.vstack([corners, place]))
    return found


def nearest(vectors: np.ndarray, places: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """For every vector its nearest centroid (the first of equally near ones), the
    squared distance, and the number of exact comparisons of all together."""
    own = simplex.places(centroids)
    along = ((places[:, None, :-1] - own[None, :, :-1]) ** 2).sum(axis=2)
    lower = np.sqrt(along + (places[:, None, -1] - own[None, :, -1]) ** 2)
    upper = np.sqrt(along + (places[:, None, -1] + own[None, :, -1]) ** 2)
    slack = SLACK * (np.linalg.norm(places, axis=1)[:, None] + np.linalg.norm(own, axis=1))
    r, c = np.nonzero(lower - slack <= (upper + slack).min(axis=1)[:, None])
    squares = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    squares[r, c] = ((vectors[r] - centroids[c]) ** 2).sum(axis=1)
    best = squares.argmin(axis=1)
    return best, squares[np.arange(len(vectors)), best], len(r)


def _whole(factor: int):
    """Turn components into ``floor(factor * x)``, as 32-bit numbers in bytes."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, matrix = vector_matrix(batch.column("vector"))
            scaled = np.floor(factor * matrix)
            if len(scaled) and np.abs(scaled).max() > LARGEST:
                raise ValueError(f"components beyond {LARGEST / factor} are too large to compare exactly")
            rows = [row.tobytes() for row in scaled.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(kept)), pa.array(rows, pa.binary())], ["id", "vector"])

    return whole


def _matrix(column: pa.Array, kind, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _placed(simplex: Simplex):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), np.int32, batch.num_rows).astype(np.int64) if batch.num_rows else np.zeros((0, 1))
            rows = [row.tobytes() for row in simplex.places(vectors)] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.binary())], ["id", "vector", "place"])

    return place


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex):
    for batch in batches:
        # Bounds of all centroids are held for a slice of rows at a time.
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            vectors = _matrix(part.column("vector"), np.int32, part.num_rows).astype(np.int64)
            places = _matrix(part.column("place"), np.float64, part.num_rows)
            yield part.column("id"), vectors, *nearest(vectors, places, centroids, simplex)[:2]


def _sums(centroids: np.ndarray, simplex: Simplex):
    """A partition's number and componentwise sum of vectors, per cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, simplex):
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                total[c, :-1] += own.sum(axis=0)
                total[c, -1] += len(own)
        c, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(at), pa.array(total[c, at])], ["cluster", "position", "total"])

    return add


def _final(centroids: np.ndarray, simplex: Simplex):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, square in _assigned(batches, centroids, simplex):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(square)], ["id", "cluster", "distance"])

    return assign


def centroid_clusters(vectors: DataFrame, *, k: int = 16, rounds: int = 3, length: int = 64, factor: int = 64, seed: int = 1) -> DataFrame:
    """Group vectors (id, vector) around ``k`` centroids.

    Components count as ``floor(factor * x)``.  The centroids start as the
    vectors whose ``<seed>:<id>`` has the smallest SHA-256.  Every round gives
    each vector to its nearest centroid and moves the centroids to the mean of
    their vectors, rounded down; one without vectors stays.

    Result: id, cluster (from 0), distance (squared, to the final centroid),
    cluster_inertia and inertia (the distances' sum over the cluster and over
    all), centroid_sha256 (of the final centroid's components, written as
    decimal numbers joined by commas).  Ties go to the smaller cluster.

    Left out are vectors that are null, of another length than ``length``, or
    hold a null or non-finite component, and rows without an id.  Repeated
    rows each count.  With fewer than ``k`` vectors there are as many clusters
    as vectors; an empty table gives an empty result.  Other columns are
    ignored.  Components over 2**26 after scaling raise an error.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("id").isNotNull() & (F.size("vector") == length)).select(F.col("id").cast("long"), "vector")
    whole = materialize(usable.mapInArrow(_whole(factor), "id long, vector binary"), "whole-vectors")
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame(
            [], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([np.frombuffer(r["vector"], np.int32) for r in first], np.int64)
    simplex = simplex_of(centroids)
    placed = materialize(whole.mapInArrow(_placed(simplex), "id long, vector binary, place binary"), "placed-vectors")
    for _ in range(rounds):
        total = np.zeros((len(centroids), length + 1), np.int64)
        sums = placed.mapInArrow(_sums(centroids, simplex), "cluster long, position long, total long")
        for r in sums.groupBy("cluster", "position").agg(F.sum("total").alias("total")).collect():
            total[r["cluster"], r["position"]] = r["total"]
        held = total[:, -1] > 0
        centroids[held] = total[held, :-1] // total[held, -1:]
    found = materialize(placed.mapInArrow(_final(centroids, simplex), "id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, own in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
