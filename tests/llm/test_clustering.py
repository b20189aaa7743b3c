"""Centroid clustering against plain whole-number computations."""

import hashlib
import math

import numpy as np
import pytest

from nestforge.llm import clustering, queries

SCHEMA = "id long, vector array<float>, cluster string, place string"
ODD = [None, [], [0.5] * 5, [None, *[0.0] * 7], [float("nan"), *[0.0] * 7], [float("inf"), *[0.0] * 7]]


def clustered(rows, k, rounds, length, factor=64):
    rows = [(i, [math.floor(factor * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def assign():
        square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
        return [min((square(v, c), n) for n, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(rows, found) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found, total = assign(), {}
    for square, n in found:
        total[n] = total.get(n, 0) + square
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, square, total[n], sum(total.values()), digest[n]) for (i, _), (square, n) in zip(rows, found))


def vectors(rng, length=8):
    centres = 3 * rng.standard_normal((7, length))
    found = [(c + 0.3 * rng.standard_normal(length)).astype(np.float32).tolist() for c in centres for _ in range(40)]
    # Repeated vectors, and whole numbers that lie as near to one centroid as to another.
    return found + found[:30] + [[float(x)] * length for x in range(-3, 4)]


@pytest.mark.parametrize("k, rounds", [(16, 3), (5, 0), (1, 2)])
def test_clusters_equal_plain_computation(spark, k, rounds):
    rows = list(enumerate(vectors(np.random.default_rng(k))))
    rows += [rows[0]] + [(9000 + i, v) for i, v in enumerate(ODD)]
    table = spark.createDataFrame([(i, v, "c", "p") for i, v in rows] + [(None, rows[0][1], "c", "p")], SCHEMA).repartition(4)
    got = clustering.centroid_clusters(table, k=k, rounds=rounds, length=8)
    assert sorted(tuple(r) for r in got.collect()) == clustered(rows, k, rounds, 8)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(i, [float(i)] * 8, "c", "p") for i in range(3)], SCHEMA)
    got = clustering.centroid_clusters(table, length=8).collect()
    assert sorted(r["cluster"] for r in got) == [0, 1, 2] and {r["distance"] for r in got} == {0}
    assert clustering.centroid_clusters(table.limit(0), length=8).count() == 0
    assert clustering.centroid_clusters(table, length=9).count() == 0


def test_bounds_leave_few_centroids_of_separate_groups():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-500, 500, (16, 64))
    rows = (centroids[rng.integers(0, 16, 1000)] + rng.integers(-20, 20, (1000, 64))).astype(np.int64)
    simplex = clustering.simplex_of(centroids + 3)
    best, square, compared = clustering.nearest(rows, simplex.places(rows), centroids, simplex)
    apart = ((rows[:, None] - centroids) ** 2).sum(axis=2)
    assert (best == apart.argmin(axis=1)).all() and (square == apart.min(axis=1)).all()
    assert compared < 2 * len(rows)


def test_whole_table_of_a_folder(spark, scratch):
    rows = list(enumerate(vectors(np.random.default_rng(9), 64)))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.vector_clusters(spark, scratch)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == clustered(rows, 16, 3, 64)
