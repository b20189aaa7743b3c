"""Vector search and duplicates against plain matrix computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestforge.llm import embedding_dedup, topk
from nestforge.llm.components import connected_components

SCHEMA = "id long, vector array<float>, score string, lane string"


def odd_rows():
    return [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [float("nan")] + [1.0] * 7), (9005, [None] + [1.0] * 7), (9006, [float("inf")] + [1.0] * 7)]


@pytest.mark.parametrize("bucket", [2048, 8])
def test_links_equal_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(embedding_dedup, "MISS", 1e-9)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 8))
    matrix = np.concatenate([c + 0.25 * rng.standard_normal((rng.integers(1, 12), 8)) for c in centres]).astype(np.float32)
    matrix = np.concatenate([matrix, matrix[:5], matrix[:3] * 2])
    rows = [(i, v.tolist(), "s", "l") for i, v in enumerate(matrix)] + [(i, v, "s", "l") for i, v in odd_rows()]
    got = {r["id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = np.arange(len(matrix))
    for _ in matrix:
        root = np.minimum(root, np.where(near, root, len(matrix)).min(axis=1))
    assert len(got) == len(rows)
    for i in range(len(matrix)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (near[i].sum(), root[i], root[i] == i)
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in odd_rows())
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_products_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 16)
    monkeypatch.setattr(topk, "LANE_ROWS", 50)
    monkeypatch.setattr(topk, "TILE_ROWS", 4)
    rng = np.random.default_rng(4)
    matrix = rng.integers(-2, 3, (200, 8)) / 4  # few distinct values: many ties
    rows = [(i, v.tolist(), "s", "l") for i, v in enumerate(matrix)] + [(i, v, "s", "l") for i, v in odd_rows() if i != 9003]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("vector", topk.quantized("vector"))
    got = topk.top_k(vectors.where("id % 20 = 0"), vectors, k=10).orderBy("query_id", "rank").collect()
    whole = np.floor(1024 * matrix).astype(int)
    want = []
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(200) if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == want
    assert topk.top_k(vectors.where("id = 0"), vectors.where("id < 4"), k=10).count() == 3
    assert topk.top_k(vectors.limit(0), vectors).count() == 0 == topk.top_k(vectors, vectors.limit(0)).count()


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100 + i, 100) for i in range(1, 50)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (3, None), (5, 4), (4, 5)], "u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {100 + i: 100 for i in range(1, 50)} | {5: 4}
    assert connected_components(edges.where(F.lit(False))).count() == 0
