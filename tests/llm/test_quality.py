"""The quality classifier: held-out accuracy, calibration and odd rows."""

import random
import zlib

import numpy as np

from nestforge.llm import quality, queries


def prose(rng):
    return ". ".join(" ".join("".join(rng.choices("aeioustrn", k=rng.randrange(2, 9))) for _ in range(12)).capitalize() for _ in range(rng.randrange(1, 20)))


def junk(rng):
    text = prose(rng)
    return rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), " ".join(w for w in text.split() for _ in range(2))])


def made_up(n, seed):
    """Texts made up for the test: three of four are prose (label 1)."""
    rng = random.Random(seed)
    return [(i, (prose if i % 4 else junk)(rng), int(i % 4 > 0)) for i in range(n)]


def test_held_out_texts_get_calibrated_scores(spark, scratch):
    rows = made_up(1200, 1)
    odd = [(5000, None), (5001, ""), (5002, "x" * 3_000_000), (5003, rows[0][1])]
    spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(i, t, "s") for i, t in odd], "doc_id long, text string, label string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    got = {r["doc_id"]: r for r in queries.document_quality(spark, scratch).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for i, r in got.items())
    unseen = [(got[i]["predicted"], y) for i, _, y in rows if got[i]["held_out"]]
    assert len(unseen) > 150 and np.mean([p == y for p, y in unseen]) > 0.97
    assert got[5003]["score"] == got[0]["score"]


def test_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, label int")
    assert [tuple(r) for r in quality.score_quality(documents, labels).collect()] == [(1, 0.5)] * 2
    assert quality.score_quality(documents.limit(0), labels).count() == 0


def test_isotonic_shares():
    count, positive = np.array([4, 0, 4, 2, 0, 5]), np.array([1, 0, 3, 0, 0, 5])
    shares = quality.isotonic(positive, count)
    assert np.allclose(shares[[0, 2, 3, 5]], [0.25, 0.5, 0.5, 1])
    assert (np.diff(shares) >= 0).all()


def test_statistics_cover_the_whole_text(monkeypatch):
    text = ("One two, three.\n" * 50 + "SHOUT!! " * 50).encode()
    whole = quality.statistics(text)
    monkeypatch.setattr(quality, "PIECE_BYTES", 64)
    assert np.allclose(quality.statistics(text)[: len(quality.CLASSES)], whole[: len(quality.CLASSES)])
    assert quality.statistics(None) == quality.statistics(b"")
