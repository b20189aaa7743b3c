"""Splitting oversize documents loses nothing and keeps every promise on sizes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nestforge.plans import clinical as C
from nestforge.plans import patients as P
from nestforge.plans.split import split_documents
from nestforge.sinks.export import json_size
from tests import golden as G
from tests.compare import plain, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("limit", [20_000, 3000])
def test_parts_hold_every_admission_once(spark, limit):
    frames = C.read_sources(spark, data_dir("odd"), C.DOCUMENT_TABLES)
    stored = C.patient_documents(frames)
    root = C.PATIENT_DOC.field_names
    measured = split_documents(frames, limit).withColumn("measured", json_size(*[F.col(c) for c in stored.columns])).collect()
    whole = stored.withColumn("size_bytes", json_size(*[F.col(c) for c in stored.columns])).collect()

    assert all(r["size_bytes"] == r["measured"] and r["fits"] == (r["measured"] <= limit) for r in measured)
    assert all(r["fits"] or len(r["admissions"]) <= 1 for r in measured)
    # Per root: the documents it had, and the admissions of all its parts.
    heads, admissions, parts = Counter(), Counter(), {}
    for r in measured:
        key = tuple(r[c] for c in root)
        heads[key] += r["part"] == 1
        admissions.update((key, plain(a)) for a in r["admissions"])
        parts.setdefault(key, Counter())[r["part"]] += 1
        assert 1 <= r["part"] <= r["parts"]
        if r["parts"] == 1:
            continue
        assert not r["fits"] or r["admissions"]
    assert heads == Counter(tuple(r[c] for c in root) for r in whole)
    assert admissions == Counter((tuple(r[c] for c in root), plain(a)) for r in whole for a in r["admissions"])
    most = {tuple(r[c] for c in root): r["size_bytes"] for r in whole}
    for key, numbers in parts.items():
        assert sorted(numbers) == list(range(1, len(numbers) + 1)) and len(set(numbers.values())) == 1
        assert len(numbers) <= 1 + 3 * most[key] / limit
        assert len(numbers) == 1 or most[key] > limit
    assert any(len(n) > 2 for n in parts.values())


def test_documents_within_the_limit_stay_whole(spark):
    frames = G.frames(spark)
    whole = split_documents(frames)
    assert {(r["part"], r["parts"], r["fits"]) for r in whole.collect()} == {(1, 1, True)}
    assert rows_of_spark(whole.select(*C.PATIENT_DOC.field_names, "admissions")) == rows_of_spark(C.patient_documents(frames))


def test_root_fields_decide_per_document(spark):
    """Two rows of one patient id, of which only the longer one is over the limit."""
    rows = G.tables({"patients": lambda r: [r[0], r[0][:4] + ["alive" + "x" * 40]]})
    frames = G.frames(spark, rows)
    sizes = sorted(r["size_bytes"] for r in P.document_sizes(frames).collect())
    got = sorted((r["lifeStatus"], r["part"], r["parts"], len(r["admissions"]), r["fits"]) for r in split_documents(frames, sizes[0]).collect())
    assert got[0] == ("alive", 1, 1, 2, True)
    assert [g[1:] for g in got[1:]] == [(1, 2, 1, True), (2, 2, 1, True)]


def test_a_limit_below_the_root_fields(spark):
    got = split_documents(G.frames(spark), 10).collect()
    assert sorted((r["patientId"], r["part"], r["parts"], len(r["admissions"]), r["fits"]) for r in got) == [
        (1, 1, 2, 1, False), (1, 2, 2, 1, False), (2, 1, 1, 0, False)]
