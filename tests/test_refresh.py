"""Refreshing a stored collection from a later export equals a full rebuild."""

import os

import pytest

from nestforge.operators.changes import change_classes
from nestforge.plans import clinical as C
from nestforge.plans import refresh as R
from tests.conftest import data_dir


def exports(spark, folder):
    frames = C.read_sources(spark, folder, C.DOCUMENT_TABLES)
    return frames, dict(frames, admission=C.read_sources(spark, folder, (C.ADMISSION_LATER,))["admission_later"])


def grouped(df):
    found = {}
    for r in df.collect():
        found.setdefault(r["patient_id"], []).append(tuple(r))
    return found


def test_change_classes(spark):
    schema = "owner long, id long, value string"
    before = [(1, 10, "a"), (1, 11, "b"), (1, 12, "c"), (1, 12, "d"), (2, 20, "x"), (2, 21, "y"), (3, 30, None), (4, 40, "r"), (None, 50, "n")]
    after = [(1, 10, "a"), (1, 12, "c"), (1, 13, "e"), (2, 20, "x"), (1, 21, "y"), (3, 30, None), (4, 40, "r"), (4, 40, "r")]
    got = change_classes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "owner", "id")
    # 11 went, 12 lost one of its rows, 13 came, 21 moved from 2 to 1, 40 repeats more often.
    assert {tuple(r) for r in got.collect()} == {(1, 2, 1, 1), (2, 0, 1, 0), (4, 0, 0, 1), (None, 0, 1, 0)}


def test_preview_names_the_changed_patients(spark):
    before, after = exports(spark, data_dir("odd"))
    old, new = grouped(before["admission"]), grouped(after["admission"])
    want = set()
    for pid in {r["patient_id"] for r in before["patients"].collect()}:
        was, now = old.get(pid, []), new.get(pid, [])
        ids = {r[0] for r in was} | {r[0] for r in now}
        of = lambda rows, i: sorted(map(str, (r for r in rows if r[0] == i)))
        states = [(bool(of(was, i)), bool(of(now, i))) for i in ids if of(was, i) != of(now, i)]
        if states:
            want.add((pid, states.count((False, True)), states.count((True, False)), states.count((True, True))))
    assert {tuple(r) for r in R.export_changes(before, after["admission"]).collect()} == want
