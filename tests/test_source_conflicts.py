"""Checks of source rows before a load, on rows with worked-out answers."""

import datetime as dt

import pytest
from nestforge.operators.lookup import index_entries, path_schema
from nestforge.plans import jobs
from nestforge.plans import patients as P

from .conftest import data_dir


def test_notes_of_another_admissions_stay(spark):
    notes = spark.createDataFrame(
        [(1, 10, 5), (2, 11, 5), (2, 11, 5), (3, None, 5), (4, 11, None), (5, 11, 99), (6, 10, 7)],
        "note_id long, admission_id long, icu_stay_id long")
    stays = spark.createDataFrame([(5, 10), (5, 9), (5, 9), (7, None)], "icu_stay_id long, admission_id long")
    got = P.note_stay_mismatches({"note_events": notes, "icu_stays": stays}).collect()
    assert sorted(map(tuple, got)) == [(2, 11, 5, [9, 10]), (2, 11, 5, [9, 10]), (6, 10, 7, [])]


def test_versions_of_conflicting_patients(spark):
    day = dt.date(1980, 1, 1)
    rows = [(1, day, True, "F", "alive"), (1, day, True, "F", "alive"), (1, day, True, None, "alive "), (2, day, None, "M", "alive"),
            (2, day, None, "M", "alive"), (3, None, None, "M", "alive"), (3, day, None, "M", "alive"), (None, day, True, "F", "a"), (None, day, True, "F", "b")]
    patients = spark.createDataFrame(rows, "patient_id long, date_of_birth date, dob_privacy boolean, gender string, life_status string")
    got = {(r["patient_id"], r["gender"], r["date_of_birth"]): (r["rows"], r["differing_fields"]) for r in P.patient_id_conflicts({"patients": patients}).collect()}
    assert got == {(1, "F", day): (2, ["gender", "life_status"]), (1, None, day): (1, ["gender", "life_status"]),
                   (3, "M", None): (1, ["date_of_birth"]), (3, "M", day): (1, ["date_of_birth"])}


def test_size_classes_cover_all_documents(spark):
    folder = data_dir("sf0.001")
    got = jobs.document_size_distribution(spark, folder).collect()
    assert sum(r["documents"] for r in got) == spark.read.parquet(f"{folder}/patients.parquet").count()
    for r in got:
        assert r["min_bytes"] & (r["min_bytes"] - 1) == 0 and r["min_bytes"] <= r["largest_bytes"] < 2 * r["min_bytes"]


@pytest.mark.parametrize("path", ["admissions.notes.noteTime", "patientId"])
def test_index_reads_only_the_path(spark, scratch, path):
    schema = "patientId long, gender string, admissions array<struct<admissionId: long, notes: array<struct<noteTime: timestamp_ntz, noteText: string>>>>"
    spark.createDataFrame([(1, "F", [(2, [(dt.datetime(2020, 1, 1), "text")])])], schema).write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    read = spark.read.schema(path_schema(stored.schema, path)).parquet(f"{scratch}/docs")
    entries = index_entries(read, path)
    assert "noteText" not in entries._jdf.queryExecution().toString() and entries.count() == 1
