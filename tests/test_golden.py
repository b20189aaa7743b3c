"""The hand-made export gives the documents worked out for it, and each rule
holds when the input is changed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from nestforge.operators.lookup import find_range
from nestforge.plans import clinical as C
from nestforge.sources.tables import SchemaError, apply_declared_schema
from tests import golden as G


def docs_of(spark, rows=None, drop=None):
    fr = G.frames(spark, rows, drop)
    fr = {t.name: apply_declared_schema(fr[t.name], t) for t in C.SOURCE_TABLES}
    return C.patient_documents(fr)


def by_id(docs):
    return sorted(G.as_plain(docs.collect()), key=lambda d: (d["patientId"] is None, d["patientId"]))


def test_golden_documents(spark):
    assert by_id(docs_of(spark)) == G.EXPECTED_PATIENTS


def test_golden_dictionary(spark):
    got = G.as_plain(C.dictionary_documents(G.frames(spark)).orderBy("icdVersion").collect())
    assert got == G.EXPECTED_DICTIONARY


def test_repeated_patient_gives_two_full_documents(spark):
    rows = G.tables({"patients": lambda r: r + [r[0]]})
    got = by_id(docs_of(spark, rows))
    assert len(got) == 3
    assert got[0] == got[1] == G.EXPECTED_PATIENTS[0]


def test_repeated_diagnosis_repeats_the_element(spark):
    rows = G.tables({"diagnosis_icd": lambda r: r + [r[0]]})
    doc = by_id(docs_of(spark, rows))[0]
    assert [d["diagnosisId"] for d in doc["admissions"][0]["diagnoses"]] == [300, 300, 301]


def test_null_admission_key_takes_null_keyed_notes(spark):
    extra = [None, 2, G.ts("2024-05-01T00:00:00"), None, "urgent", "public", None, "home"]
    rows = G.tables({"admission": lambda r: r + [extra]})
    doc = by_id(docs_of(spark, rows))[1]
    assert [n["noteId"] for n in doc["admissions"][0]["notes"]] == [202]


def test_null_keys_not_null_safe_match_nothing(spark):
    from nestforge.operators.nesting import nest_entity
    from nestforge.spec import Embed, Entity

    strict_adm = Entity(C.ADMISSION, C.ADMISSION_DOC.fields, tuple(
        Embed(e.entity, e.child_key, e.parent_key, e.name, null_safe=False) for e in C.ADMISSION_DOC.children))
    strict = Entity(C.PATIENTS, C.PATIENT_DOC.fields, (Embed(strict_adm, "patient_id", "patient_id", "admissions"),))
    extra = [None, 2, G.ts("2024-05-01T00:00:00"), None, "urgent", "public", None, "home"]
    rows = G.tables({"admission": lambda r: r + [extra]})
    doc = by_id(nest_entity(strict, G.frames(spark, rows)))[1]
    assert doc["admissions"][0]["notes"] == []


def test_partitioning_does_not_change_output(spark):
    fr = G.frames(spark)
    shuffled = {k: v.repartition(5).orderBy(F.rand(7)) for k, v in fr.items()}
    assert by_id(C.patient_documents(shuffled)) == G.EXPECTED_PATIENTS


@pytest.mark.parametrize("table,column,field", [("icu_stays", "last_wardid", "lastWardId"),
                                                ("patients", "date_of_birth", "dateOfBirth")])
def test_missing_optional_column_is_null(spark, table, column, field):
    got = by_id(docs_of(spark, drop={table: [column]}))
    if table == "patients":
        assert [d[field] for d in got] == [None, None]
    else:
        assert [s[field] for s in got[0]["admissions"][0]["icuStays"]] == [None, None]


@pytest.mark.parametrize("table,column", [("patients", "gender"), ("icu_stays", "admission_id")])
def test_missing_required_column_fails_naming_it(spark, table, column):
    with pytest.raises(SchemaError, match=f"{table}.*{column}"):
        docs_of(spark, drop={table: [column]})


def test_missing_required_column_fails_on_empty_table(spark):
    rows = G.tables({"icu_stays": lambda r: []})
    with pytest.raises(SchemaError, match="icu_stays.*admission_id"):
        docs_of(spark, rows, drop={"icu_stays": ["admission_id"]})


def test_unknown_column_is_ignored(spark):
    fr = G.frames(spark)
    fr["patients"] = fr["patients"].withColumn("shoe_size", F.lit(42))
    fr = {t.name: apply_declared_schema(fr[t.name], t) for t in C.SOURCE_TABLES}
    assert by_id(C.patient_documents(fr)) == G.EXPECTED_PATIENTS


def test_dates_do_not_depend_on_session_zone(spark):
    rows = G.tables({"patients": lambda r: [[1, dt.date(2011, 12, 30), False, "F", "alive"]]})
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
        assert by_id(docs_of(spark, rows))[0]["dateOfBirth"] == "2011-12-30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_admit_time_range_needs_one_admission_meeting_both_bounds(spark):
    docs = docs_of(spark)
    got = find_range(docs, "admissions.admitTime", dt.datetime(2024, 1, 15), dt.datetime(2024, 2, 15))
    assert got.count() == 0
