"""A small hand-made hospital export and the documents it must give.

All names and values are made up for the tests.  Rows are positional, in
the declared column order of each table.
"""

from __future__ import annotations

import copy
import datetime as dt
import os

from nestforge.plans import clinical as C


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def day(text):
    return None if text is None else dt.date.fromisoformat(text)


INPUT = {
    "patients": [
        [1, day("1980-02-29"), True, "F", "alive"],
        [2, None, False, "M", "deceased"],
    ],
    "admission": [
        [10, 1, ts("2024-01-01T08:00:00"), ts("2024-01-05T12:00:00"), "emergency", "public", "single", "home"],
        [11, 1, ts("2024-03-01T09:00:00"), None, "elective", "private", None, "clinic"],
        [12, 99, ts("2024-02-01T00:00:00"), None, "emergency", "public", None, "home"],
    ],
    "icu_stays": [
        [100, 10, ts("2024-01-01T10:00:00"), ts("2024-01-02T10:00:00"), "MICU", "SICU", 1, 2],
        [101, 10, ts("2024-01-03T10:00:00"), None, "SICU", None, 2, None],
        [102, 12, ts("2024-02-01T01:00:00"), None, "MICU", None, 1, None],
    ],
    "note_events": [
        [200, 10, 100, "a1", "nursing", ts("2024-01-01T11:00:00.250"), False, "stable"],
        [201, 10, None, "a2", "discharge", ts("2024-01-05T11:00:00"), True, ""],
        [202, None, None, "a3", "radiology", None, False, "no admission"],
    ],
    "diagnosis_icd": [
        [300, 10, "A1", 10, ts("2024-01-01T09:00:00"), True, 2],
        [301, 10, "ZZ", 9, None, None, 1],
        [302, 77, "A1", 9, None, False, 1],
    ],
    "d_diagnosis_icd": [
        ["A1", 9, "Old title", day("1979-01-01"), day("2015-09-30")],
        ["A1", 10, "New title", day("2015-10-01"), None],
    ],
}

ICU_100 = {"icuStayId": 100, "icuInTime": ts("2024-01-01T10:00:00"), "icuOutTime": ts("2024-01-02T10:00:00"),
           "firstCareUnit": "MICU", "lastCareUnit": "SICU", "firstWardId": 1, "lastWardId": 2}
ICU_101 = {"icuStayId": 101, "icuInTime": ts("2024-01-03T10:00:00"), "icuOutTime": None,
           "firstCareUnit": "SICU", "lastCareUnit": None, "firstWardId": 2, "lastWardId": None}
NOTE_200 = {"noteId": 200, "icuStayId": 100, "author": "a1", "noteType": "nursing",
            "noteTime": ts("2024-01-01T11:00:00.250"), "hasError": False, "noteText": "stable"}
NOTE_201 = {"noteId": 201, "icuStayId": None, "author": "a2", "noteType": "discharge",
            "noteTime": ts("2024-01-05T11:00:00"), "hasError": True, "noteText": ""}
DIAG_300 = {"diagnosisId": 300, "icdCode": "A1", "icdVersion": 10, "assignedTime": ts("2024-01-01T09:00:00"),
            "presentOnAdmission": True, "sequence": 2}
DIAG_301 = {"diagnosisId": 301, "icdCode": "ZZ", "icdVersion": 9, "assignedTime": None,
            "presentOnAdmission": None, "sequence": 1}

EXPECTED_PATIENTS = [
    {"patientId": 1, "dateOfBirth": "1980-02-29", "dobPrivacy": True, "gender": "F", "lifeStatus": "alive",
     "admissions": [
         {"admissionId": 10, "admitTime": ts("2024-01-01T08:00:00"), "dischargeTime": ts("2024-01-05T12:00:00"),
          "visitType": "emergency", "insurancePlan": "public", "maritalStatus": "single", "arrivalSource": "home",
          "icuStays": [ICU_100, ICU_101], "notes": [NOTE_200, NOTE_201], "diagnoses": [DIAG_300, DIAG_301]},
         {"admissionId": 11, "admitTime": ts("2024-03-01T09:00:00"), "dischargeTime": None,
          "visitType": "elective", "insurancePlan": "private", "maritalStatus": None, "arrivalSource": "clinic",
          "icuStays": [], "notes": [], "diagnoses": []}]},
    {"patientId": 2, "dateOfBirth": None, "dobPrivacy": False, "gender": "M", "lifeStatus": "deceased",
     "admissions": []},
]
EXPECTED_DICTIONARY = [
    {"icdCode": "A1", "icdVersion": 9, "longTitle": "Old title", "validFrom": "1979-01-01", "validTo": "2015-09-30"},
    {"icdCode": "A1", "icdVersion": 10, "longTitle": "New title", "validFrom": "2015-10-01", "validTo": None},
]


def tables(changes=None) -> dict[str, list]:
    out = copy.deepcopy(INPUT)
    for name, fn in (changes or {}).items():
        out[name] = fn(out[name])
    return out


def frames(spark, rows: dict[str, list] | None = None, drop: dict[str, list[str]] | None = None):
    """DataFrames of the tables (declared schema), with columns dropped."""
    rows = rows or tables()
    out = {}
    for t in C.SOURCE_TABLES:
        df = spark.createDataFrame(rows[t.name], t.ddl)
        for col in (drop or {}).get(t.name, []):
            df = df.drop(col)
        out[t.name] = df
    return out


def write_folder(spark, folder: str, rows=None, drop=None) -> str:
    """The tables as ``<folder>/<table>.parquet``."""
    for name, df in frames(spark, rows, drop).items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def as_plain(rows) -> list[dict]:
    return [r.asDict(recursive=True) for r in rows]
