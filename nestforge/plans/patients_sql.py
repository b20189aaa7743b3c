"""Reference SQL for the jobs in :mod:`nestforge.plans.jobs`.

Each constant states, in plain SQL over the six source tables registered as
views under their own names, what one job returns with its default
parameters.  The SQL is written for DuckDB, and the test suite runs it there
and compares the results with the Spark jobs.  Array elements are listed in
sorted order (all fields, NULLs first), the order the jobs produce.
"""

from __future__ import annotations

# Field lists, source column -> document field, in document order.
_PATIENT = [("patient_id", "patientId"), ("CAST(date_of_birth AS VARCHAR)", "dateOfBirth"),
            ("dob_privacy", "dobPrivacy"), ("gender", "gender"), ("life_status", "lifeStatus")]
_ADMISSION = [("admission_id", "admissionId"), ("admit_time", "admitTime"),
              ("discharge_time", "dischargeTime"), ("visit_type", "visitType"),
              ("insurance_plan", "insurancePlan"), ("marital_status", "maritalStatus"),
              ("arrival_source", "arrivalSource")]
_ICU = [("icu_stay_id", "icuStayId"), ("icu_in_time", "icuInTime"), ("icu_out_time", "icuOutTime"),
        ("first_careunit", "firstCareUnit"), ("last_careunit", "lastCareUnit"),
        ("first_wardid", "firstWardId"), ("last_wardid", "lastWardId")]
_NOTE = [("note_id", "noteId"), ("icu_stay_id", "icuStayId"), ("author", "author"),
         ("note_type", "noteType"), ("note_time", "noteTime"), ("has_error", "hasError"),
         ("note_text", "noteText")]
_DIAGNOSIS = [("diagnosis_id", "diagnosisId"), ("icd_code", "icdCode"), ("icd_version", "icdVersion"),
              ("assigned_time", "assignedTime"), ("present_on_admission", "presentOnAdmission"),
              ("sequence", "sequence")]
_DICTIONARY = [("icd_code", "icdCode"), ("icd_version", "icdVersion"), ("long_title", "longTitle"),
               ("CAST(valid_from AS VARCHAR)", "validFrom"), ("CAST(valid_to AS VARCHAR)", "validTo")]


def _select(fields, alias: str = "") -> str:
    pre = f"{alias}." if alias else ""
    out = []
    for col, name in fields:
        expr = col.replace("(", f"({pre}", 1) if "(" in col else f"{pre}{col}"
        out.append(f'{expr} AS "{name}"')
    return ", ".join(out)


def _struct(fields, alias: str, lead: list[tuple[str, str]] = ()) -> str:
    parts = [f'"{n}" := {e}' for e, n in lead]
    parts += [f'"{name}" := {alias}.{col}' for col, name in fields]
    return "struct_pack(" + ", ".join(parts) + ")"


def _order(fields, alias: str, lead: list[str] = ()) -> str:
    keys = list(lead) + [f"{alias}.{c}" for c, _ in fields]
    return ", ".join(f"{k} NULLS FIRST" for k in keys)


def _list(fields, alias: str, lead=()) -> str:
    return f"list({_struct(fields, alias, lead)} ORDER BY {_order(fields, alias, [e for e, _ in lead])})"


def _documents(where: str = "TRUE") -> str:
    """Row form of the patient documents of the patients rows meeting ``where``."""
    lead = [("a.admission_id", "admissionId")]
    children = []
    for table, fields, name in (("icu_stays", _ICU, "icuStays"), ("note_events", _NOTE, "notes"),
                                ("diagnosis_icd", _DIAGNOSIS, "diagnoses")):
        children.append(
            f"""coalesce((SELECT {_list(fields, 'c', lead)} FROM admission a
                 JOIN {table} c ON c.admission_id IS NOT DISTINCT FROM a.admission_id
                 WHERE a.patient_id IS NOT DISTINCT FROM p.patient_id), []) AS "{name}\""""
        )
    return f"""SELECT {_select(_PATIENT, 'p')},
  coalesce((SELECT {_list(_ADMISSION, 'a')} FROM admission a
            WHERE a.patient_id IS NOT DISTINCT FROM p.patient_id), []) AS "admissions",
  {', '.join(children)}
FROM patients p WHERE {where}"""


def _table(name: str, fields) -> str:
    return f"SELECT {_select(fields)} FROM {name}"


_MOST_USED_CODE = ("(SELECT icd_code FROM diagnosis_icd WHERE icd_code IS NOT NULL "
                   "GROUP BY icd_code ORDER BY count(*) DESC, icd_code LIMIT 1)")
_ADMIT_RANGE = "TIMESTAMP '2020-01-01 00:00:00' AND a2.admit_time < TIMESTAMP '2020-02-01 00:00:00'"
_NOTE_RANGE = "TIMESTAMP '2020-01-01 00:00:00' AND n.note_time < TIMESTAMP '2020-01-08 00:00:00'"

# Admission rows reaching a patient, and child rows reaching such an admission.
_REACHED_ADMISSION = """EXISTS (SELECT 1 FROM patients p
    WHERE p.patient_id IS NOT DISTINCT FROM a.patient_id)"""


def _reaching(table: str) -> str:
    return f"""SELECT * FROM {table} c WHERE EXISTS (SELECT 1 FROM admission a
    WHERE a.admission_id IS NOT DISTINCT FROM c.admission_id AND {_REACHED_ADMISSION})"""


def _orphans(table: str) -> str:
    return f"""SELECT c.*, CASE WHEN EXISTS (SELECT 1 FROM admission a
        WHERE a.admission_id IS NOT DISTINCT FROM c.admission_id)
        THEN 'orphan_parent' ELSE 'no_parent' END AS reason
    FROM {table} c WHERE NOT EXISTS (SELECT 1 FROM admission a
        WHERE a.admission_id IS NOT DISTINCT FROM c.admission_id AND {_REACHED_ADMISSION})"""


def _unnest(table: str, fields) -> str:
    return f"""SELECT p.patient_id AS "patientId", a.admission_id AS "admissionId", {_select(fields, 'c')}
    FROM {table} c
    JOIN admission a ON a.admission_id IS NOT DISTINCT FROM c.admission_id
    JOIN patients p ON p.patient_id IS NOT DISTINCT FROM a.patient_id"""


# Per patients row: admissions, and children summed over those admissions.
_ELEMENT_COUNTS = """
WITH per_adm AS (
  SELECT a.patient_id,
    (SELECT count(*) FROM icu_stays c WHERE c.admission_id IS NOT DISTINCT FROM a.admission_id) AS i,
    (SELECT count(*) FROM note_events c WHERE c.admission_id IS NOT DISTINCT FROM a.admission_id) AS n,
    (SELECT count(*) FROM diagnosis_icd c WHERE c.admission_id IS NOT DISTINCT FROM a.admission_id) AS d
  FROM admission a)
SELECT p.patient_id AS "patientId",
  CAST((SELECT count(*) FROM per_adm x WHERE x.patient_id IS NOT DISTINCT FROM p.patient_id) AS INT) AS admissions,
  CAST(coalesce((SELECT sum(i) FROM per_adm x WHERE x.patient_id IS NOT DISTINCT FROM p.patient_id), 0) AS INT) AS icu_stays,
  CAST(coalesce((SELECT sum(n) FROM per_adm x WHERE x.patient_id IS NOT DISTINCT FROM p.patient_id), 0) AS INT) AS notes,
  CAST(coalesce((SELECT sum(d) FROM per_adm x WHERE x.patient_id IS NOT DISTINCT FROM p.patient_id), 0) AS INT) AS diagnoses
FROM patients p"""


def _path_index(value_sql: str) -> str:
    return f"""SELECT DISTINCT value, "patientId" FROM ({value_sql}) WHERE value IS NOT NULL"""


_EMBEDDED = """SELECT {col} AS value, p.patient_id AS "patientId" FROM {table} c
  JOIN admission a ON a.admission_id IS NOT DISTINCT FROM c.admission_id
  JOIN patients p ON p.patient_id IS NOT DISTINCT FROM a.patient_id"""

_ADMISSION_VALUE = """SELECT a.{col} AS value, p.patient_id AS "patientId" FROM admission a
  JOIN patients p ON p.patient_id IS NOT DISTINCT FROM a.patient_id"""

SOURCE_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("patients", "admission", "icu_stays", "note_events", "diagnosis_icd", "d_diagnosis_icd")
)
SCAN_ICU_STAYS = ("SELECT icu_stay_id, admission_id, icu_in_time, icu_out_time, first_careunit, "
                  "last_careunit, first_wardid, last_wardid FROM icu_stays")
ISO_DATE = "SELECT patient_id, CAST(date_of_birth AS VARCHAR) AS date_of_birth_iso FROM patients"
OPTIONAL_COLUMN = "SELECT icu_stay_id, last_wardid FROM icu_stays"
PROJECT_DICTIONARY = _table("d_diagnosis_icd", _DICTIONARY)
PROJECT_PATIENT = _table("patients", _PATIENT)
PROJECT_ADMISSION = _table("admission", _ADMISSION)
PROJECT_ICU_STAY = _table("icu_stays", _ICU)
PROJECT_NOTE = _table("note_events", _NOTE)
PROJECT_DIAGNOSIS = _table("diagnosis_icd", _DIAGNOSIS)

_ALL_DIAGNOSIS = [(c, c) for c, _ in _DIAGNOSIS[:1]] + [("admission_id", "admission_id")] + [
    (c, c) for c, _ in _DIAGNOSIS[1:]]
GROUP_ROWS = f"""SELECT admission_id, {_list(_ALL_DIAGNOSIS, 'd')} AS rows
FROM diagnosis_icd d GROUP BY admission_id"""


def _nest(table: str, fields, name: str) -> str:
    return f"""SELECT a.admission_id AS "admissionId",
  coalesce((SELECT {_list(fields, 'c')} FROM {table} c
            WHERE c.admission_id IS NOT DISTINCT FROM a.admission_id), []) AS "{name}"
FROM admission a"""


NEST_ICU_STAYS = _nest("icu_stays", _ICU, "icuStays")
NEST_NOTES = _nest("note_events", _NOTE, "notes")
NEST_DIAGNOSES = _nest("diagnosis_icd", _DIAGNOSIS, "diagnoses")
NEST_ADMISSIONS = f"""SELECT {_select(_PATIENT, 'p')},
  coalesce((SELECT {_list(_ADMISSION, 'a')} FROM admission a
            WHERE a.patient_id IS NOT DISTINCT FROM p.patient_id), []) AS "admissions"
FROM patients p"""
PATIENT_DOCUMENTS = _documents()

REACHABLE_ROWS = _reaching("diagnosis_icd")
ORPHAN_ADMISSIONS = f"""SELECT a.*, 'no_parent' AS reason FROM admission a WHERE NOT {_REACHED_ADMISSION}"""
ORPHAN_ICU_STAYS = _orphans("icu_stays")
ORPHAN_NOTES = _orphans("note_events")
ORPHAN_DIAGNOSES = _orphans("diagnosis_icd")
CHILDLESS_PATIENTS = """SELECT * FROM patients p WHERE NOT EXISTS (SELECT 1 FROM admission a
    WHERE a.patient_id IS NOT DISTINCT FROM p.patient_id)"""


def _reconcile(table: str, embedded: str, reached: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS input_rows,
  (SELECT count(*) FROM ({reached})) AS reachable_rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM ({reached})) AS dropped_rows,
  (SELECT count(*) FROM ({embedded})) AS embedded_elements"""


EMBED_RECONCILIATION = " UNION ALL ".join(
    [_reconcile("admission",
                "SELECT 1 FROM admission a JOIN patients p ON p.patient_id IS NOT DISTINCT FROM a.patient_id",
                f"SELECT 1 FROM admission a WHERE {_REACHED_ADMISSION}")]
    + [_reconcile(t, _EMBEDDED.format(col="1", table=t), _reaching(t))
       for t in ("icu_stays", "note_events", "diagnosis_icd")]
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS rows,
      count(DISTINCT t::VARCHAR) AS distinct_rows
    FROM {t} t WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"""
    for t, k in (("patients", "patient_id"), ("admission", "admission_id"), ("icu_stays", "icu_stay_id"),
                 ("note_events", "note_id"), ("diagnosis_icd", "diagnosis_id"))
)
UNIQUE_KEY_CHECK = """SELECT icd_code AS "icdCode", icd_version AS "icdVersion", count(*) AS occurrences
FROM d_diagnosis_icd GROUP BY icd_code, icd_version HAVING count(*) > 1"""
UNKNOWN_DIAGNOSIS_CODES = """SELECT icd_code, icd_version, count(*) AS rows,
  count(DISTINCT admission_id) AS admissions
FROM diagnosis_icd d WHERE NOT EXISTS (SELECT 1 FROM d_diagnosis_icd x
  WHERE x.icd_code = d.icd_code AND x.icd_version = d.icd_version)
GROUP BY icd_code, icd_version"""
DOCUMENT_ELEMENT_COUNTS = _ELEMENT_COUNTS
LARGEST_DOCUMENTS = f"""WITH c AS (SELECT "patientId", admissions,
    CAST(admissions + icu_stays + notes + diagnoses AS BIGINT) AS elements FROM ({_ELEMENT_COUNTS}))
SELECT * FROM c WHERE elements >= (SELECT min(elements) FROM
  (SELECT elements FROM c ORDER BY elements DESC LIMIT 100))"""
ICD_CODE_PATIENT_COUNTS = f"""SELECT value AS "icdCode", count(DISTINCT "patientId") AS patients,
  count(*) AS diagnoses FROM ({_EMBEDDED.format(col='c.icd_code', table='diagnosis_icd')})
WHERE value IS NOT NULL GROUP BY value"""
UNNEST_DIAGNOSES = _unnest("diagnosis_icd", _DIAGNOSIS)
UNNEST_NOTES = _unnest("note_events", _NOTE)

FIND_BY_PATIENT_ID = _documents("p.patient_id = (SELECT min(patient_id) FROM patients)")
FIND_BY_ADMISSION_ID = _documents("""EXISTS (SELECT 1 FROM admission a2
  WHERE a2.patient_id IS NOT DISTINCT FROM p.patient_id
    AND a2.admission_id = (SELECT min(admission_id) FROM admission))""")
FIND_BY_ADMIT_TIME = _documents(f"""EXISTS (SELECT 1 FROM admission a2
  WHERE a2.patient_id IS NOT DISTINCT FROM p.patient_id AND a2.admit_time >= {_ADMIT_RANGE})""")
FIND_BY_ICD_CODE = _documents(f"""EXISTS (SELECT 1 FROM admission a2 JOIN diagnosis_icd d
    ON d.admission_id IS NOT DISTINCT FROM a2.admission_id
  WHERE a2.patient_id IS NOT DISTINCT FROM p.patient_id AND d.icd_code = {_MOST_USED_CODE})""")
FIND_BY_NOTE_TIME = _documents(f"""EXISTS (SELECT 1 FROM admission a2 JOIN note_events n
    ON n.admission_id IS NOT DISTINCT FROM a2.admission_id
  WHERE a2.patient_id IS NOT DISTINCT FROM p.patient_id AND n.note_time >= {_NOTE_RANGE})""")
COHORT_BY_CODE_AND_ADMIT_TIME = _documents(f"""EXISTS (SELECT 1 FROM admission a2 JOIN diagnosis_icd d
    ON d.admission_id IS NOT DISTINCT FROM a2.admission_id
  WHERE a2.patient_id IS NOT DISTINCT FROM p.patient_id AND d.icd_code = {_MOST_USED_CODE}
    AND a2.admit_time >= TIMESTAMP '2019-01-01 00:00:00'
    AND a2.admit_time < TIMESTAMP '2020-01-01 00:00:00')""")
PATIENT_DIAGNOSIS_TITLES = f"""WITH u AS ({_unnest('diagnosis_icd', _DIAGNOSIS)})
SELECT u."admissionId", u."diagnosisId", u."icdCode", u."icdVersion", x.long_title AS "longTitle"
FROM u LEFT JOIN d_diagnosis_icd x ON x.icd_code = u."icdCode" AND x.icd_version = u."icdVersion"
WHERE u."patientId" = (SELECT min("patientId") FROM u)"""
FIND_DICTIONARY_ENTRY = f"""SELECT * FROM ({PROJECT_DICTIONARY}) WHERE ("icdCode", "icdVersion") =
  (SELECT (icd_code, icd_version) FROM d_diagnosis_icd ORDER BY icd_code, icd_version LIMIT 1)"""
FIND_DICTIONARY_ENTRIES_BY_CODE = f"""SELECT * FROM ({PROJECT_DICTIONARY}) WHERE "icdCode" = coalesce(
  (SELECT min(icd_code) FROM (SELECT icd_code FROM d_diagnosis_icd GROUP BY icd_code
                              HAVING count(DISTINCT icd_version) > 1)),
  (SELECT min(icd_code) FROM d_diagnosis_icd))"""

PATH_INDEX_PATIENT_ID = """SELECT DISTINCT patient_id AS value, patient_id AS "patientId"
FROM patients WHERE patient_id IS NOT NULL"""
PATH_INDEX_ADMISSION_ID = _path_index(_ADMISSION_VALUE.format(col="admission_id"))
PATH_INDEX_ADMIT_TIME = _path_index(_ADMISSION_VALUE.format(col="admit_time"))
PATH_INDEX_ICD_CODE = _path_index(_EMBEDDED.format(col="c.icd_code", table="diagnosis_icd"))
PATH_INDEX_NOTE_TIME = _path_index(_EMBEDDED.format(col="c.note_time", table="note_events"))

MIGRATE = " UNION ALL ".join(
    [f"SELECT '{t}_in' AS name, count(*) AS rows FROM {t}"
     for t in ("patients", "admission", "icu_stays", "note_events", "diagnosis_icd", "d_diagnosis_icd")]
    + ["SELECT 'patients_written', count(*) FROM patients",
       "SELECT 'diagnosis_dictionary_written', count(*) FROM d_diagnosis_icd"]
)
BUILD_INDEXES = " UNION ALL ".join(
    [f"SELECT '{name}' AS index_name, count(*) AS entries FROM ({sql})" for name, sql in (
        ("patientId", PATH_INDEX_PATIENT_ID), ("admissions.admissionId", PATH_INDEX_ADMISSION_ID),
        ("admissions.admitTime", PATH_INDEX_ADMIT_TIME), ("admissions.diagnoses.icdCode", PATH_INDEX_ICD_CODE),
        ("admissions.notes.noteTime", PATH_INDEX_NOTE_TIME))]
    + ["SELECT 'icdCode_icdVersion', count(*) FROM d_diagnosis_icd"]
)
WRITTEN_COUNT = "SELECT 'patients' AS collection, count(*) AS documents FROM patients"
DOCUMENTS_ROUNDTRIP_CHECK = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra"
    for t in ("patients", "admission", "icu_stays", "note_events", "diagnosis_icd")
)

TIME_ORDER_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in ids)})
      AS identifier, CAST({a} AS TIMESTAMP) AS starts_at, CAST({b} AS TIMESTAMP) AS ends_at
    FROM {t} WHERE {b} < {a}"""
    for t, ids, a, b in (("admission", ["admission_id"], "admit_time", "discharge_time"),
                         ("icu_stays", ["icu_stay_id"], "icu_in_time", "icu_out_time"),
                         ("d_diagnosis_icd", ["icd_code", "icd_version"], "valid_from", "valid_to"))
)

# Job name -> reference SQL.
BY_JOB = {
    "source_counts": SOURCE_COUNTS,
    "scan_table": SCAN_ICU_STAYS,
    "iso_date": ISO_DATE,
    "optional_column": OPTIONAL_COLUMN,
    "project_dictionary": PROJECT_DICTIONARY,
    "project_patient": PROJECT_PATIENT,
    "project_admission": PROJECT_ADMISSION,
    "project_icu_stay": PROJECT_ICU_STAY,
    "project_note": PROJECT_NOTE,
    "project_diagnosis": PROJECT_DIAGNOSIS,
    "group_rows": GROUP_ROWS,
    "nest_icu_stays": NEST_ICU_STAYS,
    "nest_notes": NEST_NOTES,
    "nest_diagnoses": NEST_DIAGNOSES,
    "nest_admissions": NEST_ADMISSIONS,
    "patient_documents": PATIENT_DOCUMENTS,
    "reachable_rows": REACHABLE_ROWS,
    "orphan_admissions": ORPHAN_ADMISSIONS,
    "orphan_icu_stays": ORPHAN_ICU_STAYS,
    "orphan_notes": ORPHAN_NOTES,
    "orphan_diagnoses": ORPHAN_DIAGNOSES,
    "childless_patients": CHILDLESS_PATIENTS,
    "embed_reconciliation": EMBED_RECONCILIATION,
    "duplicate_keys": DUPLICATE_KEYS,
    "unique_key_check": UNIQUE_KEY_CHECK,
    "unknown_diagnosis_codes": UNKNOWN_DIAGNOSIS_CODES,
    "document_element_counts": DOCUMENT_ELEMENT_COUNTS,
    "largest_documents": LARGEST_DOCUMENTS,
    "icd_code_patient_counts": ICD_CODE_PATIENT_COUNTS,
    "unnest_diagnoses": UNNEST_DIAGNOSES,
    "unnest_notes": UNNEST_NOTES,
    "find_by_patient_id": FIND_BY_PATIENT_ID,
    "find_by_admission_id": FIND_BY_ADMISSION_ID,
    "find_by_admit_time": FIND_BY_ADMIT_TIME,
    "find_by_icd_code": FIND_BY_ICD_CODE,
    "find_by_note_time": FIND_BY_NOTE_TIME,
    "cohort_by_code_and_admit_time": COHORT_BY_CODE_AND_ADMIT_TIME,
    "patient_diagnosis_titles": PATIENT_DIAGNOSIS_TITLES,
    "find_dictionary_entry": FIND_DICTIONARY_ENTRY,
    "find_dictionary_entries_by_code": FIND_DICTIONARY_ENTRIES_BY_CODE,
    "path_index_patient_id": PATH_INDEX_PATIENT_ID,
    "path_index_admission_id": PATH_INDEX_ADMISSION_ID,
    "path_index_admit_time": PATH_INDEX_ADMIT_TIME,
    "path_index_icd_code": PATH_INDEX_ICD_CODE,
    "path_index_note_time": PATH_INDEX_NOTE_TIME,
    "find_by_icd_code_indexed": FIND_BY_ICD_CODE,
    "find_by_admit_time_indexed": FIND_BY_ADMIT_TIME,
    "find_by_note_time_indexed": FIND_BY_NOTE_TIME,
    "migrate": MIGRATE,
    "migrate_rerun": MIGRATE,
    "build_indexes": BUILD_INDEXES,
    "replace_collection": PATIENT_DOCUMENTS,
    "written_count": WRITTEN_COUNT,
    "diagnosis_dictionary": PROJECT_DICTIONARY,
    "documents_roundtrip_check": DOCUMENTS_ROUNDTRIP_CHECK,
    "time_order_violations": TIME_ORDER_VIOLATIONS,
}
