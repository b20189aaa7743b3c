"""Runnable jobs: each takes a session and the folder holding the source
tables (one ``<table>.parquet`` each) and returns a DataFrame.

Jobs that take a parameter (an id, a code, a time range) choose a default
from the data by a stated rule when none is given, so every job runs on
whatever tables it is pointed at.  Jobs that write put their output in a
fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestforge.functions.columns import iso_date, optional_column
from nestforge.operators.checks import (
    identifier_duplicates,
    key_duplicates,
    require_unique,
    row_counts,
    unmatched_codes,
)
from nestforge.operators.lookup import sort_index
from nestforge.operators.nesting import Child, group_rows, nest
from nestforge.operators.projection import field_columns, project
from nestforge.plans import clinical as C
from nestforge.plans import migrate as M
from nestforge.plans import patients as P
from nestforge.plans import refresh as R
from nestforge.plans.split import split_documents
from nestforge.session import run_dir
from nestforge.sinks.collections import new_version, read_collection, replace_collection
from nestforge.sinks.export import write_json_lines
from nestforge.sources.tables import read_table, schema_report

# Default parameters for the lookup jobs.
ADMIT_RANGE = (dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1))
NOTE_RANGE = (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 8))
COHORT_RANGE = (dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1))
#: So low that ordinary exports hold documents to split; stores take 16 MiB.
SPLIT_LIMIT = 20_000


def _frames(spark: SparkSession, folder: str, tables=C.DOCUMENT_TABLES) -> dict[str, DataFrame]:
    return C.read_sources(spark, folder, tables)


# -------------------------------------------------------- default parameters


def smallest_patient_id(frames: dict[str, DataFrame]) -> int:
    """The smallest patient id."""
    return frames["patients"].agg(F.min("patient_id")).first()[0]


def smallest_admission_id(frames: dict[str, DataFrame]) -> int:
    return frames["admission"].agg(F.min("admission_id")).first()[0]


def most_used_code(frames: dict[str, DataFrame]) -> str:
    """The diagnosis code held by the most diagnosis rows (ties: smallest)."""
    d = frames["diagnosis_icd"].where(F.col("icd_code").isNotNull())
    row = d.groupBy("icd_code").count().orderBy(F.desc("count"), "icd_code").first()
    return row["icd_code"] if row else ""


def smallest_patient_with_diagnoses(frames: dict[str, DataFrame]) -> int:
    """The smallest patient id whose document holds a diagnosis."""
    rows = P.unnest_children(frames, "diagnosis_icd")
    v = rows.agg(F.min("patientId")).first()[0]
    return v if v is not None else smallest_patient_id(frames)


# -------------------------------------------------------------- source side


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts(_frames(spark, folder, C.SOURCE_TABLES))


def validate_source_schemas(spark: SparkSession, folder: str) -> DataFrame:
    import os

    raw = {t: spark.read.parquet(os.path.join(folder, f"{t.name}.parquet")) for t in C.SOURCE_TABLES}
    return schema_report(spark, raw)


def scan_table(spark: SparkSession, folder: str, table: str = "icu_stays") -> DataFrame:
    return read_table(spark, folder, C.TABLES[table])


def iso_date_job(spark: SparkSession, folder: str) -> DataFrame:
    pat = read_table(spark, folder, C.PATIENTS)
    return pat.select("patient_id", iso_date("date_of_birth").alias("date_of_birth_iso"))


def optional_column_job(spark: SparkSession, folder: str) -> DataFrame:
    import os

    raw = spark.read.parquet(os.path.join(folder, "icu_stays.parquet"))
    return raw.select(optional_column(raw, "icu_stay_id", "bigint"), optional_column(raw, "last_wardid", "int"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    frames = _frames(spark, folder)
    out = None
    for t in C.DOCUMENT_TABLES:
        d = identifier_duplicates(frames[t.name], t.identifier).select(
            F.lit(t.name).alias("table_name"), "key_value", "rows", "distinct_rows"
        )
        out = d if out is None else out.unionByName(d)
    return out


def time_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    return P.time_order_violations(_frames(spark, folder, (C.ADMISSION, C.ICU_STAYS, C.D_DIAGNOSIS_ICD)))


def note_stay_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return P.note_stay_mismatches(_frames(spark, folder, (C.NOTE_EVENTS, C.ICU_STAYS)))


def patient_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return P.patient_id_conflicts(_frames(spark, folder, (C.PATIENTS,)))


def document_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.document_size_distribution(_frames(spark, folder))


def dictionary_key_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dictionary sorted by its compound key and read it back."""
    dictionary = project(read_table(spark, folder, C.D_DIAGNOSIS_ICD), C.DICTIONARY_DOC)
    require_unique(dictionary, list(C.DICTIONARY_KEY))
    path = run_dir(spark, "dictionary_key_index")
    M.write_dictionary(dictionary, path)
    return spark.read.parquet(path)


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    d = project(read_table(spark, folder, C.D_DIAGNOSIS_ICD), C.DICTIONARY_DOC)
    return key_duplicates(d, list(C.DICTIONARY_KEY))


def unknown_diagnosis_codes(spark: SparkSession, folder: str) -> DataFrame:
    frames = _frames(spark, folder, (C.DIAGNOSIS_ICD, C.D_DIAGNOSIS_ICD))
    return unmatched_codes(frames["diagnosis_icd"], frames["d_diagnosis_icd"], ["icd_code", "icd_version"], "admission_id")


# -------------------------------------------------------------- projections


def _project_job(table, entity):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return project(read_table(spark, folder, table), entity)

    job.__doc__ = f"Every {table.name} row shaped as a {entity.table.name} (sub-)document."
    return job


project_dictionary = _project_job(C.D_DIAGNOSIS_ICD, C.DICTIONARY_DOC)
project_patient = _project_job(C.PATIENTS, C.PATIENT_DOC)
project_admission = _project_job(C.ADMISSION, C.ADMISSION_DOC)
project_icu_stay = _project_job(C.ICU_STAYS, C.ICU_STAY)
project_note = _project_job(C.NOTE_EVENTS, C.NOTE)
project_diagnosis = _project_job(C.DIAGNOSIS_ICD, C.DIAGNOSIS)


# ------------------------------------------------------------------ nesting


def group_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_rows(read_table(spark, folder, C.DIAGNOSIS_ICD), "admission_id")


def _nest_child_job(table, entity, name):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        adm = read_table(spark, folder, C.ADMISSION)
        child = read_table(spark, folder, table)
        parent = adm.select(F.col("admission_id").alias("__k"), F.col("admission_id").alias("admissionId"))
        kid = Child(child, "admission_id", F.struct(*field_columns(child, entity)), name)
        return nest(parent, "__k", [kid]).select("admissionId", name)

    job.__doc__ = f"Every admission row with its {table.name} rows as the array {name}."
    return job


nest_icu_stays = _nest_child_job(C.ICU_STAYS, C.ICU_STAY, "icuStays")
nest_notes = _nest_child_job(C.NOTE_EVENTS, C.NOTE, "notes")
nest_diagnoses = _nest_child_job(C.DIAGNOSIS_ICD, C.DIAGNOSIS, "diagnoses")


def nest_admissions(spark: SparkSession, folder: str) -> DataFrame:
    pat = read_table(spark, folder, C.PATIENTS)
    adm = read_table(spark, folder, C.ADMISSION)
    parent = pat.select(F.col("patient_id").alias("__k"), *field_columns(pat, C.PATIENT_DOC))
    kid = Child(adm, "patient_id", F.struct(*field_columns(adm, C.ADMISSION_DOC)), "admissions")
    return nest(parent, "__k", [kid]).drop("__k")


def patient_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Row form of one nested document per patients row."""
    return C.row_form(C.patient_documents(_frames(spark, folder)))


# ------------------------------------------------------------- reachability


def reachable_rows(spark: SparkSession, folder: str) -> DataFrame:
    frames = _frames(spark, folder, (C.PATIENTS, C.ADMISSION, C.DIAGNOSIS_ICD))
    return P.reachable_children(frames, "diagnosis_icd")


def orphan_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return P.orphan_admissions(_frames(spark, folder, (C.PATIENTS, C.ADMISSION)))


def _orphan_job(table):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        frames = _frames(spark, folder, (C.PATIENTS, C.ADMISSION, table))
        return P.orphan_children(frames, table.name)

    job.__doc__ = f"{table.name} rows no patient document holds, with the reason."
    return job


orphan_icu_stays = _orphan_job(C.ICU_STAYS)
orphan_notes = _orphan_job(C.NOTE_EVENTS)
orphan_diagnoses = _orphan_job(C.DIAGNOSIS_ICD)


def childless_patients(spark: SparkSession, folder: str) -> DataFrame:
    return P.childless_patients(_frames(spark, folder, (C.PATIENTS, C.ADMISSION)))


def embed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return P.embed_reconciliation(_frames(spark, folder))


# ------------------------------------------------------------ document stats


def document_element_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.document_element_counts(_frames(spark, folder))


def largest_documents(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return P.largest_documents(_frames(spark, folder), k)


def oversize_documents(spark: SparkSession, folder: str, limit: int = P.DOCUMENT_LIMIT) -> DataFrame:
    return P.oversize_documents(_frames(spark, folder), limit)


def split_oversize_documents(spark: SparkSession, folder: str, limit: int = SPLIT_LIMIT) -> DataFrame:
    """The documents in row form, those over ``limit`` bytes split into parts that fit."""
    return C.row_form(split_documents(_frames(spark, folder), limit))


def icd_code_patient_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.icd_code_counts(_frames(spark, folder), exact=True)


def icd_code_patient_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return P.icd_code_counts(_frames(spark, folder), exact=False)


def unnest_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return P.unnest_children(_frames(spark, folder), "diagnosis_icd")


def unnest_notes(spark: SparkSession, folder: str) -> DataFrame:
    return P.unnest_children(_frames(spark, folder), "note_events")


# ------------------------------------------------------------------ lookups


def find_by_patient_id(spark: SparkSession, folder: str, patient_id: int | None = None) -> DataFrame:
    frames = _frames(spark, folder)
    pid = smallest_patient_id(frames) if patient_id is None else patient_id
    return P.find_by_patient_id(frames, pid)


def find_by_admission_id(spark: SparkSession, folder: str, admission_id: int | None = None) -> DataFrame:
    frames = _frames(spark, folder)
    aid = smallest_admission_id(frames) if admission_id is None else admission_id
    return P.find_by_admission_id(frames, aid)


def find_by_admit_time(spark: SparkSession, folder: str, lo=ADMIT_RANGE[0], hi=ADMIT_RANGE[1]) -> DataFrame:
    return P.find_by_admit_time(_frames(spark, folder), lo, hi)


def find_by_icd_code(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    frames = _frames(spark, folder)
    return P.find_by_icd_code(frames, most_used_code(frames) if code is None else code)


def find_by_note_time(spark: SparkSession, folder: str, lo=NOTE_RANGE[0], hi=NOTE_RANGE[1]) -> DataFrame:
    return P.find_by_note_time(_frames(spark, folder), lo, hi)


def cohort_by_code_and_admit_time(
    spark: SparkSession, folder: str, code: str | None = None, lo=COHORT_RANGE[0], hi=COHORT_RANGE[1]
) -> DataFrame:
    frames = _frames(spark, folder)
    return P.cohort_by_code_and_admit_time(frames, most_used_code(frames) if code is None else code, lo, hi)


def patient_diagnosis_titles(spark: SparkSession, folder: str, patient_id: int | None = None) -> DataFrame:
    frames = _frames(spark, folder, C.SOURCE_TABLES)
    pid = smallest_patient_with_diagnoses(frames) if patient_id is None else patient_id
    return P.patient_diagnosis_titles(frames, pid)


def _dictionary(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _frames(spark, folder, (C.D_DIAGNOSIS_ICD,))


def find_dictionary_entry(spark: SparkSession, folder: str, code: str | None = None, version: int | None = None) -> DataFrame:
    """Default: the smallest (code, version) pair of the dictionary."""
    frames = _dictionary(spark, folder)
    if code is None:
        row = frames["d_diagnosis_icd"].orderBy("icd_code", "icd_version").select("icd_code", "icd_version").first()
        code, version = (row[0], row[1]) if row else ("", 0)
    return P.find_dictionary_entry(frames, code, version)


def find_dictionary_entries_by_code(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """Default: the smallest code present in more than one version, else the
    smallest code."""
    frames = _dictionary(spark, folder)
    if code is None:
        d = frames["d_diagnosis_icd"]
        multi = d.groupBy("icd_code").agg(F.countDistinct("icd_version").alias("v")).where("v > 1")
        row = multi.agg(F.min("icd_code")).first()
        code = row[0] if row and row[0] is not None else d.agg(F.min("icd_code")).first()[0]
    return P.find_dictionary_entry(frames, code or "")


# --------------------------------------------------------------- path index


def _path_index_job(path: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        entries = P.path_index_entries(_frames(spark, folder), path)
        target = run_dir(spark, "path_index")
        sort_index(entries).write.parquet(target)
        return spark.read.parquet(target)

    job.__doc__ = f"Build and store, sorted by value, the lookup table of path {path}."
    return job


path_index_patient_id = _path_index_job("patientId")
path_index_admission_id = _path_index_job("admissions.admissionId")
path_index_admit_time = _path_index_job("admissions.admitTime")
path_index_icd_code = _path_index_job("admissions.diagnoses.icdCode")
path_index_note_time = _path_index_job("admissions.notes.noteTime")


# ------------------------------------------------------------ writing jobs


def migrate(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return M.migrate(spark, folder, target or run_dir(spark, "migrate"))


def migrate_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The full refresh from a folder of CSV files, ``<table>.csv`` each."""
    return M.migrate_csv(spark, folder, target or run_dir(spark, "migrate"))


def migrate_rerun(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Start the full refresh again after a run that stopped; the new run's counts.

    The first run ends with both collections written, but neither indexed nor
    published.  The new run stages and publishes a complete version of its
    own, and readers never open what the stopped run left behind.
    """
    target = target or run_dir(spark, "migrate")
    M.stage_collections(_frames(spark, folder, C.SOURCE_TABLES), target, new_version())
    return M.migrate(spark, folder, target)


def later_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The patients whose documents a later export of the admissions would
    change, with the admissions added, withdrawn and changed."""
    return R.export_changes(_frames(spark, folder, (C.PATIENTS, C.ADMISSION)), read_table(spark, folder, C.ADMISSION_LATER))


def refresh_from_later_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load and index the patient documents, then bring them up to date with the
    later export of the admissions; the collection in row form."""
    target = target or run_dir(spark, "patients")
    frames = _frames(spark, folder)
    M.load_patients(spark, frames, target)
    R.refresh_admissions(spark, target, dict(frames, admission=read_table(spark, folder, C.ADMISSION_LATER)))
    return C.row_form(M.read_patients(spark, target))


def build_indexes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load both collections, then build the five path indexes on the written
    patients and verify the dictionary's compound key; entries per index."""
    _, rows = M.refresh(spark, folder, target or run_dir(spark, "migrate"))
    return spark.createDataFrame(rows, "index_name string, entries bigint")


def _indexed_job(path: str, default_predicate):
    def job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
        target = target or run_dir(spark, "patients")
        frames = _frames(spark, folder)
        M.load_patients(spark, frames, target, (path,))
        predicate = default_predicate(frames)
        return M.find_indexed(spark, target, path, predicate)

    job.__doc__ = f"Documents found through the stored {path} index."
    return job


find_by_icd_code_indexed = _indexed_job(
    "admissions.diagnoses.icdCode", lambda fr: (lambda v, c=most_used_code(fr): v == F.lit(c))
)
find_by_admit_time_indexed = _indexed_job(
    "admissions.admitTime", lambda fr: (lambda v: (v >= F.lit(ADMIT_RANGE[0])) & (v < F.lit(ADMIT_RANGE[1])))
)
find_by_note_time_indexed = _indexed_job(
    "admissions.notes.noteTime", lambda fr: (lambda v: (v >= F.lit(NOTE_RANGE[0])) & (v < F.lit(NOTE_RANGE[1])))
)


def cohort_by_code_and_admit_time_indexed(
    spark: SparkSession, folder: str, code: str | None = None, lo=COHORT_RANGE[0], hi=COHORT_RANGE[1], target: str | None = None
) -> DataFrame:
    """:func:`cohort_by_code_and_admit_time` through a stored index of the codes
    and start times that meet in one admission."""
    target, frames = target or run_dir(spark, "patients"), _frames(spark, folder)
    M.load_patients(spark, frames, target, (M.COHORT_PATH,))
    code = most_used_code(frames) if code is None else code
    return M.find_indexed(spark, target, M.COHORT_PATH, lambda v: (
        (v["icdCode"] == F.lit(code)) & (v["admitTime"] >= F.lit(lo)) & (v["admitTime"] < F.lit(hi))))


def replace_collection_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace a collection with the patient documents; the target read back."""
    target = target or run_dir(spark, "collection")
    replace_collection(C.patient_documents(_frames(spark, folder)), target, cluster_by="patientId")
    return C.row_form(read_collection(spark, target))


def write_documents_jsonl(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or run_dir(spark, "jsonl")
    write_json_lines(C.patient_documents(_frames(spark, folder)), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def written_count(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or run_dir(spark, "collection")
    frames = _frames(spark, folder)
    n = M.write_patient_documents(C.patient_documents(frames), target, frames["patients"].count())
    return spark.createDataFrame([("patients", n)], "collection string, documents bigint")


def diagnosis_dictionary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check the dictionary key, then replace the dictionary collection."""
    target = target or run_dir(spark, "dictionary")
    docs = C.dictionary_documents(_dictionary(spark, folder))
    require_unique(docs, list(C.DICTIONARY_KEY))
    replace_collection(docs, target)
    return read_collection(spark, target)


def documents_roundtrip_check(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    frames = _frames(spark, folder)
    target = target or run_dir(spark, "collection")
    replace_collection(C.patient_documents(frames), target, cluster_by="patientId")
    return M.roundtrip_check(spark, frames, read_collection(spark, target))


# ---------------------------------------------------------------- streaming


def stream_nest_notes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream note_events in, then give every admission row the array of all
    its notes that have arrived."""
    import os

    from nestforge.streaming import documents as S

    root = root or run_dir(spark, "stream_notes")
    notes = S.table_stream(spark, os.path.join(folder, "note_events.parquet"), C.NOTE_EVENTS)
    S.stream_notes(notes, f"{root}/notes", f"{root}/checkpoint").awaitTermination()
    adm = read_table(spark, folder, C.ADMISSION)
    return S.admissions_with_notes(adm, S.landed_notes(spark, f"{root}/notes"))


def stream_patient_documents(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream all five tables in and maintain the patient documents; the
    maintained collection in row form."""
    import os

    from nestforge.streaming import documents as S

    root = root or run_dir(spark, "stream_documents")
    streams = {
        t.name: S.table_stream(spark, os.path.join(folder, f"{t.name}.parquet"), t) for t in C.DOCUMENT_TABLES
    }
    S.stream_patient_documents(streams, root, f"{root}/checkpoint").awaitTermination()
    return C.row_form(S.current_documents(spark, root))
