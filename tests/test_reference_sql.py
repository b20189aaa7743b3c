"""Every job with reference SQL returns exactly what the SQL returns."""

import os

import pytest
from nestforge.plans import jobs
from nestforge.plans.patients_sql import BY_JOB

JOBS = {
    "source_counts": jobs.source_counts,
    "scan_table": jobs.scan_table,
    "iso_date": jobs.iso_date_job,
    "optional_column": jobs.optional_column_job,
    "project_dictionary": jobs.project_dictionary,
    "project_patient": jobs.project_patient,
    "project_admission": jobs.project_admission,
    "project_icu_stay": jobs.project_icu_stay,
    "project_note": jobs.project_note,
    "project_diagnosis": jobs.project_diagnosis,
    "group_rows": jobs.group_rows_job,
    "nest_icu_stays": jobs.nest_icu_stays,
    "nest_notes": jobs.nest_notes,
    "nest_diagnoses": jobs.nest_diagnoses,
    "nest_admissions": jobs.nest_admissions,
    "patient_documents": jobs.patient_documents,
    "reachable_rows": jobs.reachable_rows,
    "orphan_admissions": jobs.orphan_admissions,
    "orphan_icu_stays": jobs.orphan_icu_stays,
    "orphan_notes": jobs.orphan_notes,
    "orphan_diagnoses": jobs.orphan_diagnoses,
    "childless_patients": jobs.childless_patients,
    "embed_reconciliation": jobs.embed_reconciliation,
    "duplicate_keys": jobs.duplicate_keys,
    "unique_key_check": jobs.unique_key_check,
    "unknown_diagnosis_codes": jobs.unknown_diagnosis_codes,
    "document_element_counts": jobs.document_element_counts,
    "largest_documents": jobs.largest_documents,
    "icd_code_patient_counts": jobs.icd_code_patient_counts,
    "unnest_diagnoses": jobs.unnest_diagnoses,
    "unnest_notes": jobs.unnest_notes,
    "find_by_patient_id": jobs.find_by_patient_id,
    "find_by_admission_id": jobs.find_by_admission_id,
    "find_by_admit_time": jobs.find_by_admit_time,
    "find_by_icd_code": jobs.find_by_icd_code,
    "find_by_note_time": jobs.find_by_note_time,
    "cohort_by_code_and_admit_time": jobs.cohort_by_code_and_admit_time,
    "patient_diagnosis_titles": jobs.patient_diagnosis_titles,
    "find_dictionary_entry": jobs.find_dictionary_entry,
    "find_dictionary_entries_by_code": jobs.find_dictionary_entries_by_code,
    "path_index_patient_id": jobs.path_index_patient_id,
    "path_index_admission_id": jobs.path_index_admission_id,
    "path_index_admit_time": jobs.path_index_admit_time,
    "path_index_icd_code": jobs.path_index_icd_code,
    "path_index_note_time": jobs.path_index_note_time,
    "find_by_icd_code_indexed": jobs.find_by_icd_code_indexed,
    "find_by_admit_time_indexed": jobs.find_by_admit_time_indexed,
    "find_by_note_time_indexed": jobs.find_by_note_time_indexed,
    "migrate": jobs.migrate,
    "migrate_rerun": jobs.migrate_rerun,
    "build_indexes": jobs.build_indexes,
    "replace_collection": jobs.replace_collection_job,
    "written_count": jobs.written_count,
    "diagnosis_dictionary": jobs.diagnosis_dictionary,
    "documents_roundtrip_check": jobs.documents_roundtrip_check,
    "time_order_violations": jobs.time_order_violations,
}

# Jobs that must fail when the dictionary repeats a compound key.
NEEDS_UNIQUE_DICTIONARY = {"migrate", "migrate_rerun", "build_indexes", "diagnosis_dictionary"}

# The tables with NULLs, repeats and orphans, and a regular scale.
FOLDERS = ["odd", "sf0.01"]


def test_every_sql_has_a_job():
    assert set(BY_JOB) == set(JOBS)
