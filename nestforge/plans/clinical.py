"""The hospital configuration: six source tables, two document collections.

``patients`` documents hold the patient's root fields and an ``admissions``
array; each admission holds its ``icuStays``, ``notes`` and ``diagnoses``.
Notes are embedded in their admission, not in their ICU stay, and diagnoses
are neither checked against nor enriched from the code dictionary.  The
dictionary becomes the flat ``diagnosis_dictionary`` collection.

Field names are an explicit mapping: the ``careunit`` and ``wardid`` columns
become ``CareUnit`` and ``WardId`` fields, which no snake-to-camel rule gives.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestforge.operators.nesting import nest_entity
from nestforge.operators.projection import project
from nestforge.sources.tables import read_table
from nestforge.spec import Column, Embed, Entity, Field, Table

# Declared source tables: column name, Spark SQL type, required.
PATIENTS = Table(
    "patients",
    (
        Column("patient_id", "bigint"),
        Column("date_of_birth", "date", required=False),
        Column("dob_privacy", "boolean"),
        Column("gender", "string"),
        Column("life_status", "string"),
    ),
    identifier="patient_id",
)
ADMISSION = Table(
    "admission",
    (
        Column("admission_id", "bigint"),
        Column("patient_id", "bigint"),
        Column("admit_time", "timestamp_ntz"),
        Column("discharge_time", "timestamp_ntz"),
        Column("visit_type", "string"),
        Column("insurance_plan", "string"),
        Column("marital_status", "string"),
        Column("arrival_source", "string"),
    ),
    identifier="admission_id",
)
#: The admission table as a later full export hands it over.
ADMISSION_LATER = replace(ADMISSION, name="admission_later")
ICU_STAYS = Table(
    "icu_stays",
    (
        Column("icu_stay_id", "bigint", required=False),
        Column("admission_id", "bigint"),
        Column("icu_in_time", "timestamp_ntz", required=False),
        Column("icu_out_time", "timestamp_ntz", required=False),
        Column("first_careunit", "string", required=False),
        Column("last_careunit", "string", required=False),
        Column("first_wardid", "int", required=False),
        Column("last_wardid", "int", required=False),
    ),
    identifier="icu_stay_id",
)
NOTE_EVENTS = Table(
    "note_events",
    (
        Column("note_id", "bigint"),
        Column("admission_id", "bigint"),
        Column("icu_stay_id", "bigint"),
        Column("author", "string"),
        Column("note_type", "string"),
        Column("note_time", "timestamp_ntz"),
        Column("has_error", "boolean"),
        Column("note_text", "string"),
    ),
    identifier="note_id",
)
DIAGNOSIS_ICD = Table(
    "diagnosis_icd",
    (
        Column("diagnosis_id", "bigint"),
        Column("admission_id", "bigint"),
        Column("icd_code", "string"),
        Column("icd_version", "int"),
        Column("assigned_time", "timestamp_ntz"),
        Column("present_on_admission", "boolean"),
        Column("sequence", "int"),
    ),
    identifier="diagnosis_id",
)
D_DIAGNOSIS_ICD = Table(
    "d_diagnosis_icd",
    (
        Column("icd_code", "string"),
        Column("icd_version", "int"),
        Column("long_title", "string"),
        Column("valid_from", "date"),
        Column("valid_to", "date"),
    ),
)

SOURCE_TABLES = (PATIENTS, ADMISSION, ICU_STAYS, NOTE_EVENTS, DIAGNOSIS_ICD, D_DIAGNOSIS_ICD)
DOCUMENT_TABLES = (PATIENTS, ADMISSION, ICU_STAYS, NOTE_EVENTS, DIAGNOSIS_ICD)
TABLES = {t.name: t for t in SOURCE_TABLES}

# Field mappings, source column -> document field, in document order.
ICU_STAY = Entity(
    ICU_STAYS,
    (
        Field("icu_stay_id", "icuStayId"),
        Field("icu_in_time", "icuInTime"),
        Field("icu_out_time", "icuOutTime"),
        Field("first_careunit", "firstCareUnit"),
        Field("last_careunit", "lastCareUnit"),
        Field("first_wardid", "firstWardId"),
        Field("last_wardid", "lastWardId"),
    ),
)
NOTE = Entity(
    NOTE_EVENTS,
    (
        Field("note_id", "noteId"),
        Field("icu_stay_id", "icuStayId"),
        Field("author", "author"),
        Field("note_type", "noteType"),
        Field("note_time", "noteTime"),
        Field("has_error", "hasError"),
        Field("note_text", "noteText"),
    ),
)
DIAGNOSIS = Entity(
    DIAGNOSIS_ICD,
    (
        Field("diagnosis_id", "diagnosisId"),
        Field("icd_code", "icdCode"),
        Field("icd_version", "icdVersion"),
        Field("assigned_time", "assignedTime"),
        Field("present_on_admission", "presentOnAdmission"),
        Field("sequence", "sequence"),
    ),
)
ADMISSION_DOC = Entity(
    ADMISSION,
    (
        Field("admission_id", "admissionId"),
        Field("admit_time", "admitTime"),
        Field("discharge_time", "dischargeTime"),
        Field("visit_type", "visitType"),
        Field("insurance_plan", "insurancePlan"),
        Field("marital_status", "maritalStatus"),
        Field("arrival_source", "arrivalSource"),
    ),
    (
        Embed(ICU_STAY, "admission_id", "admission_id", "icuStays"),
        Embed(NOTE, "admission_id", "admission_id", "notes"),
        Embed(DIAGNOSIS, "admission_id", "admission_id", "diagnoses"),
    ),
)
PATIENT_DOC = Entity(
    PATIENTS,
    (
        Field("patient_id", "patientId"),
        Field("date_of_birth", "dateOfBirth", iso_date=True),
        Field("dob_privacy", "dobPrivacy"),
        Field("gender", "gender"),
        Field("life_status", "lifeStatus"),
    ),
    (Embed(ADMISSION_DOC, "patient_id", "patient_id", "admissions"),),
)
DICTIONARY_DOC = Entity(
    D_DIAGNOSIS_ICD,
    (
        Field("icd_code", "icdCode"),
        Field("icd_version", "icdVersion"),
        Field("long_title", "longTitle"),
        Field("valid_from", "validFrom", iso_date=True),
        Field("valid_to", "validTo", iso_date=True),
    ),
)

ADMISSION_CHILDREN = ("icuStays", "notes", "diagnoses")
DICTIONARY_KEY = ("icdCode", "icdVersion")


def read_sources(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    """The named source tables from ``folder``, each by its declared schema."""
    return {t.name: read_table(spark, folder, t) for t in tables}


def patient_documents(frames: dict[str, DataFrame], *, sort: bool = True, tasks: int | None = None) -> DataFrame:
    """Stored form: one nested document per patients row, nested in so many ``tasks``."""
    return nest_entity(PATIENT_DOC, frames, sort=sort, tasks=tasks)


def document_schema(spark: SparkSession) -> StructType:
    """Schema of stored-form patient documents (analysis only, no data read)."""
    return patient_documents({t.name: spark.createDataFrame([], t.ddl) for t in DOCUMENT_TABLES}).schema


PATIENT_DOC_WITH_ID = Entity(PATIENTS, (Field("_id", "_id"),) + PATIENT_DOC.fields, PATIENT_DOC.children)


def identified_documents(frames: dict[str, DataFrame], *, sort: bool = True) -> DataFrame:
    """Stored-form documents led by a string ``_id``.

    A document is determined by its patients row (given the other tables),
    so the id is computed on the patients rows: a hash of the row's content
    and its number among identical rows.  It is the same on every run over
    the same input, and two identical documents get two ids.  Only the
    patients table is shuffled for it.
    """
    from nestforge.sinks.docstore import occurrence_ids

    with_ids = dict(frames)
    with_ids["patients"] = occurrence_ids(frames["patients"])
    return nest_entity(PATIENT_DOC_WITH_ID, with_ids, sort=sort)


def dictionary_documents(frames: dict[str, DataFrame]) -> DataFrame:
    """One flat dictionary document per d_diagnosis_icd row."""
    return project(frames["d_diagnosis_icd"], DICTIONARY_DOC)


def _struct_of(src: SparkColumn, names: list[str], lead: list[tuple[str, SparkColumn]] = ()) -> SparkColumn:
    return F.struct(*[c.alias(n) for n, c in lead], *[src[n].alias(n) for n in names])


def _lift(name: str, fields: list[str]):
    """Lambda for ``transform`` over admissions: the admission's ``name``
    elements, each led by the admission's ``admissionId``."""

    def per_admission(a: SparkColumn) -> SparkColumn:
        return F.transform(
            a[name], lambda e: _struct_of(e, fields, [("admissionId", a["admissionId"])])
        )

    return per_admission


def row_form(docs: DataFrame, *, sort: bool = True) -> DataFrame:
    """Stored documents one level flatter, the form queries return.

    ``admissions`` keeps the admission scalars; ``icuStays``, ``notes`` and
    ``diagnoses`` list every admission's children, each tagged with its
    ``admissionId``, once per admission element that embeds it.  With
    ``sort`` the lifted arrays are sorted by their elements, so the row form
    does not depend on how repeated admissions were ordered.  Columns that are
    no part of a document follow as they are.
    """
    adm_fields = ADMISSION_DOC.field_names
    child_fields = {
        "icuStays": ICU_STAY.field_names,
        "notes": NOTE.field_names,
        "diagnoses": DIAGNOSIS.field_names,
    }
    adm = F.col("admissions")
    lead = ["_id"] if "_id" in docs.columns else []
    cols = [F.col(n) for n in lead + PATIENT_DOC.field_names]
    cols.append(F.transform(adm, lambda a: _struct_of(a, adm_fields)).alias("admissions"))
    for name, fields in child_fields.items():
        lifted = F.flatten(F.transform(adm, _lift(name, fields)))
        cols.append((F.sort_array(lifted) if sort else lifted).alias(name))
    known = {*lead, *PATIENT_DOC.field_names, "admissions"}
    return docs.select(*cols, *[c for c in docs.columns if c not in known])

