"""Queries over the patient documents and their source tables.

Document-returning lookups first narrow the sources to the patients whose
documents match (semi joins on key columns, literals pushed to the scans),
then build only those documents.  Counts, sizes and flattened views are
computed from the flat tables with joins and aggregates that reproduce the
embedding multiplicities (see :mod:`nestforge.operators.flat`), so they
never build arrays or move note text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestforge.operators.flat import attach_parent, key_weights, weighted
from nestforge.operators.reachability import (
    not_reaching,
    orphans_with_reason,
    reaching,
)
from nestforge.plans.clinical import (
    ADMISSION_DOC,
    DIAGNOSIS,
    DICTIONARY_DOC,
    ICU_STAY,
    NOTE,
    PATIENT_DOC,
    patient_documents,
    row_form,
)
from nestforge.operators.projection import field_columns, project

CHILD_TABLES = {"icu_stays": ICU_STAY, "note_events": NOTE, "diagnosis_icd": DIAGNOSIS}
#: ICU stays, notes and diagnoses that one task nests, about.
ROWS_PER_TASK = 250_000
CHILD_ARRAYS = {"icu_stays": "icuStays", "note_events": "notes", "diagnosis_icd": "diagnoses"}


# ---------------------------------------------------------------- narrowing


def restrict_to_patients(frames: dict[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """The document sources limited to the patient ids in ``keys`` (column
    ``patient_id``; NULL matches NULL).  A document depends only on rows
    with its patient id and their children, so building documents from the
    result gives exactly the documents of those patients."""
    keys = keys.select(F.col("patient_id").alias("__pid")).distinct()
    out = dict(frames)
    pat = frames["patients"]
    out["patients"] = pat.join(keys, pat["patient_id"].eqNullSafe(keys["__pid"]), "left_semi")
    adm = frames["admission"]
    adm = adm.join(keys, adm["patient_id"].eqNullSafe(keys["__pid"]), "left_semi")
    out["admission"] = adm
    adm_keys = adm.select(F.col("admission_id").alias("__aid")).distinct()
    for t in CHILD_TABLES:
        c = frames[t]
        out[t] = c.join(adm_keys, c["admission_id"].eqNullSafe(adm_keys["__aid"]), "left_semi")
    return out


def nesting_tasks(frames: dict[str, DataFrame]) -> int | None:
    """How many tasks should nest the rows of ``frames``, if the session's number of
    shuffle partitions is too small for them; else None.

    The rows are counted, so ``frames`` should be tables as stored.
    """
    rows = None
    for t in CHILD_TABLES:
        own = frames[t].select(F.lit(1).alias("row"))
        rows = own if rows is None else rows.unionByName(own)
    wanted = math.ceil(rows.count() / ROWS_PER_TASK)
    return wanted if wanted > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def documents_of(frames: dict[str, DataFrame], keys: DataFrame) -> DataFrame:
    """Row form of the documents of the patient ids in ``keys``."""
    return row_form(patient_documents(restrict_to_patients(frames, keys), tasks=nesting_tasks(frames)))


def find_by_patient_id(frames: dict[str, DataFrame], patient_id: int) -> DataFrame:
    """Documents whose patientId equals ``patient_id`` (literal filters reach
    the patients and admission scans)."""
    narrowed = dict(frames)
    narrowed["patients"] = frames["patients"].where(F.col("patient_id") == F.lit(patient_id))
    narrowed["admission"] = frames["admission"].where(F.col("patient_id") == F.lit(patient_id))
    return documents_of(narrowed, narrowed["patients"].select("patient_id"))


def _patients_of_admissions(adm: DataFrame) -> DataFrame:
    return adm.select("patient_id")


def find_by_admission_id(frames: dict[str, DataFrame], admission_id: int) -> DataFrame:
    """Documents holding an admission with ``admission_id``."""
    adm = frames["admission"].where(F.col("admission_id") == F.lit(admission_id))
    return documents_of(frames, _patients_of_admissions(adm))


def find_by_admit_time(frames: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Documents holding an admission with ``lo <= admitTime < hi``."""
    t = F.col("admit_time")
    adm = frames["admission"].where((t >= F.lit(lo)) & (t < F.lit(hi)))
    return documents_of(frames, _patients_of_admissions(adm))


def _admissions_with(frames: dict[str, DataFrame], child: DataFrame) -> DataFrame:
    adm = frames["admission"]
    ids = child.select(F.col("admission_id").alias("__aid")).distinct()
    return adm.join(ids, adm["admission_id"].eqNullSafe(ids["__aid"]), "left_semi")


def find_by_icd_code(frames: dict[str, DataFrame], code: str) -> DataFrame:
    """Documents holding a diagnosis with exactly ``code``, any version."""
    diag = frames["diagnosis_icd"].where(F.col("icd_code") == F.lit(code))
    return documents_of(frames, _patients_of_admissions(_admissions_with(frames, diag)))


def find_by_note_time(frames: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Documents holding a note with ``lo <= noteTime < hi``."""
    t = F.col("note_time")
    notes = frames["note_events"].where((t >= F.lit(lo)) & (t < F.lit(hi)))
    return documents_of(frames, _patients_of_admissions(_admissions_with(frames, notes)))


def cohort_by_code_and_admit_time(frames: dict[str, DataFrame], code: str, lo, hi) -> DataFrame:
    """Documents with an admission that started in ``[lo, hi)`` and whose own
    diagnoses hold ``code``: both conditions meet in one admission id."""
    t = F.col("admit_time")
    adm = frames["admission"].where((t >= F.lit(lo)) & (t < F.lit(hi)))
    diag = frames["diagnosis_icd"].where(F.col("icd_code") == F.lit(code))
    ids = diag.select(F.col("admission_id").alias("__aid")).distinct()
    hit = adm.join(ids, adm["admission_id"].eqNullSafe(ids["__aid"]), "left_semi")
    return documents_of(frames, _patients_of_admissions(hit))


# ------------------------------------------------------------ reachability


def reachable_admissions(frames: dict[str, DataFrame]) -> DataFrame:
    return reaching(frames["admission"], "patient_id", frames["patients"], "patient_id")


def reachable_children(frames: dict[str, DataFrame], table: str) -> DataFrame:
    """Rows of a child table that a patient document embeds."""
    return reaching(frames[table], "admission_id", reachable_admissions(frames), "admission_id")


def orphan_admissions(frames: dict[str, DataFrame]) -> DataFrame:
    return orphans_with_reason(frames["admission"], "patient_id", frames["patients"], "patient_id")


def orphan_children(frames: dict[str, DataFrame], table: str) -> DataFrame:
    return orphans_with_reason(
        frames[table], "admission_id", frames["admission"], "admission_id",
        grand=frames["patients"], up_key="patient_id",
    )


def childless_patients(frames: dict[str, DataFrame]) -> DataFrame:
    return not_reaching(frames["patients"], "patient_id", frames["admission"], "patient_id")


# ----------------------------------------------------------- multiplicities


def patient_weights(frames: dict[str, DataFrame]) -> DataFrame:
    """Per patient id: how many patients rows (documents) hold it."""
    return key_weights(frames["patients"], "patient_id")


def admission_weights(frames: dict[str, DataFrame]) -> DataFrame:
    """Per admission id: how many admission elements embed a child with it,
    over all documents."""
    adm = weighted(frames["admission"].select("admission_id", "patient_id"), "patient_id", patient_weights(frames))
    return key_weights(adm, "admission_id", F.col("__w"))


def embed_reconciliation(frames: dict[str, DataFrame]) -> DataFrame:
    """Per child table: input rows, rows reaching a patient, rows dropped,
    and array elements across all documents."""
    pw = patient_weights(frames)
    aw = admission_weights(frames)

    def summary(name: str, rows: DataFrame, key: str, weights: DataFrame) -> DataFrame:
        w = weighted(rows.select(key), key, weights)
        return w.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("input_rows"),
            F.count(F.when(F.col("__w") > 0, 1)).alias("reachable_rows"),
            F.count(F.when(F.col("__w") == 0, 1)).alias("dropped_rows"),
            F.coalesce(F.sum("__w"), F.lit(0)).cast("bigint").alias("embedded_elements"),
        )

    out = summary("admission", frames["admission"], "patient_id", pw)
    for t in CHILD_TABLES:
        out = out.unionByName(summary(t, frames[t], "admission_id", aw))
    return out


def _child_counts_per_admission(frames: dict[str, DataFrame]) -> DataFrame:
    parts = []
    names = list(CHILD_TABLES)
    for i, t in enumerate(names):
        flags = [F.lit(1 if j == i else 0).alias(f"__n{j}") for j in range(len(names))]
        parts.append(frames[t].select(F.col("admission_id"), *flags))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("admission_id").agg(*[F.sum(f"__n{j}").alias(f"__n{j}") for j in range(len(names))])


def document_element_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Per document: admissions and the ICU stays, notes and diagnoses nested
    in them.  Only counts are shuffled: children per admission id, then
    admission rows per patient id, then one row per patients row."""
    counts = _child_counts_per_admission(frames)
    adm = frames["admission"].select("admission_id", "patient_id")
    per_adm = adm.join(counts, adm["admission_id"].eqNullSafe(counts["admission_id"]), "left").select(
        adm["patient_id"], *[F.coalesce(counts[f"__n{j}"], F.lit(0)).alias(f"__n{j}") for j in range(3)]
    )
    per_pat = per_adm.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("__a"), *[F.sum(f"__n{j}").alias(f"__n{j}") for j in range(3)]
    )
    pat = frames["patients"].select("patient_id")
    joined = pat.join(per_pat, pat["patient_id"].eqNullSafe(per_pat["patient_id"]), "left")
    return joined.select(
        pat["patient_id"].alias("patientId"),
        F.coalesce(per_pat["__a"], F.lit(0)).cast("int").alias("admissions"),
        F.coalesce(per_pat["__n0"], F.lit(0)).cast("int").alias("icu_stays"),
        F.coalesce(per_pat["__n1"], F.lit(0)).cast("int").alias("notes"),
        F.coalesce(per_pat["__n2"], F.lit(0)).cast("int").alias("diagnoses"),
    )


def largest_documents(frames: dict[str, DataFrame], k: int = 100) -> DataFrame:
    """Documents whose element count is among the ``k`` largest, ties at the
    boundary kept.  The boundary is found with a top-k (bounded by ``k``),
    then every document at or above it is kept."""
    counts = document_element_counts(frames).select(
        "patientId",
        "admissions",
        (F.col("admissions") + F.col("icu_stays") + F.col("notes") + F.col("diagnoses"))
        .cast("bigint")
        .alias("elements"),
    )
    top = counts.orderBy(F.col("elements").desc()).limit(k).agg(F.min("elements").alias("m")).first()
    if top is None or top["m"] is None:
        return counts.limit(0)
    return counts.where(F.col("elements") >= F.lit(top["m"]))


def icd_code_counts(frames: dict[str, DataFrame], exact: bool = True) -> DataFrame:
    """Per non-NULL code in the documents: distinct patient ids holding it and
    diagnosis elements carrying it (repeated documents counted each time)."""
    diag = (
        frames["diagnosis_icd"].where(F.col("icd_code").isNotNull())
        .groupBy("admission_id", "icd_code").agg(F.count(F.lit(1)).alias("__d"))
    )
    adm = frames["admission"].groupBy("admission_id", "patient_id").agg(F.count(F.lit(1)).alias("__a"))
    pw = patient_weights(frames)
    x = attach_parent(diag, "admission_id", adm, "admission_id", {"__pid": "patient_id", "__a": "__a"})
    x = x.join(pw, x["__pid"].eqNullSafe(pw["__wk"]), "inner")
    x = x.select("icd_code", "__pid", (F.col("__d") * F.col("__a") * F.col("__w")).alias("__n"))
    if not exact:
        # One sketch per code (2**14 registers, under 1 % standard error, and
        # exact for a few patients) instead of shuffling (code, patient) pairs.
        sketch = F.hll_sketch_estimate(F.hll_sketch_agg("__pid", F.lit(14)))
        return x.groupBy(F.col("icd_code").alias("icdCode")).agg(
            F.coalesce(sketch, F.lit(0)).cast("double").alias("patients_estimate"),
            F.sum("__n").cast("bigint").alias("diagnoses"),
        )
    per_pat = x.groupBy("icd_code", "__pid").agg(F.sum("__n").alias("__n"))
    return per_pat.groupBy(F.col("icd_code").alias("icdCode")).agg(
        F.count("__pid").alias("patients"), F.sum("__n").cast("bigint").alias("diagnoses")
    )


def unnest_children(frames: dict[str, DataFrame], table: str) -> DataFrame:
    """One row per embedded element of a child table, with the patientId and
    admissionId of the enclosing document and admission."""
    entity = CHILD_TABLES[table]
    child = frames[table]
    rows = child.select(F.col("admission_id").alias("__aid"), *field_columns(child, entity))
    adm = frames["admission"].select("admission_id", "patient_id")
    x = attach_parent(rows, "__aid", adm, "admission_id", {"__pid": "patient_id", "admissionId": "admission_id"})
    pat = frames["patients"].select("patient_id")
    x = attach_parent(x, "__pid", pat, "patient_id", {"patientId": "patient_id"})
    return x.select("patientId", "admissionId", *entity.field_names)


def patient_diagnosis_titles(frames: dict[str, DataFrame], patient_id: int) -> DataFrame:
    """One patient's diagnosis elements with the dictionary title of the
    exact (code, version) pair, NULL when there is none."""
    narrowed = dict(frames)
    narrowed["patients"] = frames["patients"].where(F.col("patient_id") == F.lit(patient_id))
    narrowed["admission"] = frames["admission"].where(F.col("patient_id") == F.lit(patient_id))
    diag = unnest_children(narrowed, "diagnosis_icd")
    d = frames["d_diagnosis_icd"].select("icd_code", "icd_version", "long_title")
    cond = (diag["icdCode"] == d["icd_code"]) & (diag["icdVersion"] == d["icd_version"])
    return diag.join(d, cond, "left").select(
        "admissionId", "diagnosisId", "icdCode", "icdVersion", F.col("long_title").alias("longTitle")
    )


# --------------------------------------------------------------- path index

PATHS = {
    "patientId": None,
    "admissions.admissionId": ("admission", "admission_id"),
    "admissions.admitTime": ("admission", "admit_time"),
    "admissions.diagnoses.icdCode": ("diagnosis_icd", "icd_code"),
    "admissions.notes.noteTime": ("note_events", "note_time"),
}


def path_index_entries(frames: dict[str, DataFrame], path: str) -> DataFrame:
    """Distinct ``(value, patientId)`` pairs for a document path, computed from
    the flat tables: distinct pairs are taken before each join, so a value
    held many times reaches the joins once per parent key."""
    pat = frames["patients"].select("patient_id").distinct()
    if PATHS[path] is None:
        return pat.where(F.col("patient_id").isNotNull()).select(
            F.col("patient_id").alias("value"), F.col("patient_id").alias("patientId")
        )
    table, column = PATHS[path]
    adm = frames["admission"].select("admission_id", "patient_id").distinct()
    if table == "admission":
        pairs = frames["admission"].where(F.col(column).isNotNull()).select(
            F.col(column).alias("value"), F.col("patient_id").alias("__pid")).distinct()
    else:
        vals = frames[table].where(F.col(column).isNotNull()).select(
            F.col(column).alias("value"), "admission_id").distinct()
        pairs = attach_parent(vals, "admission_id", adm, "admission_id", {"__pid": "patient_id"})
        pairs = pairs.select("value", "__pid").distinct()
    out = attach_parent(pairs, "__pid", pat, "patient_id", {"patientId": "patient_id"})
    return out.select("value", "patientId").distinct()


def dictionary_documents(frames: dict[str, DataFrame]) -> DataFrame:
    return project(frames["d_diagnosis_icd"], DICTIONARY_DOC)


def find_dictionary_entry(frames: dict[str, DataFrame], code: str, version: int | None = None) -> DataFrame:
    """Dictionary documents with exactly ``code`` (and ``version`` if given)."""
    docs = dictionary_documents(frames)
    cond = F.col("icdCode") == F.lit(code)
    if version is not None:
        cond = cond & (F.col("icdVersion") == F.lit(version))
    return docs.where(cond)


# ----------------------------------------------------------- document size


def _array_size(total: Column, count: Column) -> Column:
    """Bytes of a JSON array whose elements total ``total`` bytes."""
    return F.lit(2) + total + F.greatest(count - 1, F.lit(0))


def admission_sizes(frames: dict[str, DataFrame]) -> DataFrame:
    """The admission rows with ``element_bytes``, the UTF-8 length of each one's
    element in its patient's document as compact JSON, children included.

    JSON size is additive: an object is its fields' text plus punctuation,
    an array its elements plus brackets and commas.  So each row's own JSON
    is measured where it lies, and only sums and counts are shuffled.  No array
    is built and no text leaves its scan task.
    """
    from nestforge.sinks.export import json_size

    names = list(CHILD_TABLES)
    parts = []
    for i, t in enumerate(names):
        df = frames[t]
        size = json_size(*field_columns(df, CHILD_TABLES[t]))
        cols = []
        for j in range(len(names)):
            cols.append((size if j == i else F.lit(0).cast("bigint")).alias(f"__s{j}"))
            cols.append(F.lit(1 if j == i else 0).alias(f"__n{j}"))
        parts.append(df.select("admission_id", *cols))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    aggs = []
    for j in range(len(names)):
        aggs += [F.sum(f"__s{j}").alias(f"__s{j}"), F.sum(f"__n{j}").alias(f"__n{j}")]
    per_id = u.groupBy("admission_id").agg(*aggs)

    adm = frames["admission"]
    own = json_size(*field_columns(adm, ADMISSION_DOC)) - F.lit(1)
    a = adm.select(*adm.columns, own.alias("__own"))
    j = a.join(per_id, a["admission_id"].eqNullSafe(per_id["admission_id"]), "left")
    elem = F.col("__own") + F.lit(1)
    for k, t in enumerate(names):
        label = len(f',"{CHILD_ARRAYS[t]}":')
        s = F.coalesce(per_id[f"__s{k}"], F.lit(0))
        n = F.coalesce(per_id[f"__n{k}"], F.lit(0))
        elem = elem + F.lit(label) + _array_size(s, n)
    return j.select(*[a[c] for c in adm.columns], elem.alias("element_bytes"))


def document_sizes(frames: dict[str, DataFrame]) -> DataFrame:
    """Per document: ``patientId``, ``admissions`` and ``size_bytes``, the UTF-8
    length of the document as compact JSON.

    Sizes are summed from those of the rows (see :func:`admission_sizes`),
    whatever the size of a patient's record.
    """
    from nestforge.sinks.export import json_size

    per_pat = admission_sizes(frames).groupBy("patient_id").agg(
        F.sum("element_bytes").alias("__sa"), F.count(F.lit(1)).alias("__na")
    )

    pat = frames["patients"]
    root = json_size(*field_columns(pat, PATIENT_DOC)) - F.lit(1)
    p = pat.select(F.col("patient_id").alias("__pid"), root.alias("__root"))
    jp = p.join(per_pat, p["__pid"].eqNullSafe(per_pat["patient_id"]), "left")
    sa = F.coalesce(F.col("__sa"), F.lit(0))
    na = F.coalesce(F.col("__na"), F.lit(0))
    size = F.col("__root") + F.lit(len(',"admissions":')) + _array_size(sa, na) + F.lit(1)
    return jp.select(
        F.col("__pid").alias("patientId"),
        na.cast("int").alias("admissions"),
        size.cast("bigint").alias("size_bytes"),
    )


DOCUMENT_LIMIT = 16 * 1024 * 1024


def oversize_documents(frames: dict[str, DataFrame], limit: int = DOCUMENT_LIMIT) -> DataFrame:
    """Documents whose compact JSON exceeds ``limit`` bytes."""
    return document_sizes(frames).where(F.col("size_bytes") > F.lit(limit))


def document_size_distribution(frames: dict[str, DataFrame]) -> DataFrame:
    """Documents per size class, each class running from a power of two to the
    next, with the largest document of the class (the smallest id if tied)."""
    sized = document_sizes(frames).withColumn(
        "min_bytes", F.expr("shiftleft(1L, length(bin(size_bytes)) - 1)"))
    largest = F.max(F.struct("size_bytes", (-F.col("patientId")).alias("minus_id")))
    return sized.groupBy("min_bytes").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size_bytes").cast("bigint").alias("total_bytes"), largest.alias("top")
    ).select("min_bytes", "documents", "total_bytes", F.col("top.size_bytes").alias("largest_bytes"),
             (-F.col("top.minus_id")).alias("largest_patient_id"))


# ------------------------------------------------- conflicts between source rows


def note_stay_mismatches(frames: dict[str, DataFrame]) -> DataFrame:
    """Notes whose ICU stay exists, but only for other admissions than the note's."""
    stays = (
        frames["icu_stays"].where(F.col("icu_stay_id").isNotNull()).groupBy("icu_stay_id")
        .agg(F.array_sort(F.collect_set("admission_id")).alias("stay_admission_ids"))
    )
    notes = frames["note_events"].where("icu_stay_id IS NOT NULL AND admission_id IS NOT NULL")
    return (
        notes.select("note_id", "admission_id", "icu_stay_id").join(stays, "icu_stay_id")
        .where(~F.array_contains("stay_admission_ids", F.col("admission_id")))
        .select("note_id", "admission_id", "icu_stay_id", "stay_admission_ids")
    )


def patient_id_conflicts(frames: dict[str, DataFrame]) -> DataFrame:
    """Every version of the patient ids whose rows disagree, with the number of
    rows of each version and the names of the fields that differ."""
    fields = ["date_of_birth", "dob_privacy", "gender", "life_status"]
    versions = (
        frames["patients"].where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", *fields).agg(F.count(F.lit(1)).alias("rows"))
    )
    # Values differ if two of them do, or if only some are NULL.
    differs = [
        F.when((F.min(c) != F.max(c)) | (F.count(c).between(1, F.count(F.lit(1)) - 1)), F.lit(c)) for c in fields
    ]
    conflicts = versions.groupBy("patient_id").agg(F.array_compact(F.array(*differs)).alias("differing_fields"))
    return versions.join(conflicts.where(F.size("differing_fields") > 0), "patient_id").select(
        "patient_id", *fields, "rows", "differing_fields")


# ------------------------------------------------------------- time order

# Tables with a start and an end that should not precede it: table, the
# identifier columns, start column, end column.
TIME_SPANS = (
    ("admission", ("admission_id",), "admit_time", "discharge_time"),
    ("icu_stays", ("icu_stay_id",), "icu_in_time", "icu_out_time"),
    ("d_diagnosis_icd", ("icd_code", "icd_version"), "valid_from", "valid_to"),
)


def time_order_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows whose end lies before their start: discharges before admission,
    ICU exits before entry, dictionary validity ending before it begins.

    One row per offending source row: table_name, identifier (the
    identifier columns as text joined by '|'), starts_at and ends_at (dates
    as midnight).  The rows are kept in the documents as they are; this
    lists them for review before loading.
    """
    out = None
    for table, ids, start, end in TIME_SPANS:
        df = frames[table]
        ident = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in ids])
        rows = df.where(F.col(end) < F.col(start)).select(
            F.lit(table).alias("table_name"),
            ident.alias("identifier"),
            F.col(start).cast("timestamp_ntz").alias("starts_at"),
            F.col(end).cast("timestamp_ntz").alias("ends_at"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
