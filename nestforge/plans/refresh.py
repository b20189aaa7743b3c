"""Bring stored patient documents up to date with a later full export.

Sources hand over the whole admission table again, without saying what changed.
Every published version keeps the admission rows its documents were built from,
so the two exports can be compared as bags of rows.  Only the documents of
patients whose rows differ are built anew; they form a version of their own that
follows the one it refreshes, together with the index entries that came and went.
Readers put both together, and see nothing of a refresh that stopped part-way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestforge.operators.changes import change_classes, changed_keys
from nestforge.operators.lookup import index_entries, path_schema, sort_index
from nestforge.plans import migrate as M
from nestforge.plans.clinical import document_schema, patient_documents
from nestforge.plans.patients import restrict_to_patients
from nestforge.session import written_once
from nestforge.sinks.collections import has_part, layers, live_path, new_version, publish, version_path, write_parquet
from nestforge.sinks.parts import read_parts


def export_changes(frames: dict[str, DataFrame], later: DataFrame) -> DataFrame:
    """Preview a refresh: per patient whose document the ``later`` admission
    export changes, the admissions added, withdrawn and changed.

    An admission that moved to another patient is withdrawn from one and added
    to the other.  Patient ids that no patient row holds are left out.
    """
    changes = change_classes(frames["admission"], later, "patient_id", "admission_id")
    known = frames["patients"].select(F.col("patient_id").alias("__pid")).distinct()
    found = changes.join(known, changes["patient_id"].eqNullSafe(known["__pid"]), "left_semi")
    return found.withColumnRenamed("patient_id", "patientId")


def _index_changes(spark: SparkSession, target: str, path: str, docs: DataFrame, affected: DataFrame) -> DataFrame:
    """Entries of ``path`` that the new ``docs`` of the ``affected`` patients add
    (sign 1) to the published index or take from it (sign -1)."""
    entries = M.read_index(spark, target, path)
    old = entries.join(affected, entries["patientId"].eqNullSafe(affected["patient_id"]), "left_semi")
    both = index_entries(docs, path).withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
    return both.groupBy("value", "patientId").agg(F.sum("sign").cast("int").alias("sign")).where("sign != 0")


def refresh_admissions(spark: SparkSession, target: str, frames: dict[str, DataFrame]) -> int:
    """Refresh the patients collection under ``target`` and its path indexes;
    returns the number of documents written.

    ``frames`` are the document tables of the later export.  The tables other
    than ``admission`` must be those the collection was built from.  If no
    admission row differs from the published version, nothing is written.
    """
    before = spark.read.parquet(live_path(spark, target, M.ADMISSION_ROWS))
    # Several jobs need the ids, so they are worked out once.
    affected = written_once(changed_keys(before, frames["admission"], "patient_id"), "changed_patients")
    if affected.isEmpty():
        return 0
    version = new_version()
    stored = version_path(target, version, M.PATIENTS)
    rebuilt = patient_documents(restrict_to_patients(frames, affected))
    written = M.write_patient_documents(rebuilt, stored, affected.count())
    schema = document_schema(spark)

    def index(path: str):
        docs = read_parts(spark, stored, path_schema(schema, path))
        entries = _index_changes(spark, target, path, docs, affected)
        return lambda: write_parquet(sort_index(entries), version_path(target, version, M.index_folder(path)))

    kept = [path for path in (*M.INDEX_PATHS, M.COHORT_PATH) if has_part(spark, target, M.index_folder(path))]
    M.in_parallel([index(path) for path in kept]
                  + [lambda: write_parquet(frames["admission"], version_path(target, version, M.ADMISSION_ROWS))])
    publish(spark, target, version, follows=layers(spark, target)[0])
    return written


def compact(spark: SparkSession, target: str) -> None:
    """Publish the current documents and indexes as one complete version.

    Reading costs more with every refresh that a version follows; this ends the
    chain.  The dictionary, if there is one, and the admission rows are carried over.
    """
    version = new_version()
    docs = M.read_patients(spark, target)
    M.write_patient_documents(docs, version_path(target, version, M.PATIENTS), docs.count())
    kept = tuple(path for path in (*M.INDEX_PATHS, M.COHORT_PATH) if has_part(spark, target, M.index_folder(path)))
    M.build_path_indexes(spark, target, version, kept)
    if has_part(spark, target, M.DICTIONARY):
        M.write_dictionary(M.read_dictionary(spark, target), version_path(target, version, M.DICTIONARY))
    write_parquet(spark.read.parquet(live_path(spark, target, M.ADMISSION_ROWS)), version_path(target, version, M.ADMISSION_ROWS))
    publish(spark, target, version)
