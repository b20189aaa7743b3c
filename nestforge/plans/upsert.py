"""Merge newly arrived admissions into a stored patients collection.

The collection is a log of batches (see :mod:`nestforge.streaming.deltas`):
the first holds all documents, and every merge adds one with the documents of
the patient ids named by its arrivals, rebuilt from the source tables.
Children that were stored before their admission arrived are picked up then.
No other document is read or written.  Readers take the newest batch of each
patient id, so the collection equals a full rebuild, and a batch shows only
once it is complete.

One writer at a time may merge into a collection.  Reading costs more as
batches add up; :func:`compact` writes the current documents to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestforge.plans.clinical import patient_documents
from nestforge.plans.patients import restrict_to_patients
from nestforge.streaming.deltas import committed, latest_per_key, read_batches, write_batch


def start_collection(docs: DataFrame, target: str) -> None:
    """Store ``docs`` as the first batch of a new collection at ``target``."""
    if not write_batch(docs, target, 0):
        raise FileExistsError(f"{target} already holds a collection")


def upsert_admissions(spark: SparkSession, target: str, frames: dict[str, DataFrame], arrivals: DataFrame) -> int:
    """Merge ``arrivals`` into the collection at ``target``; returns the number
    of the batch written.

    ``frames`` are the sources the collection was built from; their child
    tables may already hold rows of the arriving admissions.
    """
    full = dict(frames, admission=frames["admission"].unionByName(arrivals))
    rebuilt = patient_documents(restrict_to_patients(full, arrivals.select("patient_id").distinct()))
    batch = max(committed(spark, target)) + 1
    write_batch(rebuilt, target, batch)
    return batch


def current_documents(spark: SparkSession, target: str) -> DataFrame:
    """The collection at ``target`` in stored form."""
    schema = spark.read.parquet(committed(spark, target)[0]).schema
    return latest_per_key(read_batches(spark, target, schema), "patientId")


def compact(spark: SparkSession, target: str, new_target: str) -> None:
    """Store the current documents of ``target`` as one batch at ``new_target``.

    ``target`` stays as it is, for readers that still use it.
    """
    start_collection(current_documents(spark, target), new_target)
