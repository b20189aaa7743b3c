"""Collections are replaced whole: a failed or stopped write keeps the old one."""

import json
import os

import pytest
from pyspark.sql import functions as F

from nestforge.plans import clinical as C
from nestforge.sinks.collections import (
    live_version,
    new_version,
    read_collection,
    replace_collection,
    version_path,
    write_parquet,
)
from nestforge.sinks.export import write_json_lines
from tests import golden as G


def test_replace_then_replace_again(spark, scratch):
    target = os.path.join(scratch, "c")
    docs = C.patient_documents(G.frames(spark))
    replace_collection(docs, target)
    replace_collection(docs, target)
    assert read_collection(spark, target).count() == 2


def test_failed_write_keeps_previous_collection(spark, scratch):
    target = os.path.join(scratch, "c")
    docs = C.patient_documents(G.frames(spark))
    replace_collection(docs, target)
    live = live_version(spark, target)
    broken = docs.withColumn("gender", F.raise_error(F.lit("disk full")))
    with pytest.raises(Exception):
        replace_collection(broken, target)
    assert live_version(spark, target) == live
    assert read_collection(spark, target).count() == 2


def test_stopped_run_leaves_nothing_visible(spark, scratch):
    target = os.path.join(scratch, "c")
    docs = C.patient_documents(G.frames(spark))
    replace_collection(docs, target)
    # A run that staged its files and stopped before publishing.
    write_parquet(docs.limit(1), version_path(target, new_version()))
    assert read_collection(spark, target).count() == 2


def test_empty_input_keeps_schema(spark, scratch):
    target = os.path.join(scratch, "c")
    docs = C.patient_documents(G.frames(spark)).limit(0)
    replace_collection(docs, target)
    back = read_collection(spark, target)
    assert back.count() == 0
    assert back.schema.fieldNames() == docs.schema.fieldNames()


def test_json_lines_keep_nulls_and_truncate_to_milliseconds(spark, scratch):
    rows = G.tables({"note_events": lambda r: [r[0][:5] + [G.ts("2024-01-01T11:00:00.250999")] + r[0][6:]]})
    docs = C.patient_documents(G.frames(spark, rows))
    out = os.path.join(scratch, "jsonl")
    write_json_lines(docs, out)
    write_json_lines(docs, out)
    lines = [json.loads(line) for line in spark.read.text(out).collect() for line in [line.value]]
    assert len(lines) == 2
    by_id = {d["patientId"]: d for d in lines}
    assert by_id[2] == {"patientId": 2, "dateOfBirth": None, "dobPrivacy": False, "gender": "M",
                        "lifeStatus": "deceased", "admissions": []}
    adm = by_id[1]["admissions"][0]
    assert adm["notes"][0]["noteTime"] == "2024-01-01T11:00:00.250"
    assert adm["admitTime"] == "2024-01-01T08:00:00.000"
    assert adm["icuStays"][1]["lastCareUnit"] is None
    assert list(by_id[1]) == C.PATIENT_DOC.field_names + ["admissions"]
