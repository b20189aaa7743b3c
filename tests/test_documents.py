"""Document sizes, counts, path indexes and lookups agree with direct
computations on the built documents."""

import json
import os

from pyspark.sql import functions as F

from nestforge.operators.lookup import find_equal, find_range, values_at
from nestforge.operators.nesting import Child, nest
from nestforge.plans import clinical as C
from nestforge.plans import patients as P
from nestforge.sinks.export import json_size
from tests import golden as G
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def odd(spark):
    return C.read_sources(spark, data_dir("odd"), C.SOURCE_TABLES)


def test_sizes_equal_json_of_whole_documents(spark):
    frames = odd(spark)
    docs = C.patient_documents(frames)
    whole = docs.select("patientId", F.size("admissions").alias("admissions"),
                        json_size(*[F.col(c) for c in docs.columns]).alias("size_bytes"))
    assert rows_of_spark(P.document_sizes(frames)) == rows_of_spark(whole)


def test_json_text_is_compact_utf8(spark):
    # Made-up note text with control characters and non-ASCII letters.
    text = 'a"b\\c\nd\re\tf\bg\fh\x01i°µ×→ '
    rows = G.tables({"note_events": lambda r: [r[0][:7] + [text]]})
    docs = C.patient_documents(G.frames(spark, rows))
    got = dict(P.document_sizes(G.frames(spark, rows)).select("patientId", "size_bytes").collect())
    doc = G.as_plain(docs.where("patientId = 1").collect())[0]

    def enc(v):
        return v.isoformat(timespec="milliseconds") if hasattr(v, "isoformat") else str(v)

    want = json.dumps(doc, default=enc, ensure_ascii=False, separators=(",", ":"))
    assert got[1] == len(want.encode("utf-8"))


def test_oversize_uses_the_limit(spark):
    frames = G.frames(spark)
    sizes = dict(P.document_sizes(frames).select("patientId", "size_bytes").collect())
    over = P.oversize_documents(frames, limit=sizes[2])
    assert [r.patientId for r in over.collect()] == [1]


def test_element_counts_equal_array_sizes(spark):
    frames = odd(spark)
    docs = C.patient_documents(frames)
    adm = F.col("admissions")

    def total(name):
        return F.aggregate(adm, F.lit(0), lambda acc, x: acc + F.size(x[name]))

    direct = docs.select("patientId", F.size(adm).alias("a"), *[total(n).alias(n) for n in C.ADMISSION_CHILDREN])
    assert rows_of_spark(P.document_element_counts(frames)) == rows_of_spark(direct)


def test_narrowed_lookups_equal_scans_of_all_documents(spark):
    import datetime as dt

    frames = odd(spark)
    rows = C.row_form(C.patient_documents(frames))
    docs = C.patient_documents(frames)
    code = frames["diagnosis_icd"].where("icd_code IS NOT NULL").first()["icd_code"]
    lo, hi = dt.datetime(2019, 1, 1), dt.datetime(2019, 6, 1)
    cases = [
        (P.find_by_icd_code(frames, code), find_equal(docs, "admissions.diagnoses.icdCode", code)),
        (P.find_by_note_time(frames, lo, hi), find_range(docs, "admissions.notes.noteTime", lo, hi)),
        (P.find_by_admit_time(frames, lo, hi), find_range(docs, "admissions.admitTime", lo, hi)),
    ]
    del rows
    for narrowed, scanned in cases:
        assert rows_of_spark(narrowed) == rows_of_spark(C.row_form(scanned))


def test_approximate_patient_counts_are_close(spark):
    frames = odd(spark)
    exact = {r.icdCode: (r.patients, r.diagnoses) for r in P.icd_code_counts(frames).collect()}
    approx = {r.icdCode: (r.patients_estimate, r.diagnoses) for r in P.icd_code_counts(frames, exact=False).collect()}
    assert set(exact) == set(approx)
    errors = sorted(abs(approx[c][0] - exact[c][0]) / exact[c][0] for c in exact)
    assert errors[-1] <= 0.10
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05
    assert all(approx[c][1] == exact[c][1] for c in exact)


def test_values_at_flattens_two_levels(spark):
    docs = C.patient_documents(G.frames(spark))
    got = docs.where("patientId = 1").select(values_at("admissions.diagnoses.icdCode").alias("v")).first().v
    assert sorted(got) == ["A1", "ZZ"]


def test_rows_of_an_unheld_key_never_reach_the_arrays(spark):
    """Many rows with a placeholder key that no parent holds are gone before arrays are collected."""
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    child = spark.range(5000).select(F.when(F.col("id") < 3, F.col("id")).otherwise(-1).alias("k"), "id")
    nested = nest(parent, "id", [Child(child, "k", F.struct(child["id"]), "kids")])
    assert sorted((r.id or 0, [k.id for k in r.kids]) for r in nested.collect()) == [(0, []), (1, [1]), (2, [2]), (2, [2])]
    plan = nested._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("Join Inner")
