"""The physical plans stay on the JVM and shuffle only where they must."""

from nestforge.plans import clinical as C
from nestforge.plans import jobs
from nestforge.plans import patients as P
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_plan_has_no_python_and_no_cartesian(spark):
    frames = C.read_sources(spark, data_dir("sf0.001"), C.DOCUMENT_TABLES)
    plan = plan_text(C.patient_documents(frames))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # Per nesting level, children are shuffled once, and parents twice: their
    # keys alone to drop orphans, then the rows into the join.  The arrays are
    # not shuffled again.  The other exchanges are NULL-key markers carrying at
    # most one row each.
    assert plan.count("Exchange hashpartitioning(__nest_key") == 6
    assert plan.count("SortMergeJoin") == 2


def test_counts_do_not_move_document_text(spark):
    frames = C.read_sources(spark, data_dir("sf0.001"), C.DOCUMENT_TABLES)
    for df in (P.document_element_counts(frames), P.icd_code_counts(frames), P.embed_reconciliation(frames)):
        assert "note_text" not in plan_text(df)


def test_literal_lookup_reaches_the_scan(spark):
    plan = plan_text(jobs.find_by_patient_id(spark, data_dir("sf0.001"), 42))
    assert "PushedFilters: [IsNotNull(patient_id), EqualTo(patient_id,42)]" in plan
