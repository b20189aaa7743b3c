"""Large tables are nested in more tasks than the session's shuffle partitions."""

from nestforge.plans import clinical as C
from nestforge.plans import patients as P
from tests import golden as G


def rows_of(docs):
    return sorted(docs.collect(), key=lambda r: r["patientId"])


def test_tasks_follow_the_rows(spark, monkeypatch):
    frames = G.frames(spark)
    rows = sum(frames[t].count() for t in P.CHILD_TABLES)
    assert P.nesting_tasks(frames) is None
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(P, "ROWS_PER_TASK", 1)
    assert P.nesting_tasks(frames) == (rows if rows > usual else None)
    monkeypatch.setattr(P, "ROWS_PER_TASK", 0.1)
    assert P.nesting_tasks(frames) > usual
    docs = C.patient_documents(frames, tasks=50)
    # Tables this small would be joined by sending one of them to all tasks.
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        assert C.patient_documents(frames, tasks=50).rdd.getNumPartitions() == 50
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows_of(docs) == rows_of(C.patient_documents(frames))
    keys = frames["patients"].select("patient_id")
    assert rows_of(P.documents_of(frames, keys)) == rows_of(C.row_form(C.patient_documents(frames)))
