"""Random small exports: the documents equal a plain-Python nested loop over
the rows, and the orphan and reachable rows split every table exactly."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nestforge.plans import clinical as C
from nestforge.plans import patients as P
from tests import golden as G

KEYS = st.one_of(st.none(), st.integers(1, 4))
TIME = st.one_of(st.none(), st.datetimes(dt.datetime(2015, 1, 1), dt.datetime(2025, 1, 1)))
TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "B ", "é\n"]))


def rows(n, make):
    return st.lists(make, max_size=n)


EXPORT = st.fixed_dictionaries({
    "patients": rows(5, st.tuples(KEYS, st.none(), st.booleans(), TEXT, TEXT)),
    "admission": rows(6, st.tuples(KEYS, KEYS, TIME, TIME, TEXT, TEXT, TEXT, TEXT)),
    "icu_stays": rows(5, st.tuples(KEYS, KEYS, TIME, TIME, TEXT, TEXT, st.none(), st.integers(1, 3))),
    "note_events": rows(5, st.tuples(st.integers(1, 9), KEYS, KEYS, TEXT, TEXT, TIME, st.booleans(), TEXT)),
    "diagnosis_icd": rows(6, st.tuples(st.integers(1, 9), KEYS, TEXT, st.sampled_from([9, 10]), TIME,
                                       st.none(), st.integers(1, 3))),
    "d_diagnosis_icd": st.just([]),
})


def expected_documents(t):
    """Nested loops over the rows, matching keys as a dict lookup would."""
    def fields(entity, row, table):
        cols = [c.name for c in table.columns]
        out = {}
        for f in entity.fields:
            v = row[cols.index(f.column)]
            out[f.name] = v.isoformat() if (f.iso_date and v is not None) else v
        return out

    docs = []
    for p in t["patients"]:
        doc = fields(C.PATIENT_DOC, p, C.PATIENTS)
        adms = []
        for a in t["admission"]:
            if a[1] != p[0]:
                continue
            el = fields(C.ADMISSION_DOC, a, C.ADMISSION)
            for name, table, entity in (("icuStays", "icu_stays", C.ICU_STAY), ("notes", "note_events", C.NOTE),
                                        ("diagnoses", "diagnosis_icd", C.DIAGNOSIS)):
                tab = C.TABLES[table]
                key = [c.name for c in tab.columns].index("admission_id")
                el[name] = [fields(entity, c, tab) for c in t[table] if c[key] == a[0]]
            adms.append(el)
        doc["admissions"] = adms
        docs.append(doc)
    return docs


def canon(v):
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if isinstance(v, list):
        return tuple(sorted((canon(x) for x in v), key=repr))
    return v


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(EXPORT)
def test_documents_equal_nested_loops(spark, export):
    frames = G.frames(spark, {k: [list(r) for r in v] for k, v in export.items()})
    got = sorted((canon(d) for d in G.as_plain(C.patient_documents(frames).collect())), key=repr)
    want = sorted((canon(d) for d in expected_documents(export)), key=repr)
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(EXPORT)
def test_reachable_and_orphans_split_each_table(spark, export):
    frames = G.frames(spark, {k: [list(r) for r in v] for k, v in export.items()})
    for t in ("icu_stays", "note_events", "diagnosis_icd"):
        kept = P.reachable_children(frames, t).count()
        dropped = P.orphan_children(frames, t).count()
        assert kept + dropped == len(export[t])
    assert P.reachable_admissions(frames).count() + P.orphan_admissions(frames).count() == len(export["admission"])
