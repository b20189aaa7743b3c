"""A CSV dump gives exactly the tables it was made from, or fails by name."""

import os

import pytest

from nestforge.plans import clinical as C
from nestforge.sources.csv_dump import land_csv_table, read_csv_dump
from nestforge.sources.tables import SchemaError
from tests import golden as G
from tests.compare import rows_of_spark
from tests.conftest import data_dir

# Note texts made up for the test.
TEXTS = ["", None, "a\rb", "a\r\nb\n", " lead, trail ", "back\\slash\\", 'q"uote"', '"', ",", "\r", "\n", "NULL", "\\N", "#c", "\u00a0é→", "'"]


def field(value):
    """A value as a database writes it in CSV."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return "t" if value else "f"
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set(',"\r\n') else text


def write_csv(path, names, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.writelines(",".join(map(field, r)) + "\n" for r in [names, *rows])


def dump(folder, frames):
    for name, df in frames.items():
        # Columns in another order than declared.
        write_csv(os.path.join(folder, f"{name}.csv"), df.columns[::-1], [tuple(r)[::-1] for r in df.collect()])


def test_every_value_survives(spark, scratch):
    frames = C.read_sources(spark, data_dir("odd"))
    dump(scratch, frames)
    got = read_csv_dump(spark, scratch, C.SOURCE_TABLES)
    for name, df in frames.items():
        assert got[name].schema == df.schema
        assert rows_of_spark(got[name]) == rows_of_spark(df), name


def test_texts_of_every_kind(spark, scratch):
    rows = [[i, 10, None, "a", "t", G.ts("2024-01-01T00:00:00.000001"), i % 2 == 0, text] for i, text in enumerate(TEXTS)]
    path = os.path.join(scratch, "notes")
    names = [c.name for c in C.NOTE_EVENTS.columns]
    write_csv(os.path.join(path, "1.csv"), names, rows[:7])
    write_csv(os.path.join(path, "2.csv"), names, rows[7:])
    got = land_csv_table(spark, path, C.NOTE_EVENTS, os.path.join(scratch, "out"))
    assert sorted(map(list, got.collect())) == rows


def test_absent_columns(spark, scratch):
    out = lambda: os.path.join(scratch, os.urandom(4).hex())
    write_csv(os.path.join(scratch, "p.csv"), ["patient_id", "dob_privacy", "gender", "life_status", "extra"], [[1, None, "F", "", 7]])
    assert [tuple(r) for r in land_csv_table(spark, os.path.join(scratch, "p.csv"), C.PATIENTS, out()).collect()] == [(1, None, None, "F", "")]
    write_csv(os.path.join(scratch, "q.csv"), ["patient_id"], [[1]])
    with pytest.raises(SchemaError, match="table patients lacks required column"):
        land_csv_table(spark, os.path.join(scratch, "q.csv"), C.PATIENTS, out())
