"""Compare Spark results with DuckDB results as multisets of plain values."""

from __future__ import annotations

import datetime as dt
import decimal


def plain(v):
    """A hashable, orderable form of a value from either engine.

    Structs become tuples of their field values; arrays become sorted tuples,
    since element order is not part of any result.
    """
    if v is None:
        return ("\0null",)
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return ("\0list", tuple(sorted((plain(x) for x in v), key=repr)))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", int(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", str(v))


def rows_of_spark(df):
    return sorted((tuple(plain(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duckdb(con, sql):
    return sorted((tuple(plain(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def duckdb_over(folder: str, tables=("patients", "admission", "icu_stays", "note_events",
                                     "diagnosis_icd", "d_diagnosis_icd")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
