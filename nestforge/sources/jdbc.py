"""Read a relational table in parallel id ranges over JDBC.

The id range ``[lo, hi]`` is cut into ``n`` half-open slices, one Spark
partition each.  The first slice also takes rows with a NULL id and ids
below ``lo``, the last takes ids at or above its start, so the slices cover
every row exactly once even if the bounds are stale.  Timestamps are read as
zoneless values (``preferTimestampNTZ``), so no session time zone shifts
them.

Consistency: every slice is its own query on its own connection.  The
database must give them one state of the table -- a table that is not being
written, or a snapshot each connection joins through ``session_init`` (for
instance PostgreSQL's ``SET TRANSACTION SNAPSHOT`` with an exported
snapshot).  The result should then be staged once (written to Parquet), as
every Spark action would otherwise query the database again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestforge.sources.tables import apply_declared_schema
from nestforge.spec import Table


def range_predicates(column: str, lo: int, hi: int, n: int) -> list[str]:
    """``n`` WHERE clauses over ``column`` that together hold every row once."""
    if n < 1:
        raise ValueError("need at least one range")
    if lo is None or hi is None or n == 1 or hi <= lo:
        return ["1 = 1"]
    span = hi - lo + 1
    n = min(n, span)
    cuts = [lo + (span * i) // n for i in range(1, n)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {a} AND {column} < {b}")
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest id, from one small aggregate query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return (row[0], row[1]) if row else (None, None)


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: Table,
    id_column: str,
    num_ranges: int,
    *,
    properties: dict | None = None,
    bounds: tuple | None = None,
    session_init: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """``table`` read over JDBC in ``num_ranges`` parallel id ranges, in its
    declared schema."""
    props = {"preferTimestampNTZ": "true", "fetchsize": str(fetch_size)}
    props.update(properties or {})
    if session_init:
        props["sessionInitStatement"] = session_init
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, table.name, id_column, props)
    preds = range_predicates(id_column, lo, hi, num_ranges)
    df = spark.read.jdbc(url, table.name, predicates=preds, properties=props)
    # Databases fold unquoted names to one case; match declared names exactly.
    lower = {c.lower(): c for c in df.columns}
    df = df.select(*[F.col(lower[c.name.lower()]).alias(c.name) for c in table.columns if c.name.lower() in lower])
    return apply_declared_schema(df, table)
