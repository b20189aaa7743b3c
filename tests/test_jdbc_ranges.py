"""The id ranges of a partitioned JDBC read hold every row exactly once."""

import pytest
from pyspark.sql import functions as F

from nestforge.plans import clinical as C
from nestforge.sources.jdbc import range_predicates
from nestforge.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("bounds,n", [(None, 8), ("data", 8), ("narrow", 5), ("data", 1), ("wide", 64)])
def test_ranges_cover_every_row_once(spark, bounds, n):
    df = read_table(spark, data_dir("odd"), C.DIAGNOSIS_ICD)
    df = df.unionByName(df.limit(3).withColumn("diagnosis_id", F.lit(None).cast("bigint")))
    lo, hi = df.agg(F.min("diagnosis_id"), F.max("diagnosis_id")).first()
    if bounds is None:
        lo = hi = None
    elif bounds == "narrow":
        lo, hi = lo + (hi - lo) // 3, hi - (hi - lo) // 3
    elif bounds == "wide":
        lo, hi = lo - 1000, hi + 1000
    preds = range_predicates("diagnosis_id", lo, hi, n)
    df.createOrReplaceTempView("d")
    hits = spark.sql(
        "SELECT " + " + ".join(f"CASE WHEN {p} THEN 1 ELSE 0 END" for p in preds) + " AS k FROM d"
    )
    assert hits.where("k <> 1").count() == 0
    assert hits.count() == df.count()
