"""Compare two exports of a table as bags of rows.

Exports carry no change marks and no order, and rows may repeat.  Two exports
differ in a row if it occurs a different number of times in them, all columns
compared and NULLs equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row of either export, with how often it occurs in each
    (columns ``before`` and ``after``)."""
    cols = before.columns
    one, none = F.lit(1), F.lit(0)
    both = before.select(*cols, one.alias("before"), none.alias("after")).unionByName(
        after.select(*cols, none.alias("before"), one.alias("after")))
    return both.groupBy(*cols).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key`` (NULL included) whose rows differ."""
    return occurrences(before, after).where("before != after").select(key).distinct()


def change_classes(before: DataFrame, after: DataFrame, owner: str, identifier: str) -> DataFrame:
    """Per ``owner`` whose rows differ: how many values of ``identifier`` only the
    later export has for it (``added``), only the earlier one (``withdrawn``),
    and both, but with different rows (``changed``).

    Rows are first counted over all columns and then shrink to one per owner and
    identifier, so an owner of very many rows is spread over all tasks.
    """
    each = occurrences(before, after).groupBy(owner, identifier).agg(
        F.max(F.col("before") > 0).alias("was"), F.max(F.col("after") > 0).alias("is"),
        F.max(F.col("before") != F.col("after")).alias("differs"))
    count = lambda found: F.count(F.when(found, 1))
    return each.where("differs").groupBy(owner).agg(
        count(~F.col("was")).alias("added"), count(~F.col("is")).alias("withdrawn"),
        count(F.col("was") & F.col("is")).alias("changed"))
