"""Split patient documents that a document store would refuse for their size.

A document over the limit becomes several that repeat its root fields and share
out its admissions.  How they are shared out follows from running sums of sizes,
before any document is built, so a record of any size is never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestforge.operators.nesting import nest_entity
from nestforge.operators.projection import field_columns
from nestforge.plans.clinical import ADMISSION_DOC, PATIENT_DOC
from nestforge.plans.patients import DOCUMENT_LIMIT, admission_sizes
from nestforge.session import written_once
from nestforge.sinks.export import json_size
from nestforge.spec import Embed, Entity, Field

#: One patient's admissions are summed in so many lanes, each in a task of its own.
LANES = 64
#: The part number of documents that stay whole.
WHOLE = 0

_SPLIT_DOC = Entity(
    PATIENT_DOC.table,
    PATIENT_DOC.fields + tuple(Field(c, c) for c in ("part", "parts", "size_bytes", "fits")),
    (Embed(ADMISSION_DOC, "__document", "__document", "admissions"),),
)


def share_out(admissions: DataFrame, room: DataFrame) -> DataFrame:
    """Give every admission of the patients in ``room`` a part, numbered from 1.

    ``admissions`` hold ``patient_id`` and ``bytes``, what each one takes;
    ``room`` holds per patient what a part may take.  Adds ``part`` and ``parts``.

    An admission that takes more than half of a part gets one for itself.  The
    others are lined up and cut wherever their running sum passes a multiple of
    half a part.  What lies between two cuts is at most half a part, plus the
    one admission that reaches over the first cut: together no more than a part.
    Every part but one thus stands for half a part's bytes, so a patient gets at
    most ``1 + 2 * bytes / room`` parts.
    """
    cols = admissions.columns
    rows = admissions.join(room, admissions["patient_id"].eqNullSafe(room["__pid"]))
    small = F.col("bytes") * 2 <= F.col("room")
    rows = rows.select(
        *[admissions[c] for c in cols], "room", F.when(small, F.col("bytes")).otherwise(0).alias("__small"),
        F.when(small, 0).otherwise(1).alias("__large"), F.pmod(F.xxhash64(*[admissions[c] for c in cols]), F.lit(LANES)).alias("__lane"))
    # Running sums within a lane, then the sums of the lanes before it.
    lane = Window.partitionBy("patient_id", "__lane").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.groupBy("patient_id", "__lane").agg(F.sum("__small").alias("s"), F.sum("__large").alias("l"))
    before = Window.partitionBy("patient_id").orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("patient_id")
    start = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    sums = sums.select(F.col("patient_id").alias("__pid"), F.col("__lane").alias("__of"), start("s").alias("__s0"), start("l").alias("__l0"),
                       F.sum("s").over(every).alias("__s"), F.sum("l").over(every).alias("__l"))
    rows = rows.withColumns({"__small_to": F.sum("__small").over(lane), "__large_to": F.sum("__large").over(lane)})
    joined = rows.join(sums, rows["patient_id"].eqNullSafe(sums["__pid"]) & (rows["__lane"] == sums["__of"]))
    cut = lambda total: F.ceil(2 * total / F.col("room"))
    part = F.when(F.col("__large") == 0, cut(F.col("__s0") + F.col("__small_to"))).otherwise(
        cut(F.col("__s")) + F.col("__l0") + F.col("__large_to"))
    return joined.select(*[rows[c] for c in cols], part.cast("int").alias("part"), (cut(F.col("__s")) + F.col("__l")).cast("int").alias("parts"))


def split_documents(frames: dict[str, DataFrame], limit: int = DOCUMENT_LIMIT) -> DataFrame:
    """Stored-form documents, those over ``limit`` bytes split into several.

    Adds ``part`` (from 1 to ``parts``), ``parts``, ``size_bytes`` (of this part,
    as compact JSON) and ``fits``, whether that is within the limit.  A part that
    does not fit holds one admission only, or none.  Documents of one patient id
    are split alike; one that is within the limit stays whole even if another,
    with longer root fields, does not.
    """
    pat = frames["patients"]
    # In the array every element but the first follows a comma; the brackets are in the root.
    adm = written_once(
        admission_sizes(frames).withColumn("bytes", F.col("element_bytes") + 1).drop("element_bytes"), "admission_sizes")
    total = adm.groupBy(F.col("patient_id").alias("__pid")).agg(F.sum("bytes").alias("__total"))
    root = json_size(*field_columns(pat, PATIENT_DOC)) + F.lit(len(',"admissions":[]') - 1)
    docs = pat.withColumn("__root", root)
    docs = docs.join(total, docs["patient_id"].eqNullSafe(total["__pid"]), "left").drop("__pid")
    docs = docs.withColumn("size_bytes", F.col("__root") + F.coalesce(F.col("__total"), F.lit(1))).drop("__total")
    over = docs.where((F.col("size_bytes") > limit))

    room = over.groupBy(F.col("patient_id").alias("__pid")).agg(F.greatest(F.lit(limit) - F.max("__root"), F.lit(1)).alias("room"))
    shared = written_once(share_out(adm, room), "shared_admissions")
    sizes = shared.groupBy(F.col("patient_id").alias("__pid"), "part", "parts").agg(F.sum("bytes").alias("__bytes"))
    cols = pat.columns
    several = over.join(sizes, over["patient_id"].eqNullSafe(sizes["__pid"]), "left").select(
        *[over[c] for c in cols], F.coalesce("part", F.lit(1)).alias("part"), F.coalesce("parts", F.lit(1)).alias("parts"),
        (F.col("__root") + F.coalesce("__bytes", F.lit(1))).alias("size_bytes"), F.coalesce("part", F.lit(1)).alias("__number"))
    whole = docs.where(F.col("size_bytes") <= limit).select(
        *cols, F.lit(1).alias("part"), F.lit(1).alias("parts"), "size_bytes", F.lit(WHOLE).alias("__number"))

    def numbered(rows: DataFrame, number) -> DataFrame:
        """Tell the documents of a patient id apart by their part."""
        owner = F.coalesce(F.col("patient_id").cast("string"), F.lit("NULL"))
        return rows.withColumn("__document", F.concat_ws("/", owner, number.cast("string")))

    parents = numbered(whole.unionByName(several), F.col("__number")).withColumn("fits", F.col("size_bytes") <= limit)
    source = frames["admission"].columns
    children = numbered(frames["admission"], F.lit(WHOLE)).unionByName(numbered(shared, F.col("part")).select(*source, "__document"))
    return nest_entity(_SPLIT_DOC, dict(frames, patients=parents, admission=children)).select(
        *PATIENT_DOC.field_names, "admissions", "part", "parts", "size_bytes", "fits")
