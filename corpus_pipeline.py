"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns they came with; the last returns packed pieces.  ``run``
writes every stage's result and reads it back for the next one, so a stage
that fails can be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestforge.llm import language, ngram_join, packing, secrets, toxicity
from nestforge.llm.common import materialize
from nestforge.session import ship_package

#: Documents scored this high or higher are taken as toxic.
TOXIC = 0.3
#: Texts less similar than this to every language profile are no prose in a known language.
LEAST_SIMILAR = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that their nearest labelled examples do not call toxic."""
    ship_package(spark)
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.withColumn("_toxicity", toxicity.toxicity_of("text", model)["score"])
    return scored.where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents in one of the languages that ``lang`` names.

    Texts without letters, and those unlike every language, go.  A missing
    ``lang`` is filled in.
    """
    ship_package(spark)
    found = docs.withColumn("_language", language.language_of("text", language.learn_profiles(docs)))
    kept = found.where((F.col("_language.lang") != language.UNKNOWN) & (F.col("_language.score") >= LEAST_SIMILAR))
    return kept.withColumn("lang", F.coalesce("lang", "_language.lang")).drop("_language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    ship_package(spark)
    # A hash of id and text tells rows apart even if ids are missing or repeat.
    row = F.xxhash64("doc_id", "text")
    groups = ngram_join.similar_texts(docs.select(row.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text by a mark; every document stays."""
    found = secrets.find_secrets(docs, column="_secrets").withColumn("text", secrets.redacted("text", "_secrets")).drop("_secrets")
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    ship_package(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
