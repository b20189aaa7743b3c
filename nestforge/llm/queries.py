"""The operators applied to whole tables of a folder.

Every function takes a session and a folder of ``<table>.parquet`` files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestforge.llm import (
    clustering,
    embedding_dedup,
    html_text,
    language,
    lexical_search,
    ngram_join,
    packing,
    quality,
    secrets,
    sentencepiece,
    topk,
    toxicity,
    warc,
)
from nestforge.session import ship_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(doc_id: str, parts: int):
    """The CRC-32 of an id written as text, modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(-1))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), capacity=1024)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return embedding_dedup.near_duplicates(vectors, threshold=0.95).withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a WARC archive and read back from it."""
    archives = warc.write_archives(_table(spark, folder, "pages"), warc.new_folder(spark), revisit_from=0)
    return warc.read_archives(archives, with_payload=False).drop("url", "payload")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest inner products for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantized("embedding").alias("vector"))
    return topk.top_k(vectors.where("id % 100 = 0"), vectors, k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out from learning.
    """
    documents, held_out = _table(spark, folder, "documents"), _remainder("doc_id", 4) == 2
    model = toxicity.learn(documents, _table(spark, folder, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of("text", model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.evidence"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.

    Documents whose id has a CRC-32 of 1 modulo 3 are held out from learning.
    """
    documents, held_out = _table(spark, folder, "documents"), _remainder("doc_id", 3) == 1
    profiles = language.learn_profiles(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language.language_of("text", profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, by kind and place."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = {r.kind for r in secrets.BASE_RULES}
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    own = secrets.listed(F.filter("secrets", lambda s: s["kind"].isin(*base)))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(own, 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return ngram_join.similar_texts(_table(spark, folder, "documents"), percent=80, width=5)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    model = _tokenizer("piece_bpe_32k.model")
    ids = _table(spark, folder, "documents").select("doc_id", "text", sentencepiece.encoded("text", model).alias("ids"))
    return ids.select("doc_id", "ids", (sentencepiece.decoded("ids", model) == F.coalesce("text", F.lit(""))).alias("restored"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document.

    Documents whose id has a CRC-32 of 0 modulo 5 are held out from learning.
    """
    held_out = _remainder("doc_id", 5) == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of 64 components grouped around 16 centroids."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return clustering.centroid_clusters(vectors, k=16, rounds=3).withColumnRenamed("id", "vec_id")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match every benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
