"""Helpers the operators of this package share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from nestforge.session import run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: later steps, and tasks that rerun after an
    executor is lost, read the files instead of computing ``df`` again.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``, which may use Spark's names for S3."""
    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)


def utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the offset where each begins.

    The offsets have one entry more than there are strings.  A null counts
    as an empty string.
    """
    strings = strings.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    if data is None or not len(strings):
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return raw, offsets - offsets[0]


def slices_by_size(strings: pa.Array, limit: int) -> list[tuple[int, int]]:
    """Cut ``strings`` into ranges of about ``limit`` bytes, one string at least."""
    _, offsets = utf8_buffer(strings)
    out, first = [], 0
    while first < len(strings):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(strings))
        out.append((first, last))
        first = last
    return out


def vector_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of equally long, finite vectors as a float64 matrix.

    Returns the positions of the rows kept and their matrix.  Left out are
    nulls, vectors holding a null or non-finite component, and empty ones.
    All vectors of one array must have the same length; those of another
    length than the first usable one raise ValueError.
    """
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    if not lengths.any():
        return np.zeros(0, np.int64), np.zeros((0, 0))
    used = lengths[lengths > 0]
    if (used != used[0]).any():
        raise ValueError("vectors of different lengths cannot be compared")
    rows = np.flatnonzero(lengths)
    matrix = flat[starts[rows[0]] :].reshape(len(rows), int(used[0]))
    finite = np.isfinite(matrix).all(axis=1)
    return rows[finite], matrix[finite]
