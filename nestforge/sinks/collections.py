"""Document collections stored as versioned Parquet folders.

A collection root holds ``_versions/<version>/...`` folders and a
``_commits/`` folder of empty marker files, one per published version.
Writers stage a complete new version next to the live one and publish it by
creating its marker, a single atomic file creation on HDFS, object stores
and local disks alike.  Readers resolve the newest marker and read only that
version, so they see the complete previous content until the marker exists
and the complete new content afterwards, never a mix.  A run that stops
part-way leaves an unpublished version folder that no reader ever opens; a
rerun stages and publishes a fresh one.  Several collections (and their
index tables) can share one version so that they change together.

A version may hold only what changed since another one, which it then follows;
:func:`layers` lists the versions that together make up the live content.

Old versions are kept: retention is left to the operator, because this
module never deletes a path it did not create in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"
COMMITS = "_commits"
FOLLOWS = "_follows"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    """A version name that sorts after every earlier one from this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(target: str, version: str, part: str | None = None) -> str:
    base = f"{target.rstrip('/')}/{VERSIONS}/{version}"
    return f"{base}/{part}" if part else base


def publish(spark: SparkSession, target: str, version: str, follows: str | None = None) -> None:
    """Make ``version`` the live content of ``target``, on top of the version it
    ``follows`` if it names one."""
    if follows:
        fs, link = _jvm_fs(spark, f"{version_path(target, version)}/{FOLLOWS}/{follows}")
        fs.mkdirs(link.getParent())
        fs.createNewFile(link)
    fs, marker = _jvm_fs(spark, f"{target.rstrip('/')}/{COMMITS}/{version}")
    fs.mkdirs(marker.getParent())
    if not fs.createNewFile(marker):
        raise FileExistsError(f"version {version} of {target} is already published")


def live_version(spark: SparkSession, target: str) -> str | None:
    """The newest published version of ``target``, or None."""
    fs, commits = _jvm_fs(spark, f"{target.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    names = [n for n in names if not n.startswith(".")]
    return max(names) if names else None


def unpublished_versions(spark: SparkSession, target: str) -> list[str]:
    """Versions under ``target`` that no reader opens, oldest first.

    They belong to runs that stopped or are still going; which of them may be
    removed is for the operator to decide.
    """

    def names(folder: str) -> set[str]:
        fs, path = _jvm_fs(spark, f"{target.rstrip('/')}/{folder}")
        return {s.getPath().getName() for s in fs.listStatus(path)} if fs.exists(path) else set()

    return sorted(names(VERSIONS) - names(COMMITS))


def layers(spark: SparkSession, target: str) -> list[str]:
    """The live version of ``target``, then the one it follows, and so on."""
    found, version = [], live_version(spark, target)
    while version is not None:
        found.append(version)
        fs, link = _jvm_fs(spark, f"{version_path(target, version)}/{FOLLOWS}")
        version = fs.listStatus(link)[0].getPath().getName() if fs.exists(link) else None
    return found


def has_part(spark: SparkSession, target: str, part: str) -> bool:
    """Whether the live content of ``target`` holds ``part``."""
    fs, path = _jvm_fs(spark, live_path(spark, target, part))
    return fs.exists(path)


def live_path(spark: SparkSession, target: str, part: str | None = None) -> str:
    """Where the live content of ``target`` lies; a ``part`` that the live version
    did not write anew is found in the one it follows."""
    found = layers(spark, target)
    if not found:
        raise FileNotFoundError(f"no published version under {target}")
    paths = [version_path(target, version, part) for version in found]
    for path in paths:
        fs, p = _jvm_fs(spark, path)
        if fs.exists(p):
            return path
    return paths[0]


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet to a fresh folder (never overwriting)."""
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)


def read_collection(spark: SparkSession, target: str, part: str | None = None) -> DataFrame:
    """The published content of a collection (or of one part of a version)."""
    return spark.read.parquet(live_path(spark, target, part))


def replace_collection(
    df: DataFrame, target: str, *, cluster_by: str | None = None
) -> str:
    """Replace the collection at ``target`` with the rows of ``df``.

    The rows are staged as a new version and published only after the write
    succeeded; a failure leaves the previous version live.  With
    ``cluster_by`` each file is sorted on that column (no extra shuffle), so
    Parquet row-group statistics let an equality lookup skip most of a file.
    Returns the published version name.
    """
    spark = df.sparkSession
    version = new_version()
    out = df.sortWithinPartitions(cluster_by) if cluster_by else df
    write_parquet(out, version_path(target, version))
    publish(spark, target, version)
    return version
