"""Versioned table folders for streaming upserts.

A table kept current by a stream is a folder of versions, ``v=<number>``,
one per micro-batch: each batch reads the newest committed version and writes
the next number. A version is only visible once Spark's job commit has written its
``_SUCCESS`` marker: an interrupted write leaves the previous version as the
current one, and its number is written again.

Paths go through the Hadoop filesystem API, so the folder may live on any
filesystem the cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake.sources.files import file_system, path_exists

VERSION_PREFIX = "v="


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{int(version)}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version, None before the first."""
    fs, hpath = file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    numbers = sorted((int(n[len(VERSION_PREFIX) :]) for n in names if n.startswith(VERSION_PREFIX)), reverse=True)
    # All but the last write have committed, so the search ends at the first or second.
    return next((n for n in numbers if path_exists(spark, f"{version_path(root, n)}/_SUCCESS")), None)


def read_version(spark: SparkSession, root: str, version: int | None) -> DataFrame | None:
    return None if version is None else spark.read.parquet(version_path(root, version))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when nothing was committed yet."""
    return read_version(spark, root, latest_version(spark, root))


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def remove_version(spark: SparkSession, root: str, version: int) -> None:
    """Delete one version; only for versions that the calling run has written itself."""
    fs, hpath = file_system(spark, version_path(root, version))
    fs.delete(hpath, True)
