"""Persistent state tables kept as numbered versions with a commit ledger.

A new version is written in full to its own folder and only then committed by a ledger
entry, so readers always see the latest committed version whole. A run that stops between
the write and the commit leaves an uncommitted folder that the next run overwrites under
the same number. Used for state that jobs merge new downloads into.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def _ledger(root: str) -> str:
    return posixpath.join(root, "_ledger")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    try:
        rows = spark.read.schema("version long").json(_ledger(root)).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(int(r["version"]) for r in rows if r["version"] is not None)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version, or None when nothing was committed yet."""
    done = committed_versions(spark, root)
    if not done:
        return None
    return spark.read.parquet(posixpath.join(root, f"v={done[-1]:09d}"))


def write_version(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version, commit it, and return it read back."""
    done = committed_versions(spark, root)
    version = (done[-1] + 1) if done else 1
    path = posixpath.join(root, f"v={version:09d}")
    df.write.mode("overwrite").parquet(path)
    marker = spark.createDataFrame([(version,)], "version long").coalesce(1)
    marker.write.mode("overwrite").json(posixpath.join(_ledger(root), f"v={version:09d}"))
    return spark.read.parquet(path)
