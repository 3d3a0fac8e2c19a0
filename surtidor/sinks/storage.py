"""Where jobs keep what they write: below the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder on shared storage that every executor
can reach. Jobs that persist staged data, quarantined rows, published table versions or
load ledgers put them below it, so nothing lands on one machine's local disk.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "surtidor"
#: Partitions that a task writes side by side; beyond that Spark sorts its rows.
WRITERS_SETTING, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 4


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root


def job_path(spark: SparkSession, *parts: str) -> str:
    """A location below the shared folder for this package's outputs."""
    return posixpath.join(shared_root(spark), APP_FOLDER, *parts)


def source_tag(folder: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def write_run(df: DataFrame, *parts: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below ``parts`` and return its rows, read from there.

    No run overwrites another, so earlier results stay readable and concurrent sessions don't
    disturb each other. Expire old run folders by age, with the rest of the shared folder.
    """
    path = job_path(df.sparkSession, *parts, uuid.uuid4().hex)
    writers = df.sparkSession.conf.get(WRITERS_SETTING)
    df.sparkSession.conf.set(WRITERS_SETTING, str(max(int(writers), OPEN_FILES)))  # a task then needs no sort to write few partitions
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        df.sparkSession.conf.set(WRITERS_SETTING, writers)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where a job reads the same derived input in several branches: Spark plans each
    branch separately (with different pushed-down filters), so without this the input
    would be recomputed from the raw feed once per branch. It also cuts the lineage.
    """
    return df.checkpoint(eager=True)
