"""Intermediate tables of the corpus jobs, written below the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from surtidor.sinks.storage import job_path


def ensure_shared_folder(spark: SparkSession) -> None:
    """Name a checkpoint folder where the session has none, as in local runs and tests."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="surtidor-ckpt-"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in a new shared folder and read it from there.

    This cuts the lineage, survives lost executors, and tells Spark the table's size, so it
    broadcasts a small one by its own threshold and shuffles a large one. The folders are
    new for each call; expire them with the rest of the checkpoint folder.
    """
    ensure_shared_folder(df.sparkSession)
    path = job_path(df.sparkSession, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
