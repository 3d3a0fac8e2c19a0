"""Reading the landed feed tables.

Each table is one Parquet dataset named after the table below a folder. The readers only
name the table; column pruning and filter pushdown come from the projections and filters of
the jobs that use them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "fetch_attempts",
    "price_records",
    "station_records",
    "permit_rows",
    "feed_files",
    "price_reviews",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` below ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
