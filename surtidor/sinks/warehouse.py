"""Warehouse tables: declared DDL, conforming rows, and atomic full-refresh publication.

A published table is a view over one immutable, versioned Parquet table. Publishing writes
the new version in full, checks it, and then swaps the view in one catalog operation, so
readers see the old rows or the new rows, never a mix; a failed or refused load leaves the
view on the old version. Version folders live below the shared folder of the session.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.sinks.specs import WAREHOUSE_SCHEMA, TableSpec


@dataclass
class PublishResult:
    table: str
    status: str  # published, refused_empty
    rows: int
    version: str | None


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared column order and types (e.g. staged FLOAT widened to DOUBLE)."""
    return df.select(*[F.col(c.name).cast(c.sql_type).alias(c.name) for c in spec.columns])


def ensure_schema(spark: SparkSession, schema: str = WAREHOUSE_SCHEMA, location: str | None = None) -> None:
    """Create the schema if missing, with its folder at ``location`` when given."""
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`{where}")


def create_table(spark: SparkSession, spec: TableSpec, location: str, schema: str = WAREHOUSE_SCHEMA, name: str | None = None) -> str:
    """Create a Parquet table with the declared types and comments if it is missing."""
    ensure_schema(spark, schema, posixpath.join(posixpath.dirname(posixpath.dirname(location.rstrip("/"))), f"{schema}.db"))
    full = f"`{schema}`.`{name or spec.name}`"
    comment = f" COMMENT {_quote(spec.comment)}" if spec.comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({spec.ddl_columns()}) USING parquet{comment} LOCATION {_quote(location)}")
    return full


def _swap_view(spark: SparkSession, spec: TableSpec, version_table: str, schema: str) -> None:
    cols = ", ".join(f"`{c.name}` COMMENT {_quote(c.comment)}" for c in spec.columns)
    comment = f" COMMENT {_quote(spec.comment)}" if spec.comment else ""
    select = ", ".join(f"`{c.name}`" for c in spec.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{spec.name}` ({cols}){comment} AS SELECT {select} FROM {version_table}")


def publish_table(
    spark: SparkSession, df: DataFrame, spec: TableSpec, root: str, schema: str = WAREHOUSE_SCHEMA
) -> PublishResult:
    """Replace table ``spec.name`` with the rows of ``df``, atomically for readers.

    The rows are written in full to a new version folder first. An empty snapshot is refused
    and the published rows stay as they were; if the write fails, the exception propagates
    and the published rows also stay as they were.
    """
    version = f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:8]}"
    location = posixpath.join(root, spec.name, f"v_{version}")
    conform(df, spec).write.mode("errorifexists").parquet(location)
    rows = spark.read.parquet(location).count()
    if rows == 0:
        return PublishResult(spec.name, "refused_empty", 0, None)
    version_table = create_table(spark, spec, location, schema, name=f"{spec.name}__v_{version}")
    _swap_view(spark, spec, version_table, schema)
    return PublishResult(spec.name, "published", rows, version)


def published(spark: SparkSession, spec: TableSpec, schema: str = WAREHOUSE_SCHEMA) -> DataFrame:
    """The rows readers currently see for a published table (empty if never published)."""
    if not spark.catalog.tableExists(f"`{schema}`.`{spec.name}`"):
        ddl = ", ".join(f"`{c.name}` {c.sql_type}" for c in spec.columns)
        return spark.createDataFrame([], ddl)
    return spark.table(f"`{schema}`.`{spec.name}`")


def write_snapshot(df: DataFrame, uri: str, options: dict[str, str] | None = None) -> None:
    """Overwrite an unpartitioned Parquet snapshot at any Hadoop URI (s3a://, hdfs://, file:)."""
    writer = df.write.mode("overwrite")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.parquet(uri)


def replace_jdbc_table(df: DataFrame, spec: TableSpec, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Full refresh of a warehouse table over JDBC: truncate and insert the conformed rows.

    The target keeps its declared DDL (truncate instead of drop). Truncate-and-insert is not
    atomic for readers; the catalog publication (:func:`publish_table`) is.
    """
    props = dict(properties or {})
    conform(df, spec).write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)
