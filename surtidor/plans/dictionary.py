"""A data dictionary of the warehouse: declared types and comments as the catalog reports them, and how columns are filled."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.plans.refresh import TableOutcome
from surtidor.sinks import warehouse
from surtidor.sinks.specs import TABLES, TableSpec


def column_profile(rows: DataFrame) -> DataFrame:
    """``column_name, n_values, n_distinct, longest`` of every column, in one pass.

    Each value becomes a row with the name of its column; equal ones are counted before they are exchanged, so one very
    common value costs no more than others.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in rows.columns))
    counted = rows.select(F.inline(values)).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return counted.groupBy("column_name").agg(F.sum("n").alias("n_values"), F.count("*").alias("n_distinct"), F.max(F.char_length("value")).alias("longest"))


def stored_table(spark: SparkSession, spec: TableSpec, outcome: TableOutcome, root: str, schema: str) -> str:
    """The table that holds the rows just published; an empty one with the declared types where nothing was."""
    if outcome.version:
        return f"`{schema}`.`{spec.name}__v_{outcome.version}`"
    return warehouse.create_table(spark, spec, posixpath.join(root, "tables", spec.name, "empty"), schema, f"{spec.name}__empty")


def describe_warehouse(spark: SparkSession, outcomes: list[TableOutcome], root: str, schema: str) -> DataFrame:
    """One row per column of the three tables that a refresh left in ``schema``, also of a table left empty."""
    out = None
    for outcome in outcomes:
        spec = TABLES[outcome.table_name]
        table = stored_table(spark, spec, outcome, root, schema)
        described = [(r.col_name, r.data_type.lower(), r.comment) for r in spark.sql(f"DESCRIBE TABLE {table}").collect()][: len(spec.columns)]
        declared = [(spec.name, k, name, kind, name in spec.not_null, comment) for k, (name, kind, comment) in enumerate(described, 1)]
        columns = spark.createDataFrame(declared, "table_name string, position int, column_name string, data_type string, required boolean, comment string")
        filled = columns.join(column_profile(spark.table(table)), "column_name", "left")
        own = filled.select(
            *columns.columns,
            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_values", "n_distinct")),
            F.when(F.col("data_type").startswith("varchar"), F.col("longest")).alias("max_length"),
        )
        out = own if out is None else out.unionByName(own)
    return out
