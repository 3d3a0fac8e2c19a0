"""A ledger of constraint violations per download that is kept between runs.

Each run looks only at records that landed since the last one. It adds counts per download, and for the keys how often each
station id occurs in a download. Such counts add up, whatever order downloads and late records come in; keys are judged from
the sums, so a station recorded later clears earlier violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.operators import staging
from surtidor.operators.constraints import _PD, _PL, _PR
from surtidor.sinks import releases
from surtidor.sinks.specs import PLACES, PLACES_DETAILS, PRICES, TableSpec

ENTRY = ["table_name", "fetch_id", "constraint_type", "column_name"]


def column_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per download: rows checked, and violations of each NOT NULL and length constraint, in one pass."""
    checks: list[tuple[str, str, Column]] = [("not_null", c, F.col(c).isNull()) for c in spec.not_null]
    checks += [("max_length", c, F.char_length(c) > n) for c, n in spec.bounded]
    counted = rows.groupBy("fetch_id").agg(F.count("*").alias("rows_checked"), *(F.count_if(bad).alias(f"_{k}") for k, (_, _, bad) in enumerate(checks)))
    entries = F.array(*(F.struct(F.lit(kind).alias("constraint_type"), F.lit(c).alias("column_name"), F.col(f"_{k}").alias("violations")) for k, (kind, c, _) in enumerate(checks)))
    return counted.select(F.lit(spec.name).alias("table_name"), "fetch_id", "rows_checked", F.inline(entries))


def key_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """How often each station id occurs in each download; kept as entries of type ``key``."""
    counted = rows.where("place_id is not null").groupBy("fetch_id", "place_id").agg(F.count("*").alias("violations"))
    return counted.select(F.lit(spec.name).alias("table_name"), "fetch_id", F.lit("key").alias("constraint_type"), F.lit("place_id").alias("column_name"), "place_id", "violations")


def landed_to(records: DataFrame, table: str) -> DataFrame:
    """Up to when the records of a table have landed, in microseconds; kept as an entry of type ``landed``."""
    return records.agg(F.max(F.unix_micros("landed_at")).alias("violations")).where("violations is not null").select(F.lit(table).alias("table_name"), F.lit("landed").alias("constraint_type"), "violations")


def judged(entries: DataFrame) -> DataFrame:
    """The ledger from all entries so far: one row per download, dataset and constraint."""
    counts = entries.where("constraint_type in ('not_null', 'max_length')").groupBy(*ENTRY).agg(F.sum("rows_checked").alias("rows_checked"), F.sum("violations").alias("violations"))
    keys = entries.where("constraint_type = 'key'").groupBy("table_name", "fetch_id", "place_id").agg(F.sum("violations").alias("n"))
    known = keys.where("table_name = 'places'").select("place_id").distinct()
    broken = keys.where("table_name = 'places' and n > 1").unionByName(keys.where("table_name = 'prices'").join(known, "place_id", "left_anti"))
    broken = broken.groupBy("table_name", "fetch_id").agg(F.sum("n").alias("violations"))
    downloads = counts.where("table_name in ('places', 'prices')").groupBy("table_name", "fetch_id").agg(F.max("rows_checked").alias("rows_checked"))
    kind = F.when(F.col("table_name") == "places", "primary_key").otherwise("foreign_key")
    by_key = downloads.join(broken, ["table_name", "fetch_id"], "left").select(
        "table_name", "fetch_id", kind.alias("constraint_type"), F.lit("place_id").alias("column_name"), "rows_checked", F.coalesce("violations", F.lit(0)).alias("violations")
    )
    return counts.unionByName(by_key)


def update_ledger(spark: SparkSession, price_records: DataFrame, station_records: DataFrame, permit_rows: DataFrame, root: str) -> DataFrame:
    """Check what is new and return the whole ledger: ``table_name, fetch_id, constraint_type, column_name, rows_checked, violations``.

    Price and station records are new if they landed after all checked so far; a report edition is new if the ledger lacks it.
    A run that stops early leaves the ledger as it was.
    """
    batches = releases.current(spark, root)
    before = reduce(DataFrame.unionByName, batches.values()) if batches else None
    marks, editions = {}, []
    if before is not None:
        marks = {r.table_name: r.at for r in before.where("constraint_type = 'landed'").groupBy("table_name").agg(F.max("violations").alias("at")).collect()}
        editions = [r.fetch_id for r in before.where("table_name = 'places_details'").select("fetch_id").distinct().collect()]  # one a month

    def fresh(records: DataFrame, table: str) -> DataFrame:
        return records.where(F.col("landed_at") > F.timestamp_micros(F.lit(marks[table]))) if table in marks else records

    stations, quotes = fresh(station_records, "places"), fresh(price_records, "prices")
    permits = permit_rows.where(~F.col("fetch_id").isin(editions)) if editions else permit_rows
    places, prices = staging.build_places(stations), staging.build_prices(quotes)
    parts = [
        column_counts(places, PLACES), key_counts(places, PLACES), landed_to(stations, "places"),
        column_counts(prices, PRICES), key_counts(prices, PRICES), landed_to(quotes, "prices"),
        column_counts(staging.conform_places_details(staging.build_places_details(permits)), PLACES_DETAILS),
    ]
    entries = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    batch = f"batch_{len(batches):06d}"
    new = releases.commit(spark, root, releases.write_dataset(entries, root, batch))[batch]
    return judged(new if before is None else before.unionByName(new))


# --- reference SQL (DuckDB) for tests ------------------------------------------------------

def _counts_sql(spec: TableSpec, source: str) -> str:
    checks = [("not_null", c, f"{c} IS NULL") for c in spec.not_null] + [("max_length", c, f"length({c}) > {n}") for c, n in spec.bounded]
    return " UNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, fetch_id, '{kind}' AS constraint_type, '{c}' AS column_name, count(*) AS rows_checked, "
        f"count(*) FILTER (WHERE {bad}) AS violations FROM ({source}) GROUP BY fetch_id"
        for kind, c, bad in checks
    )


CONSTRAINT_LEDGER_SQL = f"""
{_counts_sql(PLACES, _PL)} UNION ALL {_counts_sql(PRICES, _PR)} UNION ALL {_counts_sql(PLACES_DETAILS, _PD)}
UNION ALL
SELECT 'places', fetch_id, 'primary_key', 'place_id', count(*), count(*) FILTER (WHERE place_id IS NOT NULL AND n > 1)
FROM (SELECT *, count(*) OVER (PARTITION BY fetch_id, place_id) AS n FROM ({_PL})) GROUP BY fetch_id
UNION ALL
SELECT 'prices', fetch_id, 'foreign_key', 'place_id', count(*),
       count(*) FILTER (WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM ({_PL}) WHERE place_id IS NOT NULL))
FROM ({_PR}) GROUP BY fetch_id
"""
