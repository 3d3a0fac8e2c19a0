"""Staging: flatten feed records and report rows into the three staged datasets.

* ``build_prices``: one classified, typed row per quoted price.
* ``build_places``: one typed row per station record, unfiltered.
* ``name_cells`` / ``build_places_details``: report cells named by position, header rows
  dropped, postal code read as an integer.
* ``conform_places_details``: staged report rows converted to the declared table types.
* ``stitch_split_report_rows``: report rows that extraction split in two joined again.

All of them are narrow transformations (project, filter, generate) that fuse into a single
codegen stage over the scan, except the stitching, which needs each row's neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surtidor.functions import sql_text as _q

from surtidor.functions import (
    classify_fuel,
    parse_float32,
    parse_lenient_int,
    parse_report_date,
    strip_outer_space,
    to_int32,
)

# Names of the eleven report cells, in report order.
REPORT_CELL_NAMES = (
    "turn",
    "cre_id",
    "place_name",
    "place_code",
    "date_entry",
    "plenary_date",
    "address",
    "colony",
    "cp",
    "city",
    "state",
)
# The header rows of the report carry this exact text in the colony cell.
HEADER_COLONY_LABEL = "Colonia"
REPORT_KEYS = ("fetch_id", "page_no", "row_no")
REPORT_DATE_COLUMNS = ("date_entry", "plenary_date")


def build_prices(price_records: DataFrame) -> DataFrame:
    """One row per element of ``gas_price``; records with a NULL or empty array give none."""
    quotes = price_records.select("fetch_id", F.col("_place_id").alias("place_id"), F.explode("gas_price").alias("g"))
    return type_price_quotes(quotes.select("fetch_id", "place_id", F.col("g._type").alias("type_product"), F.col("g._VALUE").alias("price_text")))


def type_price_quotes(quotes: DataFrame, *keep: str) -> DataFrame:
    """Quotes ``(fetch_id, place_id, type_product, price_text)`` classified and in staged types, after the columns ``keep``."""
    return quotes.select(
        *keep,
        "fetch_id",
        to_int32(F.col("place_id")).alias("place_id"),
        classify_fuel(F.col("type_product")).alias("fuel_type"),
        "type_product",
        parse_float32(F.col("price_text")).alias("price"),
    )


def build_places(station_records: DataFrame, *keep: str) -> DataFrame:
    """One typed row per station record, after the columns ``keep``; nothing filtered, merged or trimmed."""
    return station_records.select(
        *keep,
        F.col("fetch_id"),
        to_int32(F.col("_place_id")).alias("place_id"),
        F.col("cre_id"),
        parse_float32(F.col("location.x")).alias("longitude"),
        parse_float32(F.col("location.y")).alias("latitude"),
        F.col("name").alias("place_name"),
    )


def _named(cells: Column) -> list[Column]:
    return [F.get(cells, i).alias(name) for i, name in enumerate(REPORT_CELL_NAMES)]


def name_cells(permit_rows: DataFrame) -> DataFrame:
    """Give each report row's cells their fixed names; short rows padded, extra cells dropped."""
    return permit_rows.select(*[F.col(k) for k in REPORT_KEYS], *_named(F.col("cells")))


def drop_header_rows(named: DataFrame, keep_null: bool = False) -> DataFrame:
    """Drop rows whose colony is exactly the header label (case-sensitive).

    A plain inequality also drops rows whose colony is NULL, as the staged dataset requires;
    ``keep_null=True`` keeps them.
    """
    colony = F.col("colony")
    if keep_null:
        return named.where(~colony.eqNullSafe(HEADER_COLONY_LABEL))
    return named.where(colony != F.lit(HEADER_COLONY_LABEL))


def build_places_details(permit_rows: DataFrame) -> DataFrame:
    """Staged report rows: named cells without header rows, postal code as an integer."""
    named = drop_header_rows(name_cells(permit_rows))
    return named.withColumn("cp", parse_lenient_int(F.col("cp")))


def conform_places_details(details: DataFrame) -> DataFrame:
    """Declared table types for staged report rows: ``turn_code`` and parsed dates."""
    return details.select(
        F.col("turn").alias("turn_code"),
        "cre_id",
        "place_name",
        "place_code",
        parse_report_date(F.col("date_entry")).alias("date_entry"),
        parse_report_date(F.col("plenary_date")).alias("plenary_date"),
        "address",
        "colony",
        "cp",
        "city",
        "state",
        *REPORT_KEYS,
    )


def date_parse_counts(details: DataFrame) -> DataFrame:
    """Per edition and date column: non-empty date texts and how many of them gave no date.

    ``details`` are staged report rows (``build_places_details``).
    """
    aggs = []
    for c in REPORT_DATE_COLUMNS:
        text = strip_outer_space(F.col(c))
        non_empty = text.isNotNull() & (text != F.lit(""))
        aggs.append(F.count_if(non_empty).alias(f"{c}__non_empty"))
        aggs.append(F.count_if(non_empty & parse_report_date(F.col(c)).isNull()).alias(f"{c}__failed"))
    per_edition = details.groupBy("fetch_id").agg(*aggs)
    return per_edition.select(
        "fetch_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__non_empty").alias("non_empty"),
                        F.col(f"{c}__failed").alias("failed"),
                    )
                    for c in REPORT_DATE_COLUMNS
                ]
            )
        ),
    )


def stitch_split_report_rows(permit_rows: DataFrame) -> DataFrame:
    """Join report rows that extraction split in two, then name the cells.

    A head row has cells 8-11 empty (NULL or missing) and something in cells 1-7; when the
    next row of the same edition (by page, then row) has cells 1-7 all NULL, the two become
    one row with the head's keys, the head's cells 1-7 and the next row's cells 8-11.

    The neighbour of a row is found inside its page with a window partitioned by page, so no
    task ever holds a whole edition; only the first and last row of each page go through a
    second, page-level window to link consecutive pages.
    """
    cells = F.col("cells")
    first7_all_null = F.forall(F.slice(F.concat(cells, F.array_repeat(F.lit(None).cast("string"), 11)), 1, 7), lambda x: x.isNull())
    last4_all_null = F.forall(F.slice(F.concat(cells, F.array_repeat(F.lit(None).cast("string"), 11)), 8, 4), lambda x: x.isNull())
    rows = permit_rows.select(
        *REPORT_KEYS,
        "cells",
        (last4_all_null & ~first7_all_null).alias("is_head"),
        first7_all_null.alias("is_tail"),
    )
    in_page = Window.partitionBy("fetch_id", "page_no").orderBy("row_no")
    rows = rows.select(
        "*",
        F.lead("cells").over(in_page).alias("next_cells"),
        F.lead("is_tail").over(in_page).alias("next_is_tail"),
        F.lag("is_head").over(in_page).alias("prev_is_head"),
        F.row_number().over(in_page).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy("fetch_id", "page_no")).alias("_n"),
    )
    pages = rows.groupBy("fetch_id", "page_no").agg(
        F.min(F.struct("row_no", "cells", "is_tail")).alias("first"),
        F.max(F.struct("row_no", "is_head")).alias("last"),
    )
    by_page = Window.partitionBy("fetch_id").orderBy("page_no")
    pages = pages.select(
        "fetch_id",
        "page_no",
        F.lead(F.col("first.cells")).over(by_page).alias("page_next_cells"),
        F.lead(F.col("first.is_tail")).over(by_page).alias("page_next_is_tail"),
        F.lag(F.col("last.is_head")).over(by_page).alias("page_prev_is_head"),
    )
    linked = rows.join(pages, ["fetch_id", "page_no"], "inner").select(
        *REPORT_KEYS,
        "cells",
        "is_head",
        "is_tail",
        F.when(F.col("_pos") == F.col("_n"), F.col("page_next_cells")).otherwise(F.col("next_cells")).alias("nxt"),
        F.when(F.col("_pos") == F.col("_n"), F.col("page_next_is_tail")).otherwise(F.col("next_is_tail")).alias("nxt_tail"),
        F.when(F.col("_pos") == 1, F.col("page_prev_is_head")).otherwise(F.col("prev_is_head")).alias("prv_head"),
    )
    joins_next = F.col("is_head") & F.coalesce(F.col("nxt_tail"), F.lit(False))
    consumed = F.col("is_tail") & F.coalesce(F.col("prv_head"), F.lit(False))
    merged_cells = F.when(
        joins_next,
        F.concat(F.slice(F.concat(cells, F.array_repeat(F.lit(None).cast("string"), 11)), 1, 7),
                 F.slice(F.concat(F.col("nxt"), F.array_repeat(F.lit(None).cast("string"), 11)), 8, 4)),
    ).otherwise(cells)
    kept = linked.where(~consumed).select(*REPORT_KEYS, merged_cells.alias("cells"))
    return name_cells(kept)


# --- reference SQL (DuckDB) for tests ------------------------------------------------------

_NAMED_CELLS = ", ".join(f"{_q.cell(i + 1)} AS {n}" for i, n in enumerate(REPORT_CELL_NAMES))

BUILD_PRICES_SQL = f"""
SELECT fetch_id, {_q.int32('_place_id')} AS place_id,
       CASE WHEN g._type = 'diesel' THEN 'diesel' ELSE 'gasolina' END AS fuel_type,
       g._type AS type_product, {_q.float32('g._VALUE')} AS price
FROM (SELECT fetch_id, _place_id, unnest(gas_price) AS g FROM price_records)
"""

BUILD_PLACES_SQL = f"""
SELECT fetch_id, {_q.int32('_place_id')} AS place_id, cre_id,
       {_q.float32('location.x')} AS longitude, {_q.float32('location.y')} AS latitude, name AS place_name
FROM station_records
"""

NAME_CELLS_SQL = f"SELECT fetch_id, page_no, row_no, {_NAMED_CELLS} FROM permit_rows"

BUILD_PLACES_DETAILS_SQL = f"""
SELECT fetch_id, page_no, row_no, turn, cre_id, place_name, place_code, date_entry, plenary_date, address, colony,
       {_q.lenient_int('cp')} AS cp, city, state
FROM ({NAME_CELLS_SQL}) WHERE colony <> 'Colonia'
"""

CONFORM_PLACES_DETAILS_SQL = f"""
SELECT turn AS turn_code, cre_id, place_name, place_code, {_q.report_date('date_entry')} AS date_entry,
       {_q.report_date('plenary_date')} AS plenary_date, address, colony, cp, city, state, fetch_id, page_no, row_no
FROM ({BUILD_PLACES_DETAILS_SQL})
"""

DATE_PARSE_FAILURES_SQL = f"""
SELECT fetch_id, column_name, count(*) FILTER (WHERE non_empty) AS non_empty,
       count(*) FILTER (WHERE non_empty AND parsed IS NULL) AS failed
FROM (
  SELECT fetch_id, 'date_entry' AS column_name, coalesce({_q.trim_ws('date_entry')}, '') <> '' AS non_empty,
         {_q.report_date('date_entry')} AS parsed FROM ({BUILD_PLACES_DETAILS_SQL})
  UNION ALL
  SELECT fetch_id, 'plenary_date', coalesce({_q.trim_ws('plenary_date')}, '') <> '',
         {_q.report_date('plenary_date')} FROM ({BUILD_PLACES_DETAILS_SQL})
) GROUP BY fetch_id, column_name
"""

STITCH_SPLIT_REPORT_ROWS_SQL = f"""
WITH r AS (
  SELECT fetch_id, page_no, row_no, cells,
         list_concat(cells, [NULL::VARCHAR, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL])[1:11] AS c
  FROM permit_rows
), f AS (
  SELECT *, list_bool_and(list_transform(c[1:7], lambda x: x IS NULL)) AS first_null,
            list_bool_and(list_transform(c[8:11], lambda x: x IS NULL)) AS last_null
  FROM r
), s AS (
  SELECT *, (last_null AND NOT first_null) AS is_head, first_null AS is_tail,
         lead(c) OVER w AS next_c, lead(first_null) OVER w AS next_tail,
         lag(last_null AND NOT first_null) OVER w AS prev_head
  FROM f WINDOW w AS (PARTITION BY fetch_id ORDER BY page_no, row_no)
), m AS (
  SELECT fetch_id, page_no, row_no,
         CASE WHEN is_head AND coalesce(next_tail, false) THEN list_concat(c[1:7], next_c[8:11]) ELSE c END AS cells
  FROM s WHERE NOT (is_tail AND coalesce(prev_head, false))
)
SELECT fetch_id, page_no, row_no, {_NAMED_CELLS} FROM m
"""
