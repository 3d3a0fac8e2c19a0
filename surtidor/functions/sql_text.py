"""SQL expression templates (DuckDB dialect) for the reference queries kept beside the jobs.

Each reference query restates what a job returns in plain SQL over the landed tables,
registered as views under their table names. Tests run them on DuckDB and compare the
results with the Spark jobs. These templates mirror the column functions of this package.
"""

from __future__ import annotations

DECIMAL_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
LENIENT_INT_RE = r"([+-]?\d+)(\.\d+)?"


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def decimal(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def float32(x: str) -> str:
    return f"CAST({decimal(x)} AS FLOAT)"


def int32(x: str) -> str:
    return f"(CASE WHEN {x} BETWEEN -2147483648 AND 2147483647 THEN CAST({x} AS INTEGER) END)"


def lenient_int(x: str) -> str:
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{LENIENT_INT_RE}') "
        f"THEN TRY_CAST(regexp_extract({t}, '^{LENIENT_INT_RE}$', 1) AS INTEGER) END)"
    )


def report_date(x: str) -> str:
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN TRY_CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def collapse(x: str) -> str:
    return rf"regexp_replace({trim_ws(x)}, '\s+', ' ', 'g')"


def product(x: str) -> str:
    return f"nullif(strip_accents(lower({collapse(x)})), '')"


def permit(x: str) -> str:
    return f"upper({trim_ws(x)})"


def region(x: str) -> str:
    return f"strip_accents(upper({collapse(x)}))"


def utc_day(x: str) -> str:
    return f"CAST(({x} AT TIME ZONE 'UTC') AS DATE)"


def naive_utc(sql: str, columns: list[str]) -> str:
    """The query with its timestamp columns as plain UTC timestamps, like Spark returns them."""
    replaced = ", ".join(f"({c} AT TIME ZONE 'UTC') AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"


def cell(i: int) -> str:
    """1-based cell of a report row, NULL when missing."""
    return f"(CASE WHEN len(cells) >= {i} THEN cells[{i}] END)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
    )


VALID_QUOTES = f"""
SELECT fetch_id, fetched_at, _place_id AS place_id, {product('g._type')} AS product, {decimal('g._VALUE')} AS price
FROM (SELECT fetch_id, fetched_at, _place_id, unnest(gas_price) AS g FROM price_records WHERE _place_id IS NOT NULL)
WHERE {product('g._type')} IS NOT NULL AND {decimal('g._VALUE')} > 0
"""

DOWNLOAD_PRICES = f"""
SELECT place_id, product, fetch_id, fetched_at, min(price) AS price FROM ({VALID_QUOTES}) GROUP BY ALL
"""

CURRENT_PRICES = f"""
SELECT place_id, product, price, fetch_id, fetched_at FROM ({DOWNLOAD_PRICES})
QUALIFY row_number() OVER (PARTITION BY place_id, product ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

DAILY_PRICES = f"""
SELECT place_id, product, {utc_day('fetched_at')} AS day, price FROM ({DOWNLOAD_PRICES})
QUALIFY row_number() OVER (PARTITION BY place_id, product, {utc_day('fetched_at')} ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

STATION_PICK_ORDER = "cre_id ASC NULLS LAST, name ASC NULLS LAST, location.x ASC NULLS LAST, location.y ASC NULLS LAST"

CURRENT_STATIONS = f"""
WITH latest AS (
  SELECT fetched_at, fetch_id FROM station_records ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
), picked AS (
  SELECT _place_id AS place_id, cre_id, name, location.x AS x, location.y AS y, fetch_id, fetched_at,
         min(fetched_at) OVER (PARTITION BY _place_id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY _place_id) AS last_seen
  FROM station_records WHERE _place_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _place_id ORDER BY fetched_at DESC, fetch_id DESC, {STATION_PICK_ORDER}) = 1
)
SELECT place_id, cre_id, name, {decimal('x')} AS longitude, {decimal('y')} AS latitude, first_seen, last_seen,
       (p.fetch_id = l.fetch_id AND p.fetched_at = l.fetched_at) AS is_active
FROM picked p, latest l
"""

EDITION_TIMES = """
SELECT e.fetch_id, a.requested_at FROM (SELECT DISTINCT fetch_id FROM permit_rows) e
LEFT JOIN fetch_attempts a USING (fetch_id)
"""

LATEST_EDITION = f"(SELECT fetch_id FROM ({EDITION_TIMES}) ORDER BY requested_at DESC NULLS LAST, fetch_id DESC LIMIT 1)"

REPORT_ROWS = f"""
SELECT fetch_id, page_no, row_no, {cell(2)} AS cre_id, {permit(cell(2))} AS permit,
       {region(cell(11))} AS state_norm, {region(cell(10))} AS city_norm, {lenient_int(cell(9))} AS cp_int,
       {report_date(cell(5))} AS date_entry_date,
       {cell(7)} AS address, {cell(8)} AS colony, {cell(9)} AS cp, {cell(10)} AS city, {cell(11)} AS state
FROM permit_rows
WHERE {cell(8)} IS DISTINCT FROM 'Colonia' AND {cell(2)} IS NOT NULL
"""

ENRICHED_STATIONS = f"""
WITH facts AS (
  SELECT r.permit, r.state_norm AS state, r.city_norm AS city, r.cp_int AS cp, r.date_entry_date AS date_entry
  FROM ({REPORT_ROWS}) r LEFT JOIN ({EDITION_TIMES}) e USING (fetch_id)
  QUALIFY row_number() OVER (PARTITION BY r.permit ORDER BY e.requested_at DESC NULLS LAST, r.fetch_id DESC, r.page_no, r.row_no) = 1
)
SELECT s.place_id, {permit('s.cre_id')} AS permit, f.permit IS NOT NULL AS matched, f.state, f.city, f.cp, f.date_entry
FROM ({CURRENT_STATIONS}) s LEFT JOIN facts f ON f.permit = {permit('s.cre_id')}
"""
