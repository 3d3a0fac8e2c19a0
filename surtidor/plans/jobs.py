"""Job entry points: each takes a session and the folder holding the landed tables.

A job reads the tables it needs with :func:`surtidor.sources.tables.read_table` and returns
the result DataFrame without running it, so callers can write, show or explain it. Jobs that
publish or persist something also take their output location from the session (see
:mod:`surtidor.sinks.storage`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surtidor.operators import analytics, constraints, crossfeed, fetch_log, geo, permits, price_audit, price_models, prices, staging, stations
from surtidor.plans import backfill, constraint_ledger as ledger, dictionary, ingest, refresh
from surtidor.sinks import releases, specs, storage, versions, warehouse
from surtidor.sources import landing, report_pages, xml_feeds
from surtidor.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _out(spark: SparkSession, folder: str, job: str) -> str:
    return storage.job_path(spark, job, storage.source_tag(folder))


# --- staging -----------------------------------------------------------------------------


def _staged_dataset(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Write a staged dataset as Parquet, make it the current one of its name, and read it back."""
    root = _out(spark, folder, "staged")
    return releases.commit(spark, root, releases.write_dataset(df, root, name))[name]


def build_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Staged prices: one classified, typed row per quoted price of every download (written as Parquet)."""
    return _staged_dataset(spark, folder, "prices", staging.build_prices(_t(spark, folder, "price_records")))


def build_places(spark: SparkSession, folder: str) -> DataFrame:
    """Staged places: one typed row per station record of every download (written as Parquet)."""
    return _staged_dataset(spark, folder, "places", staging.build_places(_t(spark, folder, "station_records")))


def name_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with their eleven cells named, headers included."""
    return staging.name_cells(_t(spark, folder, "permit_rows"))


def build_places_details(spark: SparkSession, folder: str) -> DataFrame:
    """Staged report rows without header rows, postal code as an integer (written as Parquet)."""
    return _staged_dataset(spark, folder, "places_details", staging.build_places_details(_t(spark, folder, "permit_rows")))


def conform_places_details(spark: SparkSession, folder: str) -> DataFrame:
    """Staged report rows in the declared table types.

    Also writes, per edition and date column, how many non-empty date texts became NULL.
    """
    details = staging.build_places_details(_t(spark, folder, "permit_rows"))
    report = storage.job_path(spark, "date_parse_report", storage.source_tag(folder))
    staging.date_parse_counts(details).write.mode("overwrite").parquet(report)
    return staging.conform_places_details(details)


def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition and date column: non-empty date texts and how many failed to parse."""
    return staging.date_parse_counts(staging.build_places_details(_t(spark, folder, "permit_rows")))


def stitch_split_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with rows split by extraction joined again, cells named."""
    return staging.stitch_split_report_rows(_t(spark, folder, "permit_rows"))


# --- prices ------------------------------------------------------------------------------


def normalize_product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical product name and usage count of every raw product label."""
    return prices.normalize_product_labels(_t(spark, folder, "price_records"))


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid price per station and product."""
    return prices.current_prices(_t(spark, folder, "price_records"))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a station's download price for a product."""
    return prices.price_change_events(_t(spark, folder, "price_records"))


def dedupe_price_records(spark: SparkSession, folder: str) -> DataFrame:
    """Price records without exact repeats."""
    return prices.dedupe_price_records(_t(spark, folder, "price_records"))


# --- stations ----------------------------------------------------------------------------


def _stations_now(spark: SparkSession, folder: str) -> DataFrame:
    """The current station table computed from all station records, without persisting it."""
    return stations.current_stations(_t(spark, folder, "station_records"))


def current_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the station downloads into the persistent station state; returns the current table.

    The state is a new committed version of the merged fold; merging a download again
    changes nothing.
    """
    records = _t(spark, folder, "station_records")
    root = _out(spark, folder, "station_state")
    old = versions.read_latest(spark, root)
    update = stations.station_state(records)
    merged = update if old is None else stations.merge_station_state(old, update)
    state = versions.write_version(spark, merged, root)
    return stations.current_stations_from_state(state, stations.latest_download(records))


def station_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned history of each station's permit, name and coordinates.

    New downloads are merged into the stored listings (one chosen record per station and
    download); versions and their validity are derived from the listings, so a new
    download closes the versions it supersedes.
    """
    records = _t(spark, folder, "station_records")
    root = _out(spark, folder, "station_listings")
    old = versions.read_latest(spark, root)
    listings = stations.station_listings(records) if old is None else stations.merge_station_listings(old, records)
    return stations.station_history(versions.write_version(spark, listings, root))


def snapshot_diff_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations added, removed or changed between consecutive station downloads."""
    return stations.snapshot_diff_stations(_t(spark, folder, "station_records"))


def station_churn_by_download(spark: SparkSession, folder: str) -> DataFrame:
    """Per station download: listed, added, removed and changed stations."""
    return stations.station_churn_by_download(_t(spark, folder, "station_records"))


def normalize_station_names(spark: SparkSession, folder: str) -> DataFrame:
    """Clean display name of each current station."""
    return stations.normalize_station_names(_stations_now(spark, folder))


def duplicate_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Permits claimed by more than one current station."""
    return stations.duplicate_permits(_stations_now(spark, folder))


def station_components_by_permit(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of station ids linked through shared permits."""
    return stations.station_components_by_permit(_t(spark, folder, "station_records"))


# --- permits -----------------------------------------------------------------------------


def enrich_stations_with_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Current stations with state, city, postal code and entry date from the report."""
    return permits.enrich_stations_with_permits(
        _stations_now(spark, folder), _t(spark, folder, "permit_rows"), _t(spark, folder, "fetch_attempts")
    )


def permit_station_match(spark: SparkSession, folder: str) -> DataFrame:
    """Current stations reconciled with the permits of the latest report edition."""
    return permits.permit_station_match(
        _stations_now(spark, folder), _t(spark, folder, "permit_rows"), _t(spark, folder, "fetch_attempts")
    )


def permit_edition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Permits added, removed or changed between consecutive report editions."""
    return permits.permit_edition_changes(_t(spark, folder, "permit_rows"), _t(spark, folder, "fetch_attempts"))


def postal_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes placed in more than one state by the latest report edition."""
    return permits.postal_code_conflicts(_t(spark, folder, "permit_rows"), _t(spark, folder, "fetch_attempts"))


# --- checks ------------------------------------------------------------------------------


def _staged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    places = staging.build_places(_t(spark, folder, "station_records"))
    prices_ = staging.build_prices(_t(spark, folder, "price_records"))
    details = staging.conform_places_details(staging.build_places_details(_t(spark, folder, "permit_rows")))
    return places, prices_, details


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the declared NOT NULL columns of the three conformed datasets."""
    return constraints.check_not_null(*_staged(spark, folder))


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long value counts of the declared VARCHAR columns of the three conformed datasets."""
    return constraints.check_max_length(*_staged(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids repeated within one station download."""
    return constraints.check_primary_key(staging.build_places(_t(spark, folder, "station_records")))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Price station ids without any station record."""
    return constraints.check_foreign_key(
        staging.build_prices(_t(spark, folder, "price_records")), staging.build_places(_t(spark, folder, "station_records"))
    )


def constraint_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations per download; a run checks only what landed since the last one."""
    tables = [_t(spark, folder, name) for name in ("price_records", "station_records", "permit_rows")]
    return ledger.update_ledger(spark, *tables, _out(spark, folder, "constraint_ledger"))


# --- fetch log ---------------------------------------------------------------------------


def latest_usable_download(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: the latest usable download and attempts since."""
    return fetch_log.latest_usable_download(_t(spark, folder, "fetch_attempts"))


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Download outcomes per feed and day."""
    return fetch_log.fetch_health(_t(spark, folder, "fetch_attempts"))


def feed_freshness_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time between consecutive usable downloads of each feed."""
    return fetch_log.feed_freshness_gaps(_t(spark, folder, "fetch_attempts"))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per download of both XML feeds: records landed more than a day late."""
    return fetch_log.late_records(_t(spark, folder, "price_records"), _t(spark, folder, "station_records"))


# --- price analytics ---------------------------------------------------------------------


def _current_and_enriched(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return current_prices(spark, folder), enrich_stations_with_permits(spark, folder)


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return prices.daily_prices(_t(spark, folder, "price_records"))


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.valid_quotes(_t(spark, folder, "price_records"))


def price_stats_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current price statistics per state and product."""
    return analytics.price_stats_by_state(*_current_and_enriched(spark, folder))


def daily_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily national price index per product."""
    return analytics.daily_price_index(_daily(spark, folder))


def price_percentiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price percentiles per product over all valid quotes."""
    return analytics.price_percentiles_by_product(_quotes(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quantiles per product at every 5 percent."""
    return analytics.approx_price_quantiles(_quotes(spark, folder))


def approx_distinct_stations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct quoting stations per day and product."""
    return analytics.approx_distinct_stations_per_day(_quotes(spark, folder))


def top_expensive_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most expensive stations per state and product."""
    return analytics.top_expensive_stations(*_current_and_enriched(spark, folder))


def station_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Active stations per 0.1-degree cell."""
    return analytics.station_density_grid(_stations_now(spark, folder))


def rolling_7day_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day average daily price per station and product."""
    return analytics.rolling_7day_avg_price(_daily(spark, folder))


def price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each station's daily prices per product."""
    return analytics.price_volatility(_daily(spark, folder))


def premium_regular_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Current premium-minus-regular spread per station."""
    return analytics.premium_regular_spread(current_prices(spark, folder))


def state_product_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Average current price per state, one column per main product."""
    return analytics.state_product_pivot(*_current_and_enriched(spark, folder))


def price_rollup_state_city(spark: SparkSession, folder: str) -> DataFrame:
    """Average current prices at city, state and national level."""
    return analytics.price_rollup_state_city(*_current_and_enriched(spark, folder))


def fuel_mix_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Products each station currently sells."""
    return analytics.fuel_mix_per_station(current_prices(spark, folder))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of current prices per product in bins of 0.50."""
    return analytics.price_histogram(current_prices(spark, folder))


def price_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily price series per station and product."""
    return analytics.price_gap_fill(_daily(spark, folder))


def station_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices of every station with its standing in its city's market."""
    return analytics.station_daily_mart(price_gap_fill(spark, folder), enrich_stations_with_permits(spark, folder))


def product_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: correlation of daily average regular and premium prices."""
    return analytics.product_price_correlation(_daily(spark, folder), enrich_stations_with_permits(spark, folder))


def invalid_quote_share_by_download(spark: SparkSession, folder: str) -> DataFrame:
    """Per price download: share of quotes that are not valid quotes."""
    return analytics.invalid_quote_share_by_download(_t(spark, folder, "price_records"))


def price_dispersion_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of current prices among the stations of each city and product."""
    return analytics.price_dispersion_by_city(*_current_and_enriched(spark, folder))


def price_by_permit_age(spark: SparkSession, folder: str) -> DataFrame:
    """Current prices by the year the station's permit entered the register."""
    return analytics.price_by_permit_age(*_current_and_enriched(spark, folder))


# --- geography ---------------------------------------------------------------------------


def cheapest_nearby_station(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest other station within 5 km per station and product."""
    return geo.cheapest_nearby_station(current_prices(spark, folder), _stations_now(spark, folder))


def coordinate_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Active stations with missing, zero, swapped or out-of-country coordinates."""
    return geo.coordinate_validation(_stations_now(spark, folder))


def impute_missing_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates for active stations without them, from same-postal-code stations."""
    return geo.impute_missing_coordinates(_stations_now(spark, folder), enrich_stations_with_permits(spark, folder))


def fuzzy_station_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Nearby active stations with near-identical names."""
    return geo.fuzzy_station_duplicates(_stations_now(spark, folder))


def station_market_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Active stations clustered into local markets by k-means."""
    return geo.station_market_clusters(_stations_now(spark, folder))


# --- across feeds ------------------------------------------------------------------------


def stations_without_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Listed stations that never had a valid price."""
    return crossfeed.stations_without_prices(_stations_now(spark, folder), _quotes(spark, folder))


def price_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per price download: listed, quoted, covered and unknown stations."""
    return crossfeed.price_feed_coverage(_t(spark, folder, "price_records"), _t(spark, folder, "station_records"), _quotes(spark, folder))


def prices_with_station_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Valid quotes with the station's permit and name as of the download."""
    history = stations.station_history(stations.station_listings(_t(spark, folder, "station_records")))
    return crossfeed.prices_with_station_asof(_quotes(spark, folder), history)


def price_outliers_robust_z(spark: SparkSession, folder: str) -> DataFrame:
    """Station daily prices far from the day's national distribution."""
    return crossfeed.price_outliers_robust_z(_daily(spark, folder))


def station_price_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible stratified sample of priced stations for audits."""
    return crossfeed.station_price_sample(*_current_and_enriched(spark, folder))


def quarantine_bad_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged price rows that break a declared constraint, with the first reason.

    Every staged row is written once, below ``outcome=valid`` or ``outcome=quarantined``; each
    of the two folders can be read as a table of its own.
    """
    quotes, places = staging.build_prices(_t(spark, folder, "price_records")), staging.build_places(_t(spark, folder, "station_records"))
    split = storage.write_run(
        constraints.split_price_rows(quotes, places), "price_quarantine", storage.source_tag(folder), partition_by=("outcome",)
    )
    return split.where(F.col("outcome") == "quarantined").drop("outcome")


# --- price audits --------------------------------------------------------------------------


def repair_price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote with misprints repaired; rejected ones are also a table of their own, with their original text.

    The rows are written once, below ``outcome=usable`` or ``outcome=rejected``.
    """
    repaired = price_audit.repair_price_quotes(_t(spark, folder, "price_records"))
    outcome = F.when(F.col("status") == "rejected", "rejected").otherwise("usable")
    return storage.write_run(repaired.withColumn("outcome", outcome), "price_repairs", storage.source_tag(folder), partition_by=("outcome",)).drop("outcome")


def price_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How many days prices last, per product."""
    return price_audit.price_survival(_t(spark, folder, "price_records"))


def reconcile_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Prices on which landed files and loaded records of the same downloads disagree."""
    files = _t(spark, folder, "feed_files")
    downloads = files.where(F.col("feed") == "prices").select("fetch_id")
    return price_audit.reconcile_price_files(xml_feeds.parse_price_files(files), downloads, _t(spark, folder, "price_records"))


def price_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose price changes nearby stations follow."""
    return price_audit.price_followers(_t(spark, folder, "price_records"), _stations_now(spark, folder))


# --- XML feed files ----------------------------------------------------------------------


def parse_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed price XML files parsed into one row per quoted price; malformed counts written aside."""
    records = storage.materialize(xml_feeds.price_file_records(_t(spark, folder, "feed_files")))
    side = _out(spark, folder, "malformed_price_records")
    xml_feeds.malformed_counts(records, xml_feeds.FILE_KEYS).write.mode("overwrite").parquet(side)
    return xml_feeds.price_quotes_of(records, xml_feeds.FILE_KEYS)


def stage_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged prices straight from the landed price XML files (written as Parquet)."""
    quotes = xml_feeds.parse_price_files(_t(spark, folder, "feed_files"))
    return _staged_dataset(spark, folder, "price_files", staging.type_price_quotes(quotes))


def parse_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed station XML files parsed into one row per station record; malformed counts written aside."""
    records = storage.materialize(xml_feeds.station_file_records(_t(spark, folder, "feed_files")))
    side = _out(spark, folder, "malformed_station_records")
    xml_feeds.malformed_counts(records, xml_feeds.FILE_KEYS).write.mode("overwrite").parquet(side)
    return xml_feeds.station_rows_of(records, xml_feeds.FILE_KEYS)


def validate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files classified before parsing."""
    return xml_feeds.validate_feed_files(_t(spark, folder, "feed_files"))


def infer_xml_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Record schema of each XML feed inferred from the landed files."""
    return xml_feeds.infer_xml_schema(spark, _t(spark, folder, "feed_files"))


def stage_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged prices and places from all landed XML files, committed as one; returns the prices."""
    return ingest.stage_feed_files(spark, _t(spark, folder, "feed_files"), _out(spark, folder, "staged_files"))["prices"]


# --- permit report files --------------------------------------------------------------------


def pdf_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of every landed permit report, with the size of their content."""
    pages = report_pages.report_pages(_t(spark, folder, "report_files"))
    return pages.groupBy("file_id", "page_no").agg(F.sum(F.octet_length("stream")).alias("n_bytes"))


def pdf_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of cell texts of the ruled table on each page of every landed permit report."""
    return report_pages.report_tables(_t(spark, folder, "report_files"))


def stage_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Staged permit rows from the bytes of all landed reports (written as Parquet)."""
    return ingest.stage_report_files(spark, _t(spark, folder, "report_files"), _out(spark, folder, "staged_reports"))["places_details"]


# --- publication, loads and landing --------------------------------------------------------


def replace_prices_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest usable price download as the prices table; returns what readers see."""
    refresh.replace_prices_table(
        spark, _t(spark, folder, "fetch_attempts"), _t(spark, folder, "price_records"), _out(spark, folder, "tables")
    )
    return warehouse.published(spark, specs.PRICES)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh places, prices and places_details; one outcome row per table."""
    outcomes = refresh.refresh_all(
        spark,
        _t(spark, folder, "fetch_attempts"),
        _t(spark, folder, "price_records"),
        _t(spark, folder, "station_records"),
        _t(spark, folder, "permit_rows"),
        _out(spark, folder, "refresh"),
    )
    return refresh.outcomes_frame(spark, outcomes)


def backfill_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse as it stood after each past price download; one row per release and table."""
    tables = [_t(spark, folder, name) for name in ("fetch_attempts", "price_records", "station_records", "permit_rows")]
    return backfill.backfill_releases(spark, *tables, _out(spark, folder, "releases"))


def warehouse_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three tables into a new schema and describe every column: declared type, comment, and how it is filled."""
    root, schema = _out(spark, folder, "dictionary"), f"{specs.WAREHOUSE_SCHEMA}_{uuid.uuid4().hex[:12]}"
    tables = [_t(spark, folder, name) for name in ("fetch_attempts", "price_records", "station_records", "permit_rows")]
    return dictionary.describe_warehouse(spark, refresh.refresh_all(spark, *tables, root, schema), root, schema)


def incremental_price_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new price downloads to the price history exactly once; returns the history."""
    return refresh.load_price_history(spark, _t(spark, folder, "price_records"), _out(spark, folder, "price_history"))


def export_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quote history partitioned by download date; returns the folder read back."""
    target = _out(spark, folder, "price_export")
    refresh.export_price_history(refresh.quotes_with_fetch_date(_t(spark, folder, "price_records")), target)
    back = spark.read.parquet(target)
    return back.select("fetch_date", "fetch_id", "place_id", "fuel_type", "type_product", "price")


def land_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every landed file body of a successful download to shared storage."""
    target = _out(spark, folder, "landing")
    return landing.land_files(_t(spark, folder, "feed_files"), _t(spark, folder, "fetch_attempts"), target)


def ingest_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded answers to feed requests taken to staged data; one row per download with its outcome."""
    return ingest.ingest_answers(spark, _t(spark, folder, "recorded_answers"), _out(spark, folder, "ingest"))


def fetch_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Download every feed URL of the attempts log on the executors (status, body, error)."""
    manifest = landing.feed_manifest(_t(spark, folder, "fetch_attempts"))
    return landing.fetch_urls(manifest, timeout=5.0, retries=1, backoff=0.5)


# --- models ------------------------------------------------------------------------------


def price_error_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every quoted price with the probability that it is an error."""
    return price_models.price_error_classifier(
        spark, _t(spark, folder, "price_reviews"), _t(spark, folder, "price_records"), _out(spark, folder, "price_error_model")
    )


def forecast_station_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day price forecast per station and product."""
    return price_models.forecast_station_prices(_daily(spark, folder), _stations_now(spark, folder))
