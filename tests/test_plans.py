"""Publication, incremental loads, partitioned export, landing and fetching."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surtidor.operators import staging
from surtidor.plans import jobs


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_repeated_runs_leave_earlier_results_readable(spark, tiny_folder):
    for job in (jobs.build_prices, jobs.quarantine_bad_quotes):
        first = job(spark, tiny_folder)
        rows = first.count()
        assert job(spark, tiny_folder).count() == rows == first.count()


def test_quarantine_of_no_rows_is_empty(spark, tiny_folder, scratch):
    for name in ("price_records", "station_records"):
        spark.read.parquet(f"{tiny_folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    got = jobs.quarantine_bad_quotes(spark, scratch)
    assert got.columns == ["fetch_id", "place_id", "fuel_type", "type_product", "price", "reason"] and got.count() == 0


def test_staged_price_files_are_the_parsed_quotes_in_staged_types(spark, small_folder):
    parsed = jobs.parse_price_files(spark, small_folder)
    records = parsed.select("fetch_id", F.col("place_id").alias("_place_id"), F.array(F.struct(F.col("type_product").alias("_type"), F.col("price_text").alias("_VALUE"))).alias("gas_price"))
    got = _multiset(jobs.stage_price_files(spark, small_folder))
    assert got and got == _multiset(staging.build_prices(records))


def _fake_transport(url, verify_tls, timeout):
    """Made-up answers for the test, keyed by the URL's last path part; no socket is opened."""
    code = url.rsplit("/", 1)[-1]
    if code == "ok":
        return 200, b"<places/>", None
    if code == "flaky":
        return None, None, "read timed out"
    return int(code), None, f"HTTP {code}"


def test_station_state_merges_downloads_into_persistent_versions(spark, tiny_folder, scratch):
    from surtidor.operators import stations
    from surtidor.sinks import versions

    records = spark.read.parquet(f"{tiny_folder}/station_records.parquet")
    ids = sorted(r[0] for r in records.select("fetch_id").distinct().collect())
    first, second = records.where(F.col("fetch_id").isin(ids[1::2])), records.where(F.col("fetch_id").isin(ids[0::2]))
    root = os.path.join(scratch, "state")
    for part in (first, second, first):
        old = versions.read_latest(spark, root)
        update = stations.station_state(part)
        versions.write_version(spark, update if old is None else stations.merge_station_state(old, update), root)
    assert versions.committed_versions(spark, root) == [1, 2, 3]
    state = versions.read_latest(spark, root)
    got = stations.current_stations_from_state(state, stations.latest_download(records))
    assert _multiset(got) == _multiset(stations.current_stations(records))
