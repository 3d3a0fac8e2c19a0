"""Jobs without a reference SQL statement, checked against brute-force Python versions."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from surtidor.functions import sql_text
from surtidor.operators import analytics, crossfeed, prices, staging, stations
from surtidor.plans import jobs
from tests.compare import duckdb_rows


def test_components_match_union_find(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        rows = duckdb.sql(
            f"SELECT _place_id, upper(trim(cre_id)) FROM read_parquet('{folder}/station_records.parquet') WHERE _place_id IS NOT NULL"
        ).fetchall()
        parent = {}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for pid, _ in rows:
            parent.setdefault(("s", pid), ("s", pid))
        for pid, permit in rows:
            if permit is not None:
                parent.setdefault(("p", permit), ("p", permit))
                a, b = find(("s", pid)), find(("p", permit))
                if a != b:
                    parent[a] = b
        groups = defaultdict(list)
        for node in list(parent):
            if node[0] == "s":
                groups[find(node)].append(node[1])
        expected = {pid: (min(g), len(g)) for g in groups.values() for pid in g}
        got = {r[0]: (r[1], r[2]) for r in jobs.station_components_by_permit(spark, folder).collect()}
        assert got == expected


def _tokens(name):
    n = unicodedata.normalize("NFD", name.replace("&amp;", "&").upper())
    n = "".join(c for c in n if not unicodedata.combining(c))
    return set(t for t in re.split(r"[^\w]+|_", n) if t)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(a)))


def test_fuzzy_duplicates_match_all_pairs(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        _, st = duckdb_rows(folder, f"SELECT place_id, name, longitude, latitude FROM ({sql_text.CURRENT_STATIONS}) WHERE is_active")
        pts = [(p, _tokens(n), lon, lat) for p, n, lon, lat in st if n is not None and lon is not None and lat is not None]
        pts = [x for x in pts if x[1]]
        expected = set()
        for i, (a, ta, lona, lata) in enumerate(pts):
            for b, tb, lonb, latb in pts[i + 1:]:
                sim = len(ta & tb) / len(ta | tb)
                if sim >= 0.8 and _haversine(lata, lona, latb, lonb) <= 1.0:
                    expected.add((min(a, b), max(a, b)))
        got = {(r[0], r[1]) for r in jobs.fuzzy_station_duplicates(spark, folder).collect()}
        assert got == expected


def test_approx_quantiles_within_rank_error(spark, small_folder):
    quotes = prices.valid_quotes(spark.read.parquet(f"{small_folder}/price_records.parquet"))
    by_product = defaultdict(list)
    for p, v in quotes.select("product", "price").collect():
        by_product[p].append(v)
    got = analytics.approx_price_quantiles(quotes).collect()
    assert len(got) == 19 * len(by_product)
    for product, values in by_product.items():
        values.sort()
        n = len(values)
        rows = sorted((r["q"], r["value"]) for r in got if r["product"] == product)
        assert [v for _, v in rows] == sorted(v for _, v in rows)
        for q, v in rows:
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, small_folder):
    quotes = prices.valid_quotes(spark.read.parquet(f"{small_folder}/price_records.parquet"))
    exact = {(r[0], r[1]): r[2] for r in quotes.groupBy(F.to_date("fetched_at").alias("d"), "product").agg(F.count_distinct("place_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in analytics.approx_distinct_stations_per_day(quotes).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.05 * n)


def test_sample_is_reproducible_and_within_bounds(spark, small_folder):
    current = jobs.current_prices(spark, small_folder)
    enriched = jobs.enrich_stations_with_permits(spark, small_folder)
    f = 0.3
    a = {tuple(r) for r in crossfeed.station_price_sample(current, enriched, fraction=f, seed=7).collect()}
    b = {tuple(r) for r in crossfeed.station_price_sample(current.repartition(3), enriched, fraction=f, seed=7).collect()}
    assert a == b
    pop = defaultdict(set)
    for pid, state in current.select("place_id").distinct().join(enriched.select("place_id", "state"), "place_id", "left").collect():
        pop[state].add(pid)
    for state, ids in pop.items():
        n = len(ids)
        chosen = sum(1 for pid, s in a if s == state)
        assert abs(chosen - f * n) <= 3 * math.sqrt(f * (1 - f) * n) + 1
        assert {pid for pid, s in a if s == state} <= ids


def test_stitch_joins_split_rows(spark):
    # Made-up report rows for the test: one row split over two pages, one split within a page.
    rows = [
        (1, 0, 0, ["T1", "P/1", "UNO", "E1", "1/1/2016", "2/1/2016", "Calle 1", "Centro", "01000", "Villa", "Norte"]),
        (1, 0, 1, ["T2", "P/2", "DOS", "E2", "1/1/2016", "2/1/2016", "Calle 2"]),
        (1, 2, 0, [None, None, None, None, None, None, None, "Sur", "02000", "Puerto", "Sur"]),
        (1, 2, 1, ["T3", "P/3", "TRES", "E3", "1/1/2016", "2/1/2016", "Calle 3", None, None, None, None]),
        (1, 2, 2, [None, None, None, None, None, None, None, "Este", "03000", "Rio", "Este", "extra"]),
        (1, 2, 3, [None, None, None, None, None, None, None, "Solo", "04000", "Rio", "Este"]),
        (2, 0, 0, ["T9", "P/9", "NUEVE", "E9", "", "", "Calle 9"]),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, page_no int, row_no int, cells array<string>")
    got = {(r["fetch_id"], r["page_no"], r["row_no"]): r for r in staging.stitch_split_report_rows(df).collect()}
    assert set(got) == {(1, 0, 0), (1, 0, 1), (1, 2, 1), (1, 2, 3), (2, 0, 0)}
    assert (got[(1, 0, 1)]["turn"], got[(1, 0, 1)]["colony"], got[(1, 0, 1)]["state"]) == ("T2", "Sur", "Sur")
    assert (got[(1, 2, 1)]["address"], got[(1, 2, 1)]["cp"]) == ("Calle 3", "03000")
    assert got[(1, 2, 3)]["turn"] is None and got[(1, 2, 3)]["colony"] == "Solo"
    assert got[(2, 0, 0)]["colony"] is None


def test_classifier_meets_quality_bar(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    from surtidor.operators import price_models

    reviews = spark.read.parquet(f"{folder}/price_reviews.parquet")
    records = spark.read.parquet(f"{folder}/price_records.parquet")
    fitted = price_models.train_error_model(reviews, price_models.price_context(records))
    assert fitted.cv_auc >= 0.85
    scored = price_models.score_quotes(records.limit(2000), fitted.model, price_models.price_context(records))
    bad = scored.where(~F.col("price_text").rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$") | F.col("price_text").isNull())
    assert bad.where(F.col("p_error") < 0.5).count() == 0
    assert scored.where((F.col("p_error") < 0) | (F.col("p_error") > 1)).count() == 0


def test_station_state_merge_is_order_free_and_idempotent(spark, small_folder):
    records = spark.read.parquet(f"{small_folder}/station_records.parquet")
    halves = records.randomSplit([0.5, 0.5], seed=3)
    merged = stations.merge_station_state(stations.station_state(halves[1]), stations.station_state(halves[0]))
    merged = stations.merge_station_state(merged, stations.station_state(halves[0]))
    direct = stations.station_state(records)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, direct.collect()))


def test_forecast_own_trend_matches_daily_series(spark, small_folder):
    from surtidor.operators import price_models

    daily = prices.daily_prices(spark.read.parquet(f"{small_folder}/price_records.parquet"))
    current = jobs.current_stations(spark, small_folder)
    got = {(r["place_id"], r["product"]): r for r in price_models.forecast_station_prices(daily, current, own_weight=1.0).collect()}
    series = defaultdict(list)
    for pid, product, day, price in daily.select("place_id", "product", "day", "price").collect():
        series[(pid, product)].append((day, price))
    assert set(got) == set(series)
    for key, rows in series.items():
        rows.sort()
        changes = [b[1] - a[1] for a, b in zip(rows, rows[1:])]
        recent = changes[-6:]
        trend = sum(recent) / len(recent) if recent else 0.0
        r = got[key]
        assert r["last_day"] == rows[-1][0] and r["last_price"] == rows[-1][1]
        assert (r["forecast_day"] - r["last_day"]).days == 1
        assert math.isclose(r["forecast_price"], rows[-1][1] + trend, rel_tol=1e-9, abs_tol=1e-9)
