"""Physical plans: staging stays one stage, filters and projections reach the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from surtidor.functions.parsing import DECIMAL_PATTERN
from surtidor.operators import  price_models, prices, staging
from surtidor.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_has_no_shuffle_and_no_python(spark, small_folder):
    builds = {"price_records": staging.build_prices, "station_records": staging.build_places, "permit_rows": staging.build_places_details}
    for table, build in builds.items():
        plan = _plan(build(spark.read.parquet(f"{small_folder}/{table}.parquet")))
        assert "Scan parquet" in plan
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def _plan_without_large_broadcasts(spark, build, threshold="65536"):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_quotes_are_not_gathered_by_product_when_scored(spark, small_folder):
    records = spark.read.parquet(f"{small_folder}/price_records.parquet")
    quotes = records.select("fetch_id", F.col("_place_id").alias("place_id"), F.explode("gas_price").alias("g")).selectExpr("*", "g._type as type_product", "g._VALUE as price_text")
    plan = _plan_without_large_broadcasts(spark, lambda: price_models.quote_features(quotes, price_models.price_context(records)))
    assert "hashpartitioning(product#" not in plan


def test_download_filter_and_columns_reach_the_scan(spark, small_folder):
    records = spark.read.parquet(f"{small_folder}/price_records.parquet")
    df = staging.build_prices(records.where(F.col("fetch_id") == F.lit(1000)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(fetch_id), EqualTo(fetch_id,1000)" in plan
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_current_prices_is_one_partial_aggregation(spark, small_folder):
    plan = jobs.current_prices(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan


def test_top_k_is_cut_before_the_shuffle(spark, small_folder):
    df = jobs.top_expensive_stations(spark, small_folder)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_neighbour_search_collapses_locations_before_the_shuffle(spark, small_folder):
    df = jobs.cheapest_nearby_station(spark, small_folder)
    df.write.format("noop").mode("overwrite").save()
    assert _plan(df).count("WindowGroupLimit") >= 2


def test_price_texts_are_matched_once(spark):
    """Quotes are kept or dropped by the number in their text; the kept ones only need converting."""
    quote = F.array(F.struct(F.col("id").cast("string").alias("_VALUE"), F.lit("regular").alias("_type")))
    records = spark.range(3).select(F.col("id").alias("_place_id"), quote.alias("gas_price"), F.col("id").alias("fetch_id"), F.timestamp_seconds("id").alias("fetched_at"))
    quotes = prices.valid_quotes(records)
    assert quotes._jdf.queryExecution().optimizedPlan().toString().count(DECIMAL_PATTERN) == 1
    assert sorted(r.price for r in quotes.collect()) == [1.0, 2.0]


def test_download_prices_are_compared_within_days_where_they_are(spark, small_folder):
    """One sort after one shuffle finds a day's downloads and price steps; no task collects quotes before that."""
    quotes = prices.valid_quotes(spark.read.parquet(f"{small_folder}/price_records.parquet"))
    plan = _plan(prices.price_steps(prices.download_prices(quotes)))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Aggregate" not in plan
