"""Price analytics over current and daily prices.

Inputs are the small derived tables of :mod:`surtidor.operators.prices` (one row per station
and product, or per station, product and day) joined with the station's state from the
permit report. Aggregations are partial on the map side; windows are partitioned by station
and product, whose size is bounded by the number of days, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surtidor.functions import sql_text as _q
from surtidor.functions import NON_BLANK_LABEL, parse_decimal, utc_day

QUANTILE_STEPS = [round(0.05 * i, 2) for i in range(1, 20)]
MAIN_PRODUCTS = ("regular", "premium", "diesel")


def with_state(current: DataFrame, enriched: DataFrame, cols: tuple[str, ...] = ("state",)) -> DataFrame:
    """Current prices with columns of their station from the enriched station table."""
    return current.join(enriched.select("place_id", *cols), "place_id", "left")


def price_stats_by_state(current: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per (state, product): stations, minimum, average and maximum current price."""
    rows = with_state(current, enriched)
    return rows.groupBy("state", "product").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


def daily_price_index(daily: DataFrame) -> DataFrame:
    """Per (day, product): stations quoting, mean and exact median of their daily prices."""
    return daily.groupBy("day", "product").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg("price").alias("avg_price"),
        F.median("price").alias("median_price"),
    )


def price_percentiles_by_product(quotes: DataFrame) -> DataFrame:
    """Exact continuous 10th, 50th and 90th percentiles of all valid quotes per product.

    Quotes are first counted per (product, price) with a map-side combine, so the exact
    percentile runs over distinct prices with their frequencies, never over raw quotes.
    """
    freq = quotes.groupBy("product", "price").agg(F.count(F.lit(1)).alias("n"))
    agg = freq.groupBy("product").agg(
        F.sum("n").alias("n_quotes"),
        F.expr("percentile(price, array(0.1, 0.5, 0.9), n)").alias("p"),
    )
    return agg.select("product", "n_quotes", *[F.col("p")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))])


def approx_price_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles at every 5 percent per product in one pass (relative rank error 1/accuracy)."""
    agg = quotes.groupBy("product").agg(F.percentile_approx("price", QUANTILE_STEPS, accuracy).alias("v"))
    return agg.select(
        "product",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILE_STEPS]).alias("q"), F.col("v").alias("value"))),
    )


def approx_distinct_stations_per_day(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations with a valid quote per (UTC day, product), HyperLogLog++."""
    days = quotes.withColumn("day", utc_day(F.col("fetched_at")))
    return days.groupBy("day", "product").agg(F.approx_count_distinct("place_id", rsd).alias("stations_estimate"))


def top_expensive_stations(current: DataFrame, enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive stations per (state, product) by current price.

    The filter on the row number lets Spark cut each group to ``k`` rows before the shuffle.
    """
    rows = with_state(current, enriched).where(F.col("state").isNotNull())
    w = Window.partitionBy("state", "product").orderBy(F.col("price").desc(), F.col("place_id").asc())
    ranked = rows.select("state", "product", F.row_number().over(w).alias("rank"), "place_id", "price")
    return ranked.where(F.col("rank") <= k)


def station_density_grid(current_st: DataFrame) -> DataFrame:
    """Active stations per 0.1-degree cell of longitude and latitude."""
    ok = current_st.where(
        F.col("is_active")
        & F.col("longitude").between(-180, 180)
        & F.col("latitude").between(-90, 90)
    )
    cells = ok.select(
        F.floor(F.col("latitude") * 10).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * 10).cast("int").alias("cell_lon"),
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n_stations"))


def rolling_7day_avg_price(daily: DataFrame) -> DataFrame:
    """Trailing seven-day mean of each (station, product)'s daily prices; missing days skipped."""
    d = daily.withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("place_id", "product").orderBy("_d").rangeBetween(-6, 0)
    return d.select(
        "place_id",
        "product",
        "day",
        F.avg("price").over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def price_volatility(daily: DataFrame) -> DataFrame:
    """Per (station, product) with two or more daily prices: spread of those prices."""
    agg = daily.groupBy("place_id", "product").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.stddev_samp("price").alias("stddev_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.where(F.col("n_days") >= 2)


def premium_regular_spread(current: DataFrame) -> DataFrame:
    """Per station with both: current premium minus regular price."""
    two = current.where(F.col("product").isin("premium", "regular"))
    agg = two.groupBy("place_id").agg(
        F.max(F.when(F.col("product") == "regular", F.col("price"))).alias("regular_price"),
        F.max(F.when(F.col("product") == "premium", F.col("price"))).alias("premium_price"),
    )
    both = agg.where(F.col("regular_price").isNotNull() & F.col("premium_price").isNotNull())
    return both.select("place_id", "regular_price", "premium_price", (F.col("premium_price") - F.col("regular_price")).alias("spread"))


def state_product_pivot(current: DataFrame, enriched: DataFrame) -> DataFrame:
    """Average current price per state, one column per main product."""
    rows = with_state(current, enriched).where(F.col("state").isNotNull())
    return rows.groupBy("state").pivot("product", list(MAIN_PRODUCTS)).agg(F.avg("price"))


def price_rollup_state_city(current: DataFrame, enriched: DataFrame) -> DataFrame:
    """Average current price per product at city, state and national level."""
    rows = with_state(current, enriched, ("state", "city")).where(F.col("state").isNotNull() & F.col("city").isNotNull())
    rolled = rows.rollup("product", "state", "city").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("price").alias("avg_price"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").when(F.col("_g") == 3, "all")
    return rolled.where(F.col("_g") != 7).select(level.alias("level"), "product", "state", "city", "n_stations", "avg_price")


def fuel_mix_per_station(current: DataFrame) -> DataFrame:
    """Products each station currently sells, ascending, and how many."""
    agg = current.groupBy("place_id").agg(F.array_sort(F.collect_set("product")).alias("products"))
    return agg.select("place_id", "products", F.size("products").alias("n_products"))


def price_histogram(current: DataFrame, width: float = 0.5) -> DataFrame:
    """Current prices per product in bins of ``width``."""
    binned = current.select("product", (F.floor(F.col("price") / width) * width).alias("bin_start"))
    return binned.groupBy("product", "bin_start").agg(F.count(F.lit(1)).alias("n_stations"))


def price_gap_fill(daily: DataFrame) -> DataFrame:
    """Gap-free daily series per (station, product), carrying the last price over missing days.

    Each daily price is expanded over the days until the pair's next daily price, so the
    fill needs one window (for the next day) and a generator, and no join.
    """
    w = Window.partitionBy("place_id", "product").orderBy("day")
    spans = daily.select("place_id", "product", "day", "price", F.lead("day").over(w).alias("_next"))
    until = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("day"))
    filled = spans.select("place_id", "product", "price", F.col("day").alias("_from"), F.explode(F.sequence(F.col("day"), until)).alias("day"))
    return filled.select("place_id", "product", "day", "price", (F.col("day") != F.col("_from")).alias("filled"))


def product_price_correlation(daily: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per state: Pearson correlation of daily average regular and premium prices."""
    rows = daily.where(F.col("product").isin("regular", "premium")).join(
        enriched.where(F.col("state").isNotNull()).select("place_id", "state"), "place_id"
    )
    per_day = rows.groupBy("state", "day").agg(
        F.avg(F.when(F.col("product") == "regular", F.col("price"))).alias("r"),
        F.avg(F.when(F.col("product") == "premium", F.col("price"))).alias("p"),
    )
    # a state without a day that has both prices keeps its row
    both = F.col("r").isNotNull() & F.col("p").isNotNull()
    both_prices = per_day.select("state", F.when(both, F.col("r")).alias("r"), F.when(both, F.col("p")).alias("p"))
    agg = both_prices.groupBy("state").agg(
        F.count("r").alias("n_days"),
        F.corr("r", "p").alias("_corr"),
        (F.min("r") == F.max("r")).alias("_r_const"),
        (F.min("p") == F.max("p")).alias("_p_const"),
    )
    corr = F.when((F.col("n_days") >= 3) & ~F.col("_r_const") & ~F.col("_p_const"), F.col("_corr"))
    return agg.select("state", "n_days", corr.alias("corr"))


def price_by_permit_age(current: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per (permit entry year, product): stations and average current price."""
    rows = with_state(current, enriched, ("date_entry",))
    return rows.groupBy(F.year("date_entry").alias("entry_year"), "product").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("price").alias("avg_price")
    )


def invalid_quote_share_by_download(price_records: DataFrame) -> DataFrame:
    """Per price download: quotes, those that are not valid quotes, and their share.

    A quote is invalid when its record has no station id, its product label is missing or
    blank, or its price text is not a positive number. One partial aggregation per download.
    """
    quotes = price_records.select("fetch_id", "_place_id", F.explode("gas_price").alias("g"))
    valid = F.coalesce(
        F.col("_place_id").isNotNull() & F.col("g._type").rlike(NON_BLANK_LABEL) & (parse_decimal(F.col("g._VALUE")) > 0),
        F.lit(False),
    )
    agg = quotes.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("quotes"), F.count_if(~valid).alias("invalid_quotes"))
    return agg.select("fetch_id", "quotes", "invalid_quotes", (F.col("invalid_quotes") / F.col("quotes")).alias("invalid_share"))


def price_dispersion_by_city(current: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per (state, city, product) with two or more stations: spread of current prices.

    Coefficient of variation (sample standard deviation over mean) and the range, to spot
    local markets where stations charge very differently.
    """
    rows = with_state(current, enriched, ("state", "city")).where(F.col("state").isNotNull() & F.col("city").isNotNull())
    agg = rows.groupBy("state", "city", "product").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("_sd"),
        (F.max("price") - F.min("price")).alias("price_range"),
    )
    kept = agg.where(F.col("n_stations") >= 2)
    return kept.select("state", "city", "product", "n_stations", "avg_price", (F.col("_sd") / F.col("avg_price")).alias("cv"), "price_range")


def station_daily_mart(series: DataFrame, enriched: DataFrame) -> DataFrame:
    """Each row of a gap-free price series with its city and its standing in that city's market of the day.

    Stations without a city belong to no market; each is kept apart, so that they never gather in one task.
    """
    known = series.join(enriched.select("place_id", "state", "city"), "place_id", "left")
    placed = F.col("state").isNotNull() & F.col("city").isNotNull()
    market = Window.partitionBy("state", "city", "product", "day", F.when(~placed, F.col("place_id")))
    return known.select(
        *("place_id", "product", "day", "price", "filled", "state", "city"),
        F.when(placed, F.count("*").over(market)).alias("market_stations"),
        F.when(placed, F.avg("price").over(market)).alias("market_average"),
        F.when(placed, F.rank().over(market.orderBy("price"))).cast("long").alias("price_rank"),
    )


# --- reference SQL (DuckDB) for tests ------------------------------------------------------

_CUR_STATE = f"SELECT c.*, e.state, e.city, e.date_entry FROM ({_q.CURRENT_PRICES}) c LEFT JOIN ({_q.ENRICHED_STATIONS}) e USING (place_id)"

PRICE_STATS_BY_STATE_SQL = f"""
SELECT state, product, count(*) AS n_stations, min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
FROM ({_CUR_STATE}) GROUP BY state, product
"""

DAILY_PRICE_INDEX_SQL = f"""
SELECT day, product, count(*) AS n_stations, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price
FROM ({_q.DAILY_PRICES}) GROUP BY day, product
"""

PRICE_PERCENTILES_BY_PRODUCT_SQL = f"""
SELECT product, count(*) AS n_quotes, quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50,
       quantile_cont(price, 0.9) AS p90
FROM ({_q.VALID_QUOTES}) GROUP BY product
"""

TOP_EXPENSIVE_STATIONS_SQL = f"""
SELECT state, product, CAST(rank AS INTEGER) AS rank, place_id, price FROM (
  SELECT state, product, place_id, price,
         row_number() OVER (PARTITION BY state, product ORDER BY price DESC, place_id ASC) AS rank
  FROM ({_CUR_STATE}) WHERE state IS NOT NULL
) WHERE rank <= 10
"""

STATION_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(latitude * 10) AS INTEGER) AS cell_lat, CAST(floor(longitude * 10) AS INTEGER) AS cell_lon,
       count(*) AS n_stations
FROM ({_q.CURRENT_STATIONS})
WHERE is_active AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
GROUP BY ALL
"""

ROLLING_7DAY_AVG_PRICE_SQL = f"""
SELECT place_id, product, day,
       avg(price) OVER w AS avg_7d, CAST(count(*) OVER w AS INTEGER) AS n_days
FROM ({_q.DAILY_PRICES})
WINDOW w AS (PARTITION BY place_id, product ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

PRICE_VOLATILITY_SQL = f"""
SELECT place_id, product, count(*) AS n_days, stddev_samp(price) AS stddev_price, min(price) AS min_price,
       max(price) AS max_price
FROM ({_q.DAILY_PRICES}) GROUP BY ALL HAVING count(*) >= 2
"""

PREMIUM_REGULAR_SPREAD_SQL = f"""
SELECT r.place_id, r.price AS regular_price, p.price AS premium_price, p.price - r.price AS spread
FROM ({_q.CURRENT_PRICES}) r JOIN ({_q.CURRENT_PRICES}) p ON r.place_id = p.place_id
WHERE r.product = 'regular' AND p.product = 'premium'
"""

STATE_PRODUCT_PIVOT_SQL = f"""
SELECT state, avg(price) FILTER (WHERE product = 'regular') AS regular,
       avg(price) FILTER (WHERE product = 'premium') AS premium,
       avg(price) FILTER (WHERE product = 'diesel') AS diesel
FROM ({_CUR_STATE}) WHERE state IS NOT NULL GROUP BY state
"""

PRICE_ROLLUP_STATE_CITY_SQL = f"""
WITH r AS (SELECT * FROM ({_CUR_STATE}) WHERE state IS NOT NULL AND city IS NOT NULL)
SELECT 'city' AS level, product, state, city, count(*) AS n_stations, avg(price) AS avg_price FROM r GROUP BY product, state, city
UNION ALL
SELECT 'state', product, state, NULL, count(*), avg(price) FROM r GROUP BY product, state
UNION ALL
SELECT 'all', product, NULL, NULL, count(*), avg(price) FROM r GROUP BY product
"""

FUEL_MIX_PER_STATION_SQL = f"""
SELECT place_id, list_sort(list(DISTINCT product)) AS products, CAST(count(DISTINCT product) AS INTEGER) AS n_products
FROM ({_q.CURRENT_PRICES}) GROUP BY place_id
"""

PRICE_HISTOGRAM_SQL = f"""
SELECT product, floor(price / 0.5) * 0.5 AS bin_start, count(*) AS n_stations FROM ({_q.CURRENT_PRICES}) GROUP BY ALL
"""

PRICE_GAP_FILL_SQL = f"""
WITH d AS (SELECT * FROM ({_q.DAILY_PRICES})),
spans AS (SELECT place_id, product, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
cal AS (SELECT place_id, product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT c.place_id, c.product, c.day,
       (SELECT d.price FROM d WHERE d.place_id = c.place_id AND d.product = c.product AND d.day <= c.day
        ORDER BY d.day DESC LIMIT 1) AS price,
       NOT EXISTS (SELECT 1 FROM d WHERE d.place_id = c.place_id AND d.product = c.product AND d.day = c.day) AS filled
FROM cal c
"""

PRODUCT_PRICE_CORRELATION_SQL = f"""
WITH e AS (SELECT place_id, state FROM ({_q.ENRICHED_STATIONS}) WHERE state IS NOT NULL),
pd AS (
  SELECT e.state, d.day, avg(d.price) FILTER (WHERE d.product = 'regular') AS r,
         avg(d.price) FILTER (WHERE d.product = 'premium') AS p
  FROM ({_q.DAILY_PRICES}) d JOIN e USING (place_id) GROUP BY e.state, d.day
), b AS (SELECT state, CASE WHEN p IS NOT NULL THEN r END AS r, CASE WHEN r IS NOT NULL THEN p END AS p FROM pd)
SELECT state, count(r) AS n_days,
       CASE WHEN count(r) >= 3 AND min(r) < max(r) AND min(p) < max(p) THEN corr(r, p) END AS corr
FROM b GROUP BY state
"""

PRICE_BY_PERMIT_AGE_SQL = f"""
SELECT CAST(year(date_entry) AS INTEGER) AS entry_year, product, count(*) AS n_stations, avg(price) AS avg_price
FROM ({_CUR_STATE}) GROUP BY ALL
"""

INVALID_QUOTE_SHARE_BY_DOWNLOAD_SQL = f"""
SELECT fetch_id, count(*) AS quotes, count(*) FILTER (WHERE NOT valid) AS invalid_quotes,
       count(*) FILTER (WHERE NOT valid) / count(*) AS invalid_share
FROM (
  SELECT fetch_id, (_place_id IS NOT NULL AND {_q.product('g._type')} IS NOT NULL AND coalesce({_q.decimal('g._VALUE')} > 0, false)) AS valid
  FROM (SELECT fetch_id, _place_id, unnest(gas_price) AS g FROM price_records)
) GROUP BY fetch_id
"""

PRICE_DISPERSION_BY_CITY_SQL = f"""
SELECT state, city, product, count(*) AS n_stations, avg(price) AS avg_price,
       stddev_samp(price) / avg(price) AS cv, max(price) - min(price) AS price_range
FROM ({_CUR_STATE}) WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY state, city, product HAVING count(*) >= 2
"""

STATION_DAILY_MART_SQL = f"""
WITH r AS (
  SELECT g.*, e.state, e.city FROM ({PRICE_GAP_FILL_SQL}) g LEFT JOIN (SELECT place_id, state, city FROM ({_q.ENRICHED_STATIONS})) e USING (place_id)
)
SELECT place_id, product, day, price, filled, state, city,
       CASE WHEN state IS NOT NULL AND city IS NOT NULL THEN count(*) OVER m END AS market_stations,
       CASE WHEN state IS NOT NULL AND city IS NOT NULL THEN avg(price) OVER m END AS market_average,
       CASE WHEN state IS NOT NULL AND city IS NOT NULL THEN rank() OVER (PARTITION BY state, city, product, day ORDER BY price) END AS price_rank
FROM r WINDOW m AS (PARTITION BY state, city, product, day)
"""
