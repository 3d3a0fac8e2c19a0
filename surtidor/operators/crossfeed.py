"""Joins across the price and station feeds: coverage, as-of attributes, audits, outliers.

The as-of lookups work on downloads, not on quotes: the version of a station at a price
download is found once per distinct (station, download) and joined back to the quotes on
that pair, so a station that holds a large share of the quotes is split by download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surtidor.functions import sql_text as _q
from surtidor.operators.stations import _STATION_HISTORY_SCD2_SQL_TZ as _STATION_HISTORY_SQL
from surtidor.sinks import storage

MAD_SCALE = 1.4826


def stations_without_prices(current_st: DataFrame, quotes: DataFrame) -> DataFrame:
    """Active stations for which the price feed never gave a valid quote."""
    quoted = quotes.select("place_id").distinct()
    active = current_st.where(F.col("is_active")).select("place_id", "cre_id", "name")
    return active.join(quoted, "place_id", "left_anti")


def station_download_for_price_downloads(price_records: DataFrame, station_records: DataFrame) -> DataFrame:
    """(fetch_id, station_fetch_id): latest station download not after each price download.

    Both inputs are reduced to their downloads first; the ordering window runs over the
    union of the two download lists, which grows with time, not with data volume.
    """
    p = price_records.select("fetch_id", "fetched_at").distinct().select("fetch_id", "fetched_at", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("sid"))
    s = station_records.select("fetch_id", "fetched_at").distinct().select(F.lit(None).cast("long").alias("fetch_id"), "fetched_at", F.lit(0).alias("kind"), F.col("fetch_id").alias("sid"))
    w = Window.orderBy("fetched_at", "kind", "sid").rowsBetween(Window.unboundedPreceding, 0)
    both = p.unionByName(s).select("fetch_id", "kind", F.last("sid", ignorenulls=True).over(w).alias("station_fetch_id"))
    return both.where(F.col("kind") == 1).select("fetch_id", "station_fetch_id")


def price_feed_coverage(price_records: DataFrame, station_records: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per price download: stations listed then, stations quoted, covered and unknown."""
    mapping = station_download_for_price_downloads(price_records, station_records)
    listed_pairs = station_records.where(F.col("_place_id").isNotNull()).select(
        F.col("fetch_id").alias("station_fetch_id"), F.col("_place_id").alias("place_id")
    ).distinct()
    listed = listed_pairs.groupBy("station_fetch_id").agg(F.count(F.lit(1)).alias("listed"))
    quoted_pairs = quotes.select("fetch_id", "place_id").distinct().join(mapping, "fetch_id")
    covered = quoted_pairs.join(listed_pairs.withColumn("_l", F.lit(True)), ["station_fetch_id", "place_id"], "left")
    per = covered.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("quoted"), F.count_if(F.col("_l").isNotNull()).alias("covered"))
    out = mapping.join(per, "fetch_id", "left").join(listed, "station_fetch_id", "left")
    return out.select(
        "fetch_id",
        "station_fetch_id",
        F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
        F.coalesce("quoted", F.lit(0)).cast("long").alias("quoted"),
        F.coalesce("covered", F.lit(0)).cast("long").alias("covered"),
        (F.coalesce("quoted", F.lit(0)) - F.coalesce("covered", F.lit(0))).cast("long").alias("unknown"),
    )


def prices_with_station_asof(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Every valid quote with the station's permit and name as of its download."""
    keys = quotes.select("place_id", "fetched_at").distinct()
    v = history.select("place_id", "valid_from", "valid_to", "cre_id", "name")
    cond = (
        (keys["place_id"] == v["place_id"])
        & (v["valid_from"] <= keys["fetched_at"])
        & (v["valid_to"].isNull() | (keys["fetched_at"] < v["valid_to"]))
    )
    asof = keys.join(v, cond, "left").select(keys["place_id"], keys["fetched_at"], v["cre_id"], v["name"])
    joined = quotes.join(asof, ["place_id", "fetched_at"], "left")
    return joined.select("fetch_id", "fetched_at", "place_id", "product", "price", "cre_id", "name")


def price_outliers_robust_z(daily: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Daily prices far from the day's national distribution of the product (robust z)."""
    daily = storage.materialize(daily)
    med = daily.groupBy("day", "product").agg(F.median("price").alias("median"))
    dev = daily.join(med, ["day", "product"])
    mad = dev.groupBy("day", "product").agg(F.median(F.abs(F.col("price") - F.col("median"))).alias("mad"))
    scored = dev.join(mad, ["day", "product"]).where(F.col("mad") > 0)
    z = (F.col("price") - F.col("median")) / (F.lit(MAD_SCALE) * F.col("mad"))
    out = scored.select("place_id", "product", "day", "price", "median", z.alias("z"))
    return out.where(F.abs(F.col("z")) > threshold)


def station_price_sample(current: DataFrame, enriched: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of priced stations, stratified by state.

    Each station is kept when a hash of (seed, place_id) falls below ``fraction``, so the
    draw is independent per station, the same for the same seed and independent of how the
    data is partitioned; every state is sampled at the same rate.
    """
    pop = current.select("place_id").distinct().join(enriched.select("place_id", "state"), "place_id", "left")
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("place_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return pop.where(u < F.lit(fraction)).select("place_id", "state")


# --- reference SQL (DuckDB) for tests ------------------------------------------------------

STATIONS_WITHOUT_PRICES_SQL = f"""
SELECT place_id, cre_id, name FROM ({_q.CURRENT_STATIONS})
WHERE is_active AND place_id NOT IN (SELECT place_id FROM ({_q.VALID_QUOTES}))
"""

PRICE_FEED_COVERAGE_SQL = f"""
WITH pd AS (SELECT DISTINCT fetch_id, fetched_at FROM price_records),
sd AS (SELECT DISTINCT fetch_id, fetched_at FROM station_records),
m AS (
  SELECT pd.fetch_id, (SELECT sd.fetch_id FROM sd WHERE sd.fetched_at <= pd.fetched_at
                       ORDER BY sd.fetched_at DESC, sd.fetch_id DESC LIMIT 1) AS station_fetch_id
  FROM pd
), lp AS (SELECT DISTINCT fetch_id, _place_id AS place_id FROM station_records WHERE _place_id IS NOT NULL),
qp AS (SELECT DISTINCT fetch_id, place_id FROM ({_q.VALID_QUOTES}))
SELECT m.fetch_id, m.station_fetch_id,
       (SELECT count(*) FROM lp WHERE lp.fetch_id = m.station_fetch_id) AS listed,
       (SELECT count(*) FROM qp WHERE qp.fetch_id = m.fetch_id) AS quoted,
       (SELECT count(*) FROM qp JOIN lp ON lp.place_id = qp.place_id AND lp.fetch_id = m.station_fetch_id
        WHERE qp.fetch_id = m.fetch_id) AS covered,
       (SELECT count(*) FROM qp WHERE qp.fetch_id = m.fetch_id AND qp.place_id NOT IN
          (SELECT place_id FROM lp WHERE lp.fetch_id IS NOT DISTINCT FROM m.station_fetch_id)) AS unknown
FROM m
"""

PRICE_OUTLIERS_ROBUST_Z_SQL = f"""
WITH d AS ({_q.DAILY_PRICES}),
m AS (SELECT day, product, quantile_cont(price, 0.5) AS median FROM d GROUP BY ALL),
x AS (SELECT d.*, m.median FROM d JOIN m USING (day, product)),
a AS (SELECT day, product, quantile_cont(abs(price - median), 0.5) AS mad FROM x GROUP BY ALL)
SELECT place_id, product, day, price, median, (price - median) / (1.4826 * mad) AS z
FROM x JOIN a USING (day, product)
WHERE mad > 0 AND abs((price - median) / (1.4826 * mad)) > 3.5
"""

_PRICES_WITH_STATION_ASOF_SQL_TZ = f"""
WITH h AS ({_STATION_HISTORY_SQL})
SELECT q.fetch_id, q.fetched_at, q.place_id, q.product, q.price, h.cre_id, h.name
FROM ({_q.VALID_QUOTES}) q ASOF LEFT JOIN h ON q.place_id = h.place_id AND q.fetched_at >= h.valid_from
"""

PRICES_WITH_STATION_ASOF_SQL = _q.naive_utc(_PRICES_WITH_STATION_ASOF_SQL_TZ, ['fetched_at'])
