"""Price feed: product labels, valid quotes, download prices, current and daily prices.

The feed is a sequence of downloads, each quoting a price per station and product. The
building blocks are:

* valid quotes -- station id present, known product, price text a positive number;
* download price -- the smallest valid quote of a download for a (station, product);
* current price -- the download price of the latest download quoting the pair;
* daily price -- the download price of the latest download of a UTC day quoting the pair.

"Latest" always means the largest ``(fetched_at, fetch_id)``. Picking it is a ``max`` over a
struct whose first fields are the ordering key, which Spark aggregates partially on the map
side, so a station that holds a large share of all quotes never lands whole in one task.
Current and daily prices take the latest download and its smallest quote in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surtidor.functions import sql_text as _q

from surtidor.functions import NON_BLANK_LABEL, normalize_product, normalize_product_text, parse_decimal, strip_outer_space, utc_day


def normalize_product_labels(price_records: DataFrame) -> DataFrame:
    """One row per distinct raw product label (NULL included): canonical product and usage."""
    labels = price_records.select(F.explode("gas_price").alias("g")).select(F.col("g._type").alias("raw_type"))
    counted = labels.groupBy("raw_type").agg(F.count(F.lit(1)).alias("quotes"))
    return counted.select("raw_type", normalize_product(F.col("raw_type")).alias("product"), "quotes")


def valid_quotes(price_records: DataFrame) -> DataFrame:
    """Quotes with a station id, a product and a positive price, one row per quote.

    Columns: fetch_id, fetched_at, place_id (BIGINT), product, price (DOUBLE).
    """
    quotes = price_records.where(F.col("_place_id").isNotNull()).select(
        "fetch_id", "fetched_at", F.col("_place_id").alias("place_id"), F.explode("gas_price").alias("g")
    )
    kept = quotes.where((parse_decimal(F.col("g._VALUE")) > 0) & F.col("g._type").rlike(NON_BLANK_LABEL))
    # the filter has matched the text as a number, so it only needs converting here
    price = strip_outer_space(F.col("g._VALUE")).try_cast("double")
    return kept.select("fetch_id", "fetched_at", "place_id", normalize_product_text(F.col("g._type")).alias("product"), price.alias("price"))


def download_prices(quotes: DataFrame) -> DataFrame:
    """Smallest valid quote per (place_id, product, download), and the UTC ``day`` of the download.

    Nearly every quote is the only one of its download, so combining quotes before they are shuffled would hold them all
    and drop few. They meet by pair and day instead, which spreads a station with many quotes over its days, and one sort
    puts the smallest of each download first.
    """
    order = Window.partitionBy("place_id", "product", "day").orderBy("fetched_at", "fetch_id", "price")
    dated = quotes.select("place_id", "product", "fetch_id", "fetched_at", "price", utc_day(F.col("fetched_at")).alias("day"))
    above = dated.select("*", *(F.lag(c).over(order).alias(f"above_{c}") for c in ("fetched_at", "fetch_id", "price")))
    same_download = F.col("above_fetched_at").eqNullSafe(F.col("fetched_at")) & F.col("above_fetch_id").eqNullSafe(F.col("fetch_id"))
    return above.where(F.col("above_price").isNull() | ~same_download).select(dated.columns)


def price_steps(downloads: DataFrame) -> DataFrame:
    """Download prices without those that repeat the pair's price from earlier on the same day.

    ``day_end`` is the pair's last download of the day. Prices mostly last longer than the time between downloads, so few
    rows are left to compare across days. Takes the result of :func:`download_prices`, which has each day together already.
    """
    day = Window.partitionBy("place_id", "product", "day")
    earlier = F.lag("price").over(day.orderBy("fetched_at", "fetch_id"))
    steps = downloads.select("*", earlier.alias("earlier_price"), F.max("fetched_at").over(day).alias("day_end"))
    return steps.where("earlier_price is null or earlier_price <> price").drop("earlier_price")


def latest_download_price(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the latest download (fetched_at, then fetch_id) and its smallest quote.

    One aggregation: the maximum of (fetched_at, fetch_id, -price) picks the latest download
    and, within it, the smallest price. It combines partially on the map side, so a key
    with many quotes reaches the shuffle as one row per map task.
    """
    best = F.max(F.struct("fetched_at", "fetch_id", (-F.col("price")).alias("neg_price"))).alias("_b")
    return quotes.groupBy(*keys).agg(best).select(
        *keys, F.col("_b.fetched_at").alias("fetched_at"), F.col("_b.fetch_id").alias("fetch_id"), (-F.col("_b.neg_price")).alias("price")
    )


def current_prices(price_records: DataFrame) -> DataFrame:
    """Latest valid price of every (place_id, product) across all downloads."""
    latest = latest_download_price(valid_quotes(price_records), ["place_id", "product"])
    return latest.select("place_id", "product", "price", "fetch_id", "fetched_at")


def daily_prices(price_records: DataFrame) -> DataFrame:
    """Daily price per (place_id, product, UTC day): that day's latest download price."""
    quotes = valid_quotes(price_records).withColumn("day", utc_day(F.col("fetched_at")))
    latest = latest_download_price(quotes, ["place_id", "product", "day"])
    return latest.select("place_id", "product", "day", "price")


def changed_prices(downloads: DataFrame) -> DataFrame:
    """Download prices that differ from the pair's previous one."""
    w = Window.partitionBy("place_id", "product").orderBy("fetched_at", "fetch_id")
    with_prev = price_steps(downloads).withColumn("previous_price", F.lag("price").over(w))
    changed = with_prev.where(F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("price")))
    return changed.select("place_id", "product", "fetch_id", "fetched_at", "previous_price", "price")


def price_change_events(price_records: DataFrame) -> DataFrame:
    """Every download whose price for a pair differs from the pair's previous download price.

    The window is partitioned by (place_id, product) over price steps, so a partition
    holds few rows per day, never the raw quotes.
    """
    return changed_prices(download_prices(valid_quotes(price_records)))


def dedupe_price_records(price_records: DataFrame) -> DataFrame:
    """Distinct price records; arrays compare element by element, NULL equal to NULL.

    The hash aggregate behind ``distinct`` combines repeats on the map side first.
    """
    return price_records.select("_place_id", "gas_price", "fetch_id", "fetched_at", "landed_at").distinct()


# --- reference SQL (DuckDB) for tests ------------------------------------------------------

NORMALIZE_PRODUCT_LABELS_SQL = f"""
SELECT g._type AS raw_type, {_q.product('g._type')} AS product, count(*) AS quotes
FROM (SELECT unnest(gas_price) AS g FROM price_records) GROUP BY g._type
"""

CURRENT_PRICES_SQL = _q.naive_utc(_q.CURRENT_PRICES, ["fetched_at"])

_PRICE_CHANGE_EVENTS_SQL_TZ = f"""
SELECT place_id, product, fetch_id, fetched_at, previous_price, price FROM (
  SELECT *, lag(price) OVER (PARTITION BY place_id, product ORDER BY fetched_at, fetch_id) AS previous_price
  FROM ({_q.DOWNLOAD_PRICES})
) WHERE previous_price IS NOT NULL AND previous_price <> price
"""

PRICE_CHANGE_EVENTS_SQL = _q.naive_utc(_PRICE_CHANGE_EVENTS_SQL_TZ, ['fetched_at'])

DEDUPE_PRICE_RECORDS_SQL = _q.naive_utc("SELECT DISTINCT _place_id, gas_price, fetch_id, fetched_at, landed_at FROM price_records", ["fetched_at", "landed_at"])
