"""Models over quoted prices: an error classifier trained on analyst verdicts, and a forecast.

The error classifier sees only what a quote carries: its product label, its price text,
its station and its download. From the price feed it derives the typical price of the
product overall, at the station and in the download (approximate medians, which are
bounded-size sketches even for a station holding a large share of all quotes), and compares
the quote with them. A regularised logistic regression on standardised features (Spark ML)
learns from the verdicts; 5-fold cross-validation over the verdicts reports the area under
the ROC curve.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surtidor.functions import normalize_product, parse_decimal, strip_outer_space
from surtidor.operators import prices
from surtidor.sinks import storage

FEATURES = [
    "parsed",
    "log_value",
    "dev_product",
    "dev_station",
    "dev_download",
    "n_decimals",
    "has_comma",
    "has_outer_space",
    "has_exponent",
    "text_length",
    "non_positive",
]


def _log_ratio(value: Column, typical: Column) -> Column:
    """|log(value / typical)|, large when the quote is far from the typical price."""
    ok = (value > 0) & typical.isNotNull() & (typical > 0)
    return F.when(ok, F.abs(F.log(value / typical))).otherwise(F.lit(5.0))


def _median_sketch() -> Column:
    return F.percentile_approx("price", 0.5, 1000)


def price_context(price_records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typical (median) valid price per product, per (station, product), per (download, product).

    The tables are written out: they are used twice, and Spark, knowing their size, doesn't gather quotes by product, of which there are few.
    """
    quotes = prices.valid_quotes(price_records)
    by_product = quotes.groupBy("product").agg(_median_sketch().alias("typ_product"))
    by_station = quotes.groupBy("place_id", "product").agg(_median_sketch().alias("typ_station"))
    by_download = quotes.groupBy("fetch_id", "product").agg(_median_sketch().alias("typ_download"))
    return tuple(storage.write_run(typical, "typical_prices") for typical in (by_product, by_station, by_download))


def quote_features(quotes: DataFrame, context: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Features of quotes given as (fetch_id, place_id, type_product, price_text, ...)."""
    by_product, by_station, by_download = context
    q = quotes.withColumn("product", normalize_product(F.col("type_product"))).withColumn("value", parse_decimal(F.col("price_text")))
    q = q.join(by_product, "product", "left").join(by_station, ["place_id", "product"], "left").join(by_download, ["fetch_id", "product"], "left")
    text = F.coalesce(F.col("price_text"), F.lit(""))
    trimmed = strip_outer_space(text)
    frac = F.regexp_extract(trimmed, r"\.(\d*)", 1)
    return q.select(
        "*",
        F.col("value").isNotNull().cast("double").alias("parsed"),
        F.when(F.col("value") > 0, F.log10("value")).otherwise(F.lit(-3.0)).alias("log_value"),
        _log_ratio(F.col("value"), F.col("typ_product")).alias("dev_product"),
        _log_ratio(F.col("value"), F.coalesce(F.col("typ_station"), F.col("typ_product"))).alias("dev_station"),
        _log_ratio(F.col("value"), F.coalesce(F.col("typ_download"), F.col("typ_product"))).alias("dev_download"),
        F.length(frac).cast("double").alias("n_decimals"),
        F.instr(text, ",").cast("boolean").cast("double").alias("has_comma"),
        (F.length(text) != F.length(trimmed)).cast("double").alias("has_outer_space"),
        F.lower(text).contains("e").cast("double").alias("has_exponent"),
        F.length(text).cast("double").alias("text_length"),
        (F.coalesce(F.col("value"), F.lit(0.0)) <= 0).cast("double").alias("non_positive"),
    )


def _pipeline(seed: int):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, scaler, model])


def _p_error(scored: DataFrame) -> Column:
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array(F.col("probability"))[1]
    # A quote whose text is not a number is an error whatever the model says.
    return F.when(F.col("value").isNull(), F.greatest(p, F.lit(0.5))).otherwise(p)


@dataclass
class ErrorModel:
    model: object
    cv_auc: float
    fold_aucs: list[float]


def train_error_model(reviews: DataFrame, context, folds: int = 5, seed: int = 11) -> ErrorModel:
    """Fit on all verdicts and report k-fold cross-validated ROC AUC of the same method."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = quote_features(reviews, context).withColumn("label", F.col("is_error").cast("double"))
    data = data.withColumn("fold", F.pmod(F.xxhash64(F.col("review_id"), F.lit(seed)), F.lit(folds))).cache()
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    held_out = None
    fold_aucs = []
    for k in range(folds):
        model = _pipeline(seed).fit(data.where(F.col("fold") != k))
        pred = model.transform(data.where(F.col("fold") == k))
        fold_aucs.append(float(evaluator.evaluate(pred)))
        part = pred.select("label", "rawPrediction")
        held_out = part if held_out is None else held_out.unionByName(part)
    cv_auc = float(evaluator.evaluate(held_out))
    final = _pipeline(seed).fit(data)
    data.unpersist()
    return ErrorModel(final, cv_auc, fold_aucs)


def score_quotes(price_records: DataFrame, model, context) -> DataFrame:
    """p_error for every gas_price element of the feed, one row per element."""
    elements = price_records.select("fetch_id", F.col("_place_id").alias("place_id"), F.explode("gas_price").alias("g")).select(
        "fetch_id", "place_id", F.col("g._type").alias("type_product"), F.col("g._VALUE").alias("price_text")
    )
    scored = model.transform(quote_features(elements, context))
    return scored.select("fetch_id", "place_id", "type_product", "price_text", _p_error(scored).alias("p_error"))


def price_error_classifier(spark: SparkSession, reviews: DataFrame, price_records: DataFrame, model_dir: str) -> DataFrame:
    """Train on the verdicts, save the model and its cross-validated quality, score the feed."""
    context = price_context(price_records)
    fitted = train_error_model(reviews, context)
    fitted.model.write().overwrite().save(posixpath.join(model_dir, "model"))
    report = {"cv_auc": fitted.cv_auc, "fold_aucs": fitted.fold_aucs, "features": FEATURES}
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(posixpath.join(model_dir, "quality"))
    return score_quotes(price_records, fitted.model, context)


# --- next-day forecast ---------------------------------------------------------------------


def forecast_station_prices(daily: DataFrame, current_st: DataFrame, own_weight: float = 0.5, cell_degrees: float = 0.1) -> DataFrame:
    """Next-day price per (station, product): last price plus own and neighbour trends.

    Own trend: mean day-over-day change of the pair's last seven daily prices. Neighbour
    trend: mean change on the pair's last day among other stations of the same product in
    the same grid cell. Forecast = last price + w * own trend + (1 - w) * neighbour trend.
    """
    w = Window.partitionBy("place_id", "product").orderBy("day")
    changes = daily.withColumn("change", F.col("price") - F.lag("price").over(w))
    # Changes between the last seven daily prices: this row's change and the five before it.
    changes = changes.withColumn("own_trend", F.avg("change").over(w.rowsBetween(-5, 0)))
    cells = current_st.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "place_id", F.floor(F.col("latitude") / cell_degrees).cast("long").alias("cy"), F.floor(F.col("longitude") / cell_degrees).cast("long").alias("cx")
    )
    located = changes.join(cells, "place_id", "left")
    cell_day = located.where(F.col("change").isNotNull() & F.col("cy").isNotNull()).groupBy("cy", "cx", "product", "day").agg(
        F.sum("change").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    last = located.groupBy("place_id", "product").agg(
        F.max_by(F.struct("day", "price", "change", "own_trend", "cy", "cx"), F.col("day")).alias("l")
    ).select("place_id", "product", "l.*")
    with_cell = last.join(cell_day, ["cy", "cx", "product", "day"], "left")
    others = F.col("_n") - F.when(F.col("change").isNotNull(), 1).otherwise(0)
    neighbour = F.when(others > 0, (F.col("_sum") - F.coalesce(F.col("change"), F.lit(0.0))) / others)
    own = F.coalesce(F.col("own_trend"), F.lit(0.0))
    nb = F.coalesce(neighbour, own)
    return with_cell.select(
        "place_id",
        "product",
        F.col("day").alias("last_day"),
        F.col("price").alias("last_price"),
        F.date_add(F.col("day"), 1).alias("forecast_day"),
        (F.col("price") + F.lit(own_weight) * own + F.lit(1 - own_weight) * nb).alias("forecast_price"),
        own.alias("own_trend"),
        neighbour.alias("neighbour_trend"),
    )
