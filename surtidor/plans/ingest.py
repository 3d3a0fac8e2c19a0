"""From downloads to staged data: retry, land, parse and stage the three feeds.

* ``ingest_answers`` replays recorded answers to feed requests: it decides which answer counts, lands accepted
  bodies unchanged, and stages what they hold.
* ``stage_feed_files`` and ``stage_report_files`` stage files that have landed already.

A download that failed, or whose content can't be read, stages no rows and stops no other. The staged datasets are
committed together, so readers never see the prices of one run with the stations of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surtidor.operators import staging
from surtidor.sinks import releases, storage
from surtidor.sources import landing, report_pages, xml_feeds

#: Answers of a download that are ever looked at: the first, and one retry.
TRIES = 2


def used_answers(answers: DataFrame) -> DataFrame:
    """Per download: its feed, the answers it used, the status of the last one, and ``answer_id`` if that was accepted.

    An answer is accepted if its status is 200 and it has a body. If the first isn't, the next one counts.
    """
    order = Window.partitionBy("request_id").orderBy("attempt_no", "answer_id")
    accepted = F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))
    tries = answers.select("request_id", "answer_id", "attempt_no", "feed", "http_status", accepted.alias("accepted"))
    tries = tries.withColumn("try", F.row_number().over(order)).where(F.col("try") <= TRIES)
    listed = tries.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("try", "feed", "http_status", "accepted", "answer_id"))).alias("tries"))
    used = F.when(F.get("tries", F.lit(0))["accepted"], 1).otherwise(F.size("tries"))
    last = F.get("tries", F.col("attempts") - 1)
    return listed.withColumn("attempts", used).select(
        "request_id",
        F.get("tries", F.lit(0))["feed"].alias("feed"),
        "attempts",
        last["http_status"].cast("int").alias("http_status"),
        F.when(last["accepted"], last["answer_id"]).alias("answer_id"),
    )


def body_text(body: Column, content_type: Column) -> Column:
    """The text of an XML answer: UTF-8 unless the content type names the Latin alphabet No. 1."""
    return F.when(F.lower(content_type).rlike("charset *= *\"?(iso-8859-1|latin-?1)"), F.decode(body, "ISO-8859-1")).otherwise(body.cast("string"))


def staged_price_quotes(feed_files: DataFrame) -> DataFrame:
    """Staged prices of landed files, with the file that each comes from."""
    return staging.type_price_quotes(xml_feeds.parse_price_files(feed_files), "file_id")


def staged_stations(feed_files: DataFrame) -> DataFrame:
    """Staged places of landed files, with the file that each comes from."""
    rows = xml_feeds.parse_station_files(feed_files)
    records = rows.select("file_id", "fetch_id", F.col("place_id").alias("_place_id"), "cre_id", "name", F.struct("x", "y").alias("location"))
    return staging.build_places(records, "file_id")


def staged_report_rows(files: DataFrame) -> DataFrame:
    """Staged permit rows of ``files(file_id, content)``, with their page and row."""
    rows = report_pages.report_tables(files).withColumnRenamed("file_id", "fetch_id")
    return staging.build_places_details(rows).withColumnRenamed("fetch_id", "file_id")


def stage_feed_files(spark: SparkSession, feed_files: DataFrame, root: str) -> dict[str, DataFrame]:
    """Stage the prices and places of landed XML files, as one commit below ``root``."""
    written = releases.write_dataset(staged_price_quotes(feed_files), root, "prices")
    return releases.commit(spark, root, written | releases.write_dataset(staged_stations(feed_files), root, "places"))


def stage_report_files(spark: SparkSession, report_files: DataFrame, root: str) -> dict[str, DataFrame]:
    """Stage the permit rows of landed reports below ``root``."""
    return releases.commit(spark, root, releases.write_dataset(staged_report_rows(report_files), root, "places_details"))


def ingest_answers(spark: SparkSession, answers: DataFrame, root: str) -> DataFrame:
    """Take recorded answers ``(answer_id, request_id, attempt_no, feed, http_status, content_type, body)`` to staged data.

    Accepted bodies land below ``root``/landing, one file for each download, and the three staged datasets are committed
    together. Returns one row per download: ``request_id, feed, attempts, http_status, n_bytes, staged_rows, outcome``.
    """
    used = storage.materialize(used_answers(answers))
    accepted = used.where("answer_id is not null").select("request_id", "feed", "answer_id")
    bodies = answers.select("answer_id", "content_type", "body").join(accepted, "answer_id")
    name = F.concat_ws("/", "feed", F.concat(F.col("request_id").cast("string"), F.when(F.col("feed") == "places_detail", ".pdf").otherwise(".xml")))
    landed = landing.land_bodies(bodies.select(F.col("request_id").alias("file_id"), name.alias("path"), F.col("body").alias("content")), f"{root}/landing")
    landed = storage.materialize(landed)

    texts = bodies.where(F.col("feed") != "places_detail").select(
        F.col("request_id").alias("file_id"), F.col("request_id").alias("fetch_id"), "feed", body_text(F.col("body"), F.col("content_type")).alias("content")
    )
    reports = bodies.where(F.col("feed") == "places_detail").select(F.col("request_id").alias("file_id"), F.col("body").alias("content"))
    written = {}
    for dataset, rows in {"prices": staged_price_quotes(texts), "places": staged_stations(texts), "places_details": staged_report_rows(reports)}.items():
        written |= releases.write_dataset(rows, root, dataset)
    staged = releases.commit(spark, root, written)
    counts = None
    for rows in staged.values():
        own = rows.groupBy(F.col("file_id").alias("request_id")).agg(F.count("*").alias("staged_rows"))
        counts = own if counts is None else counts.unionByName(own)

    out = used.join(landed.select(F.col("file_id").alias("request_id"), "n_bytes"), "request_id", "left").join(counts, "request_id", "left")
    outcome = F.when(F.col("answer_id").isNull(), "failed").when(F.col("staged_rows").isNull(), "empty").otherwise("staged")
    return out.select("request_id", "feed", "attempts", "http_status", "n_bytes", F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"), outcome.alias("outcome"))
