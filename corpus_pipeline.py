"""Prepares a text corpus for training: from the documents table to sampled token sequences.

Every stage takes (session, documents so far, folder of tables) and returns the documents that
it keeps or changes; the last returns token sequences. ``run`` writes each stage's result as
Parquet in the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surtidor.llm import jaccard, jobs, mixing, pieces, secrets, toxicity
from surtidor.llm.storage import ensure_shared_folder, stored
from surtidor.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    ensure_shared_folder(spark)
    labels = read_table(spark, folder, "labels")
    network = toxicity.fit_toxicity(docs, labels.filter(~jobs.held_out()))
    return toxicity.with_toxicity(docs, network).filter("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that links of 80% similarity hold together, the one with the smallest id.

    Of repeated rows one stays. Rows without id can't be told apart by it and stay if any of them does.
    """
    ensure_shared_folder(spark)
    groups = jaccard.similar_documents(docs)
    own = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("own")  # never null, so that join and window share one shuffle of the texts
    first = stored(groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(own).distinct())
    same = Window.partitionBy("own", F.xxhash64("text")).orderBy("source")
    kept = docs.select("*", own).join(first, "own", "left_semi")
    return kept.withColumn("repeat", F.row_number().over(same)).filter(F.col("repeat") == 1).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    ensure_shared_folder(spark)
    found = secrets.with_secrets(docs, secrets.fit_random_strings(docs))
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the weighted mix of the sources takes it: not at all, once or twice."""
    ensure_shared_folder(spark)
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    mix = mixing.copies_for_mix(stored(sized.select("doc_id", "source", "size"))).filter("copies > 0")
    mix = stored(mix.select(F.col("doc_id").alias("id"), F.col("source").alias("from"), F.col("size").alias("words"), "copies"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from")) & (F.col("size") == F.col("words"))
    return sized.join(mix, same).withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Different sampled segmentations of every text, as piece ids with their probabilities, in place of the text."""
    encoded = pieces.with_samples(docs, pieces.read_vocabulary(jobs.vocabulary_path()))
    return encoded.select("doc_id", "lang", "source", "n_chars", "sample", "pieces", "log_prob", "inclusion")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    ensure_shared_folder(spark)
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
