"""The operators applied to whole tables of a folder with their production parameters.

Each function takes (spark, folder) and reads the Parquet tables that it needs from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm import decontamination, near_dedup, nearest, ngram_join, personal_data, quality, repeated_bytes, secret_scan, token_counts, whitening

GOOD_ENOUGH = 0.3
"""Least quality score of a text that is kept."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """Whether a document is kept back from training, to measure the quality model on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.AdditiveModel:
    """A quality model from the labelled documents that are not held out."""
    return quality.train_quality_model(docs, table(spark, folder, "labels").where(~held_out()))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, folder, "documents")
    return personal_data.find_personal_data(docs, personal_data.train_field(personal_data.labelled_table(docs)))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it was held out from training."""
    docs = table(spark, folder, "documents")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality_model(spark, docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    docs = table(spark, folder, "documents")
    return secret_scan.find_secrets(docs, secret_scan.train_models(secret_scan.labelled_samples(docs)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the first of each is kept."""
    found = near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=3, likeness=(85, 100))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    left = repeated_bytes.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.token_counts(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each embedding whose id is divisible by 20."""
    embeddings = table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of each embedding."""
    found = whitening.whitened(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 80 % of their five-word shingles, none missed."""
    return ngram_join.joined_documents(table(spark, folder, "documents"))
