"""Turns raw documents into a training corpus, one stage after another.

Each stage takes (spark, docs, folder), where folder holds the side tables `labels` and `benchmark`,
and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm import decontamination, mixing, near_dedup, personal_data, quality, queries
from tradebook.session import new_output_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text the quality model accepts."""
    model = queries.quality_model(spark, docs, folder)
    scored = quality.score_quality(docs, model, name="_quality")
    return scored.where(F.col("_quality") >= queries.GOOD_ENOUGH).drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    model = personal_data.train_field(personal_data.labelled_table(docs))
    masked = personal_data.mask_personal_data(docs, model)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture of sources in training order: a row for each copy, with its position."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents. What a stage returns is written to the shared
    working folder and read again, so that a later failure repeats one stage only."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
