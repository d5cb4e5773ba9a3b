"""The whole corpus pipeline on a small folder of tables: each stage keeps to the documents before it."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tradebook.llm import decontamination, near_dedup


def test_pipeline(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, small)
    assert set(docs.columns) <= set(mixed.columns)
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
    assert mixed.join(docs, "doc_id", "left_anti").isEmpty()
    kept = docs.join(mixed.select("doc_id").distinct(), "doc_id")
    assert decontamination.find_contamination(kept, benchmark).where("contaminated").isEmpty()
    assert near_dedup.near_duplicates(kept).where(F.col("component_id") != F.col("doc_id")).isEmpty()
