"""The mixture and the shared passages of whole stored tables against plain Python, and the word count
that the text operators share."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tradebook.llm.spans import word_count

SMALL_LETTERS = {k: k + 32 for k in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL_LETTERS))


@pytest.mark.parametrize("between", [r"\x20\x09-\x0D", r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"])
def test_word_count(spark, between):
    texts = [None, "", " ", " \n\t", "one", " one", "one ", "  one,two    three\r\n", "é ü x", "\x00a\x1fb", "😀 😀", "...", "word " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", word_count(F.col("text"), f"[{between}]").alias("n"))
    assert {r["k"]: r["n"] for r in rows.collect()} == {k: len(re.findall(f"[^{between}]+", t or "")) for k, t in enumerate(texts)}
