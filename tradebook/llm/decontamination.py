"""Benchmark passages in training documents, with built-in functions only.

Each benchmark item becomes the set of its word windows. The windows of every document are looked up
in that set by one 64-bit hash, and a hit is confirmed by comparing the words. The set is broadcast when
its size has been found small. When it has not, a bitmap of its hashes is broadcast instead, and only
windows that it lets through are shuffled to meet the set.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.spans import word_count

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 300_000
"""Most benchmark windows that are broadcast: some 40 MB."""
FILTER_BITS = 1 << 26
"""Size of the bitmap for larger benchmarks: 8 MB. Five million windows fill a fourteenth of it."""

# Everything in ASCII but digits and small letters; other characters are parts of words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_BETWEEN_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def plain_words(text: Column) -> Column:
    """The words of a text in small letters (A-Z only), with one space between them."""
    low = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(low, f"{_BETWEEN}++", " "))


def _windows(words: Column, length: int) -> Column:
    """Each run of `length` words, in order. The pattern passes one word and looks ahead to the others."""
    return F.regexp_extract_all(words, F.lit(f"(?=((?:[^ ]++ ){{{length - 1}}}[^ ]++))[^ ]++ ?"), F.lit(1))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_column: str = "item_id", text: str = "text") -> DataFrame:
    """item_id (as a string), length, window and hash of every window of the items; an item of fewer
    words than a window, but not none, is one window."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item_id"), plain_words(F.col(text)).alias("words")).where("words != ''")
    count = F.size(F.split("words", " "))
    windows = F.when(count < window_words, F.array("words")).otherwise(_windows(F.col("words"), window_words))
    found = items.select("item_id", F.least(count, F.lit(window_words)).alias("length"), F.explode(windows).alias("window"))
    return found.withColumn("hash", F.xxhash64("window")).distinct()


def _may_be_known(known: DataFrame) -> Column:
    """Whether a hash may belong to one of the windows: its bit is set in a bitmap, made by one query
    and sent along as a value."""
    place, bit = F.pmod("hash", F.lit(FILTER_BITS)), F.lit(1).cast("long")
    filled = known.groupBy(F.shiftright(place, 6).alias("k")).agg(F.bit_or(F.call_function("shiftleft", bit, (place % 64).cast("int"))).alias("bits"))
    every = known.sparkSession.range(FILTER_BITS // 64).withColumnRenamed("id", "k").join(filled, "k", "left")
    bitmap = every.agg(F.array_sort(F.collect_list(F.struct("k", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all")).select(F.col("all.bits")).scalar()
    word = F.get(bitmap, F.shiftright(place, 6).cast("int"))
    return F.call_function("shiftright", word, (place % 64).cast("int")).bitwiseAND(F.lit(1)) == 1


def contaminated_words(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, spans (start and length of each benchmark window found, in words from 1, by start)
    and items (ids of the items they come from, sorted) of the documents that hold any.

    Nulls and empty texts hold none, as do all documents if the benchmark is empty. Rows that repeat
    a doc_id are one document, whose windows are taken together; rows with a null id are left out.
    """
    known = benchmark_windows(benchmark, window_words).cache()
    try:
        small = known.count() <= BROADCAST_WINDOWS
        lengths = sorted(r["length"] for r in known.select("length").distinct().collect())
    finally:
        known.unpersist()
    words = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), plain_words(F.col(text)).alias("words"))
    # At most `window_words` different lengths; nearly all windows are of the full one.
    parts = [words.select("doc_id", F.lit(n).alias("length"), F.posexplode(_windows(F.col("words"), n)).alias("start", "found")) for n in lengths or [window_words]]
    windows = parts[0]
    for part in parts[1:]:
        windows = windows.unionByName(part)
    windows = windows.withColumn("hash", F.xxhash64("found"))
    hits = (windows if small else windows.where(_may_be_known(known))).join(F.broadcast(known) if small else known, ["hash", "length"]).where("found = window")
    return hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct((F.col("start") + 1).alias("start"), "length"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")
    )


def _covered(spans: Column) -> Column:
    """How many words lie in any of the spans, which come sorted by start."""
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["start"] + span["length"] - 1)
        return F.struct((done["n"] + end - F.greatest(done["end"], F.least(end, span["start"] - 1))).alias("n"), end.alias("end"))

    return F.aggregate(spans, nothing, add, lambda done: done["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of `docs`: doc_id, n_words, n_hit (words inside any benchmark window), n_items
    (items with a window in the document), items_sha256 (of their ids, sorted as strings and joined
    by commas) and contaminated (n_hit > 0)."""
    hits = contaminated_words(docs, benchmark, window_words, id_column, text)
    rows = docs.select(F.col(id_column).alias("doc_id"), word_count(F.col(text), _BETWEEN_ANY_CASE).alias("n_words"))
    n_hit = F.coalesce(_covered(F.col("spans")).cast("long"), F.lit(0).cast("long"))
    return rows.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without those that hold a benchmark window; rows with a null id stay."""
    hits = contaminated_words(docs, benchmark, window_words, id_column, text).select(F.col("doc_id").alias(id_column))
    return docs.join(hits, id_column, "left_anti")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with the words of benchmark windows, and what stands before each, cut out of `text`. Null
    texts stay null; an empty table stays empty."""
    hits = contaminated_words(docs, benchmark, window_words, id_column, text).select(F.col("doc_id").alias(id_column), F.col("spans").alias("_spans"))
    pieces = F.regexp_extract_all(F.col(text), F.lit(r"(?:[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++|[\x00-\x7F]++)"), F.lit(0))
    kept = F.filter(pieces, lambda piece, k: ~F.exists("_spans", lambda s: (s["start"] <= k + 1) & (k + 1 < s["start"] + s["length"])))
    joined = docs.join(hits, id_column, "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))).select(docs.columns)
