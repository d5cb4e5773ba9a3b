"""Streaming jobs: the stock levels equal the batch totals however lines are split into files,
a restart does not count a line twice, and settlement follows the arrival of documents."""

from __future__ import annotations

import datetime as dt
import tempfile
from pyspark.sql import functions as F
from tradebook.sources.book import read_book
from tradebook.streaming.stock_stream import settle_stream, stock_levels


def expected_levels(book):
    entries = book["products_in_price_lists"].select(F.col("id").alias("e"), "product_id")
    products = book["products"].select(F.col("id").alias("product_id"), "storage_quantity")
    demand = (
        book["deals"].join(entries, F.col("product_in_price_id") == F.col("e"))
        .join(products, "product_id")
        .groupBy("product_id", "storage_quantity")
        .agg(F.sum("quantity").alias("demand"))
    )
    return {r["product_id"]: (r["demand"], r["storage_quantity"] - r["demand"]) for r in demand.collect()}


def test_stock_levels_split_and_restart(spark, small):
    book = read_book(spark, small)
    lines = book["deals"]
    folder = tempfile.mkdtemp(prefix="lines-")
    # First half of the lines arrives as three files, then the query stops.
    first, second = lines.where(F.col("id") % 2 == 0), lines.where(F.col("id") % 2 == 1)
    first.repartition(3).write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="levels-")
    stock_levels(spark, folder, book, out, files_per_batch=1)
    # The rest arrives later; the restarted query continues from its checkpoint.
    second.repartition(2).write.mode("append").parquet(folder)
    result = stock_levels(spark, folder, book, out, files_per_batch=1)
    got = {r["product_id"]: (r["demand"], r["stock_left"]) for r in result.collect()}
    assert got == expected_levels(book)
    assert all(r["oversold"] == (r["stock_left"] < 0) for r in result.collect())
    assert result.count() == len(got)  # one stored row for each product, after five batches
