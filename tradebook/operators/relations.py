"""Shared relations over the book: priced lines, per-invoice totals and per-invoice demand.

Reports aggregate lines to invoices once, with a partial aggregate before the shuffle, instead of
re-joining lines several times; the multiplicities of the historical reports are then applied as
weights on one row per invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import line_value
from tradebook.sources.book import Book


def entries(book: Book) -> DataFrame:
    return book["products_in_price_lists"].select(
        F.col("id").alias("entry_id"), "price_list_id", "product_id", "product_price"
    )


def priced_lines(book: Book) -> DataFrame:
    """Every line with its entry's list, product and price; NULLs when the entry is unknown.

    The join is many lines to one entry. One cheap entry can hold a large share of all lines;
    adaptive execution splits that partition on the line side instead of funnelling it to one task.
    """
    lines = book["deals"].select(
        F.col("id").alias("deal_id"), "invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity"
    )
    return lines.join(entries(book), "entry_id", "left").withColumn(
        "line_value", line_value("quantity", "product_price")
    )


def invoice_totals(book: Book, lines: DataFrame | None = None) -> DataFrame:
    """Per invoice id named by lines: n lines, total quantity Q, total value V over known entries."""
    lines = priced_lines(book) if lines is None else lines
    return lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("q"),
        F.sum("line_value").alias("v"),
    )


def invoices_with_totals(book: Book, invoices: DataFrame | None = None) -> DataFrame:
    """Invoices with n, Q, V attached; n = 0 and Q, V NULL for an invoice without lines."""
    invoices = book["invoices"] if invoices is None else invoices
    totals = invoice_totals(book)
    return (
        invoices.join(totals, invoices["id"] == totals["invoice_id"], "left")
        .drop("invoice_id")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    )


def line_products(book: Book) -> DataFrame:
    """Lines whose entry and the entry's product both exist, with the product id.

    Products are matched by distinct id, so a repeated product row never repeats a line. Entries meet
    products first: they are few next to lines, which are then shuffled once.
    """
    products = book["products"].select(F.col("id").alias("product_id")).distinct()
    lines = book["deals"].select(
        F.col("id").alias("deal_id"), "invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity"
    )
    known = entries(book).select("entry_id", "product_id").join(products, "product_id")
    return lines.join(known, "entry_id").select("product_id", "entry_id", "deal_id", "invoice_id", "quantity")

