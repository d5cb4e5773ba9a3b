"""Aggregates over the price entries and invoices: extremes, counts, means, HAVING filters,
rankings and identity profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import MONEY_TOTAL, line_value, money_mean
from tradebook.operators.ranking import consecutive_rank
from tradebook.operators.relations import entries
from tradebook.sources.book import Book
from tradebook.sources.schema import CANCELLED, IDENTITY_SEED, IDENTITY_STEP, IDENTITY_TABLES, SCHEMAS


def max_price_over(entries_df: DataFrame, threshold: float | int | str = 1000) -> DataFrame:
    """Highest price per product across all lists, kept when strictly above `threshold`."""
    limit = F.lit(str(threshold)).cast("decimal(10,4)")
    return (
        entries_df.groupBy("product_id")
        .agg(F.max("product_price").alias("max_price"))
        .where(F.col("max_price") > limit)
        .orderBy(F.desc("max_price"), "product_id")
    )


def price_entry_count(entries_df: DataFrame) -> DataFrame:
    """COUNT(*) over the empty grouping set: one row, or none for an empty table."""
    counted = entries_df.groupBy().agg(F.count(F.lit(1)).alias("entries"))
    # Grouping by the empty set yields no row on empty input; a global count would yield 0.
    return counted.where(F.col("entries") > 0)


def price_extremes(entries_df: DataFrame) -> DataFrame:
    """Distinct union of each product's highest and lowest price, ordered by product."""
    per_product = entries_df.groupBy("product_id").agg(
        F.max("product_price").alias("hi"), F.min("product_price").alias("lo")
    )
    highs = per_product.select("product_id", F.col("hi").alias("price"))
    lows = per_product.select("product_id", F.col("lo").alias("price"))
    return highs.union(lows).distinct().orderBy("product_id", "price")


def identity_values(book: Book, table: str) -> DataFrame:
    """The identity column of a table, found from the table definition rather than named."""
    if table not in IDENTITY_TABLES:
        raise ValueError(f"{table} has no identity column")
    identity = SCHEMAS[table].fields[0].name
    return book[table].select(identity)


def identity_profile(book: Book, tables: tuple[str, ...] = IDENTITY_TABLES) -> DataFrame:
    """Seed and step of each identity column with the observed smallest and largest id, row count
    and gaps (ids missing between the smallest and largest)."""
    frames = [
        book[t]
        .agg(
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("id").alias("_distinct"),
        )
        .select(
            F.lit(t).alias("table_name"),
            F.lit(IDENTITY_SEED).cast("bigint").alias("seed"),
            F.lit(IDENTITY_STEP).cast("bigint").alias("step"),
            "min_id",
            "max_id",
            "row_count",
            (F.col("max_id") - F.col("min_id") + 1 - F.col("_distinct")).alias("gaps"),
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, frames)


def distinct_counts(invoices: DataFrame) -> DataFrame:
    """Exact distinct invoices, buyers and documents per named price list, unknown lists included."""
    return invoices.groupBy("price_number").agg(
        F.count_distinct("id").alias("invoices"),
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct("document_id").alias("documents"),
    )


def invoice_line_totals(book: Book) -> DataFrame:
    """Per invoice: line count, total quantity and exact total value of lines with known entries."""
    lines = book["deals"].select("invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity")
    priced = lines.join(entries(book).select("entry_id", "product_price"), "entry_id", "left")
    totals = priced.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(line_value("quantity", "product_price")).alias("total_value"),
    )
    invoices = book["invoices"].select(F.col("id").alias("invoice_id"))
    return invoices.join(totals, "invoice_id", "left").select(
        "invoice_id",
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
        F.col("total_quantity").cast("bigint"),
        F.col("total_value").cast(MONEY_TOTAL),
    )


def mean_entry_price(entries_df: DataFrame) -> DataFrame:
    """Mean price per product over its entries at money scale, with the entry count."""
    return entries_df.groupBy("product_id").agg(
        money_mean("product_price").alias("avg_price"), F.count(F.lit(1)).alias("entries")
    )


def all_cancelled_buyers(invoices: DataFrame) -> DataFrame:
    """Buyers all of whose invoices are cancelled: a HAVING that compares two aggregates."""
    return (
        invoices.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count(F.when(F.col("invoice_status") == CANCELLED, F.lit(1))).alias("cancelled"),
        )
        .where((F.col("cancelled") == F.col("invoices")) & (F.col("invoices") > 0))
    )


def rank_buyers(invoices: DataFrame) -> DataFrame:
    """Buyers by number of invoices, most first, id as tie-break, with gapless positions."""
    per_buyer = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"))
    ranked = consecutive_rank(per_buyer, [F.desc("invoices"), F.asc_nulls_first("customer_id")], "position")
    return ranked.select("position", "customer_id", "invoices").orderBy("position")
