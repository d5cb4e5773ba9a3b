"""Join shapes of the book: the inner chain of open lines, the left chain from customers to
entries, the nested outer join of cancelled invoices' lines, a join to a derived aggregate, and
semi/anti splits and single-value lookups on natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.operators.relations import entries
from tradebook.sources.book import Book
from tradebook.sources.schema import ACTIVE, CANCELLED, COMPANY, PERSON


def open_lines(book: Book) -> DataFrame:
    """Lines of active unpaid invoices with the product's stock and the invoice's document.

    Invoices are filtered first, so the line join only sees open invoices.
    """
    invoices = book["invoices"].where(
        (F.col("invoice_status") == ACTIVE) & F.col("payment_date").isNull()
    ).select(F.col("id").alias("invoice_id"), "document_id")
    documents = book["payment_documents"].select(F.col("id").alias("document_id"))
    products = book["products"].select(F.col("id").alias("product_id"), "storage_quantity")
    lines = book["deals"].select(
        F.col("id").alias("deal_id"), "invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity"
    )
    return (
        lines.join(invoices, "invoice_id")
        .join(documents, "document_id")
        .join(entries(book).select("entry_id", "product_id"), "entry_id")
        .join(products, "product_id")
        .select("deal_id", "invoice_id", "document_id", "product_id", "storage_quantity", "quantity")
    )


def customer_lines(book: Book) -> DataFrame:
    """Customers, their invoices, the invoices' lines and the lines' entry prices, keeping
    customers without invoices and invoices without lines."""
    customers = book["customers"].select(F.col("id").alias("customer_id"))
    invoices = book["invoices"].select(F.col("id").alias("invoice_id"), "customer_id")
    lines = book["deals"].select(
        F.col("id").alias("deal_id"), "invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity"
    )
    priced = lines.join(entries(book).select("entry_id", "product_price"), "entry_id", "left")
    return (
        customers.join(invoices, "customer_id", "left")
        .join(priced, "invoice_id", "left")
        .select("customer_id", "invoice_id", "deal_id", "quantity", "product_price")
    )


def attach_cancelled_lines(book: Book) -> DataFrame:
    """Each line paired with every line of its invoice when the invoice is cancelled, itself
    included (n*n pairs for n lines), else with NULL.

    This is the fan-out the historical reports build; invoices have a bounded number of lines, so
    the pairs per invoice are bounded too. Reports use closed-form weights instead.
    """
    lines = book["deals"].select(F.col("id").alias("deal_id"), "invoice_id")
    cancelled = book["invoices"].where(F.col("invoice_status") == CANCELLED).select(
        F.col("id").alias("invoice_id"), F.lit(True).alias("_cancelled")
    )
    marked = lines.join(cancelled, "invoice_id", "left")
    partners = lines.select(F.col("invoice_id").alias("_inv"), F.col("deal_id").alias("attached_deal_id"))
    return marked.join(
        partners, (F.col("invoice_id") == F.col("_inv")) & F.col("_cancelled"), "left"
    ).select("deal_id", "attached_deal_id")


def product_demand(book: Book) -> DataFrame:
    """Products joined to the summed quantity all lines demand of them through their entries."""
    lines = book["deals"].select(F.col("product_in_price_id").alias("entry_id"), "quantity")
    demand = (
        lines.join(entries(book).select("entry_id", "product_id"), "entry_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("demand"))
    )
    products = book["products"].select(F.col("id").alias("product_id"), "storage_quantity")
    return products.join(demand, "product_id").select("product_id", "storage_quantity", "demand")


def _distinct_requests(book: Book, kind: str) -> DataFrame:
    requests = book["registration_requests"]
    return requests.where(F.col("kind") == kind).dropDuplicates(["request_seq"])


def known_passports(book: Book) -> DataFrame:
    """Person requests split into known and new passports, by a semi join on the exact passport."""
    requests = _distinct_requests(book, PERSON).select(
        "request_seq",
        F.col("person.passport_series").alias("passport_series"),
        F.col("person.passport_id").alias("passport_id"),
    )
    passports = book["persons"].select("passport_series", "passport_id").distinct().withColumn("known", F.lit(True))
    return requests.join(passports, ["passport_series", "passport_id"], "left").select(
        "request_seq", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


def company_lookup(book: Book) -> DataFrame:
    """Per company request: the number of companies with the same name and licence, and the
    customer id when exactly one matches (several matches are an error in a scalar lookup)."""
    requests = _distinct_requests(book, COMPANY).select(
        "request_seq",
        F.col("company.company_name").alias("company_name"),
        F.col("company.license_id").alias("license_id"),
    )
    matches = (
        book["companies"]
        .groupBy("company_name", "license_id")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("_id"))
    )
    return requests.join(matches, ["company_name", "license_id"], "left").select(
        "request_seq",
        F.coalesce(F.col("matches"), F.lit(0)).alias("matches"),
        F.when(F.col("matches") == 1, F.col("_id")).alias("customer_id"),
    )
