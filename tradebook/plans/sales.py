"""Sale requests turned into invoices at the prices of each buyer's own list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import as_timestamp, date_literal, line_value, ts_literal
from tradebook.operators.ranking import assign_ids_above
from tradebook.operators.relations import entries
from tradebook.session import work_dir
from tradebook.sources.book import Book, Change
from tradebook.sources.schema import ACTIVE, BANK, CASH, PERSON

LONG = "bigint"


def decide_requests(book: Book, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per customer and product asked for, with the list and entry that price it and the
    outcome: unknown_customer, no_list, not_in_list, out_of_stock or issued, the first that applies.

    A customer buys from the newest list of all their groups. Requests that repeat an id are copies
    of one; quantities below 1 are left out and the rest summed. Each row is held against the stock
    by itself.
    """
    asked = (
        requests.dropDuplicates(["id"])
        .where(F.col("quantity") >= 1)
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").cast(LONG).alias("quantity"))
    )
    customers = book["customers"].groupBy(F.col("id").alias("customer_id")).agg(F.min("customers_type").alias("customers_type"), F.lit(True).alias("known"))
    newest = (
        book["price_lists"]
        .where(F.col("creation_date") <= date_literal(as_timestamp(as_of).date()))
        .groupBy("group_id")
        .agg(F.max(F.struct("creation_date", "id")).alias("list"))
    )
    own_list = book["customers_in_customers_group"].join(newest, "group_id").groupBy("customer_id").agg(F.max("list")["id"].alias("price_list_id"))
    offers = entries(book).groupBy("price_list_id", "product_id").agg(F.min(F.struct("entry_id", "product_price")).alias("offer"))
    stock = book["products"].groupBy(F.col("id").alias("product_id")).agg(F.max("storage_quantity").alias("storage_quantity"))
    outcome = (
        F.when(F.col("known").isNull(), "unknown_customer")
        .when(F.col("price_list_id").isNull(), "no_list")
        .when(F.col("offer").isNull(), "not_in_list")
        .when(F.coalesce(F.col("quantity") <= F.col("storage_quantity"), F.lit(False)), "issued")
        .otherwise("out_of_stock")
    )
    return (
        asked.join(customers, "customer_id", "left")
        .join(own_list, "customer_id", "left")
        .join(offers, ["price_list_id", "product_id"], "left")
        .join(stock, "product_id", "left")
        .select("customer_id", "product_id", "quantity", outcome.alias("outcome"), "customers_type", "price_list_id", "offer.entry_id", "offer.product_price")
    )


def issue_invoices(book: Book, requests: DataFrame, as_of: dt.datetime) -> Change:
    """Issue one invoice, active and unpaid, to each customer with goods that can be sold, with its
    lines and an undated payment document over its value: cash for persons, bank for companies.
    Stock does not change before the invoice is paid."""
    work_dir(book.spark)
    decided = decide_requests(book, requests, as_of).checkpoint()
    issued = decided.where("outcome = 'issued'")
    amount = F.sum(line_value(F.col("quantity"), F.col("product_price"))).cast("decimal(19,2)")
    buyers = issued.groupBy("customer_id", "price_list_id", "customers_type").agg(amount.alias("amount"))
    numbered = assign_ids_above(buyers, [F.col("customer_id")], book["invoices"], name="invoice_id")
    numbered = assign_ids_above(numbered, [F.col("invoice_id")], book["payment_documents"], name="document_id")
    never = F.lit(None).cast("timestamp_ntz")
    invoices = numbered.select(
        F.col("invoice_id").alias("id"),
        "customer_id",
        "document_id",
        F.col("price_list_id").alias("price_number"),
        ts_literal(as_of).alias("issue_date"),
        never.alias("payment_date"),
        never.alias("export_time"),
        F.lit(ACTIVE).alias("invoice_status"),
    )
    documents = numbered.select(
        F.col("document_id").alias("id"),
        F.when(F.col("customers_type") == PERSON, CASH).otherwise(BANK).alias("document_type"),
        never.alias("payment_date"),
        F.col("amount").alias("payment_amount"),
    )
    sold = issued.join(numbered.select("customer_id", "invoice_id"), "customer_id")
    lines = assign_ids_above(sold, [F.col("invoice_id"), F.col("product_id")], book["deals"]).select(
        "id", "invoice_id", F.col("entry_id").alias("product_in_price_id"), "quantity"
    )
    accepted = F.col("outcome") == "issued"
    outcome = decided.join(numbered.select("customer_id", "invoice_id"), "customer_id", "left").select(
        "customer_id",
        "product_id",
        "quantity",
        "outcome",
        F.when(accepted, F.col("invoice_id")).alias("invoice_id"),
        F.when(accepted, F.col("price_list_id")).alias("price_number"),
        F.when(accepted, F.col("entry_id")).alias("product_in_price_id"),
    )
    changed = {
        "invoices": book["invoices"].unionByName(invoices),
        "payment_documents": book["payment_documents"].unionByName(documents),
        "deals": book["deals"].unionByName(lines),
    }
    return Change(book.replace(**changed), outcome, tuple(changed))
