"""Stock workflows: debiting inserted lines, receiving goods by vendor code, publishing repriced
lists, and releasing paid goods from the store in payment order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import MONEY, as_timestamp, date_literal, ts_literal
from tradebook.operators.changes import update_from
from tradebook.operators.ranking import assign_ids_above
from tradebook.operators.relations import line_products
from tradebook.operators.stock_order import running_sum
from tradebook.session import work_dir
from tradebook.sources.book import Book, Change
from tradebook.sources.schema import ACTIVE, SCHEMAS

LONG = "bigint"
PRODUCT_COLUMNS = [f.name for f in SCHEMAS["products"].fields]


def debit_lines(book: Book, lines: DataFrame) -> Change:
    """Treat `lines` (deals rows) as one inserted batch: debit their summed quantity per product,
    or reject the whole batch when any product would go below zero. An empty batch changes nothing.

    The outcome lists each product's demand and shortfall; `accepted` tells whether the batch
    went in, as a one-row table written next to it.
    """
    batch = Book(book.spark, None, {**{k: book[k] for k in ("products", "products_in_price_lists")}, "deals": lines})
    work_dir(book.spark)
    # One row for each product, written once: the test for acceptance, the outcome and stock all need it.
    demand = line_products(batch).groupBy("product_id").agg(F.sum("quantity").cast(LONG).alias("demand")).checkpoint()
    products = book["products"]
    joined = products.join(demand, products["id"] == demand["product_id"], "left")
    outcome = joined.where(F.col("demand").isNotNull()).select(
        F.col("id").alias("product_id"),
        "demand",
        F.col("storage_quantity").alias("storage_before"),
        F.greatest(F.col("demand") - F.col("storage_quantity"), F.lit(0)).cast(LONG).alias("shortfall"),
    )
    any_short = outcome.select(F.coalesce(F.max(F.col("shortfall") > 0), F.lit(False))).scalar()
    debited = joined.withColumn(
        "storage_quantity",
        F.when(any_short, F.col("storage_quantity"))
        .otherwise(F.col("storage_quantity") - F.coalesce(F.col("demand"), F.lit(0)))
        .cast(LONG),
    ).select(*PRODUCT_COLUMNS)
    return Change(book.replace(products=debited), outcome, ("products",))


def batch_accepted(outcome: DataFrame) -> DataFrame:
    """One row: whether a debited batch was accepted (no product short)."""
    return outcome.agg(F.coalesce(F.max(F.col("shortfall")), F.lit(0)).alias("_worst")).select(
        (F.col("_worst") == 0).alias("accepted")
    )


def receive(book: Book, receipts: DataFrame) -> Change:
    """Register goods receipts by vendor code: a known code adds to the stock of the product with
    that code and the smallest id; an unknown code becomes a new product, with the details of its
    first receipt and new ids in order of vendor code.

    `receipts` has request_seq, quantity and the products columns except id and
    storage_quantity. Receipts are summed per code before they meet the products table; a receipt
    without a vendor code can neither match nor register a product and is left out.
    """
    per_code = receipts.where(F.col("vendor_code").isNotNull()).groupBy("vendor_code").agg(
        F.sum("quantity").cast(LONG).alias("received"),
        F.min(F.struct("request_seq", *[c for c in PRODUCT_COLUMNS if c not in ("id", "vendor_code", "storage_quantity")])).alias(
            "_first"
        ),
    )
    products = book["products"]
    holder = products.groupBy("vendor_code").agg(F.min("id").alias("product_id"))
    matched = per_code.join(holder, "vendor_code", "left")
    known = matched.where(F.col("product_id").isNotNull())
    fresh = matched.where(F.col("product_id").isNull())
    fresh = assign_ids_above(fresh, [F.col("vendor_code")], products, name="product_id")
    new_products = fresh.select(
        F.col("product_id").alias("id"),
        F.col("_first.product_name").alias("product_name"),
        "vendor_code",
        F.col("_first.certificate_number").alias("certificate_number"),
        F.col("_first.packaging").alias("packaging"),
        F.col("_first.manufacturer").alias("manufacturer"),
        F.col("received").cast(LONG).alias("storage_quantity"),
    )
    updates = known.select("product_id", "received")
    joined = products.join(updates, products["id"] == updates["product_id"], "left")
    restocked = joined.withColumn(
        "storage_quantity",
        F.when(F.col("received").isNotNull(), (F.col("storage_quantity") + F.col("received")).cast(LONG)).otherwise(
            F.col("storage_quantity")
        ),
    ).select(*PRODUCT_COLUMNS)
    outcome = joined.where(F.col("received").isNotNull()).select(
        F.col("id").alias("product_id"),
        "vendor_code",
        F.col("storage_quantity").alias("storage_before"),
        "received",
        (F.col("storage_quantity").cast(LONG) + F.col("received")).alias("storage_after"),
    ).unionByName(
        new_products.select(
            F.col("id").alias("product_id"),
            "vendor_code",
            F.lit(None).cast("int").alias("storage_before"),
            F.col("storage_quantity").cast(LONG).alias("received"),
            F.col("storage_quantity").cast(LONG).alias("storage_after"),
        )
    )
    return Change(book.replace(products=restocked.unionByName(new_products)), outcome, ("products",))


def reprice(book: Book, factors: DataFrame, as_of: dt.date) -> Change:
    """Publish repriced copies of lists as new dated lists, so past lines keep their old prices.

    `factors` has price_list_id and factor. Each list with a factor gets a new list (ids above
    the current maximum, in order of the source list id) with the same group and category, created
    on `as_of`; every entry is copied with its price times the factor, rounded half up to four
    places, under new entry ids in order of (source list, source entry).
    """
    lists = book["price_lists"]
    chosen = lists.join((factors.select(F.col("price_list_id").alias("id"), "factor")), "id")
    new_lists = assign_ids_above(
        chosen.withColumnRenamed("id", "_source_list"), [F.col("_source_list")], lists, name="id"
    ).withColumn("creation_date", date_literal(as_of))
    mapping = (new_lists.select("_source_list", F.col("id").alias("_new_list"), "factor"))
    source_entries = book["products_in_price_lists"]
    copied = source_entries.join(mapping, source_entries["price_list_id"] == mapping["_source_list"]).select(
        F.col("id").alias("source_entry_id"),
        "_source_list",
        F.col("_new_list").alias("price_list_id"),
        "product_id",
        (F.col("product_price") * F.col("factor").cast("decimal(5,4)")).cast(MONEY).alias("product_price"),
    )
    new_entries = assign_ids_above(
        copied, [F.col("_source_list"), F.col("source_entry_id")], source_entries, name="id"
    ).select("id", "price_list_id", "product_id", "product_price", "source_entry_id")
    all_lists = lists.unionByName(new_lists.select(*[f.name for f in SCHEMAS["price_lists"].fields]))
    all_entries = source_entries.unionByName(new_entries.drop("source_entry_id"))
    return Change(
        book.replace(price_lists=all_lists, products_in_price_lists=all_entries),
        new_entries,
        ("price_lists", "products_in_price_lists"),
    )


def release(book: Book, as_of: dt.datetime, debit: bool = True) -> Change:
    """Release paid, unreleased invoices in (payment_date, id) order.

    An invoice goes out when, for each of its products, the demand of all queued invoices up to
    and including it fits the product's stock; one that waits keeps its place, so its demand still
    counts for those behind it. That is a running sum per product, computed as a parallel prefix
    sum. Released invoices get export_time = as_of and stock falls by their demand.
    """
    as_of = as_timestamp(as_of)
    queue = book["invoices"].where(
        (F.col("invoice_status") == ACTIVE) & F.col("payment_date").isNotNull() & F.col("export_time").isNull()
    ).select(F.col("id").alias("invoice_id"), "payment_date")
    demands = (
        line_products(book)
        .join(queue, "invoice_id")
        .groupBy("invoice_id", "payment_date", "product_id")
        .agg(F.sum("quantity").cast(LONG).alias("demand"))
    )
    cumulative = running_sum(demands, "product_id", ["payment_date", "invoice_id"], "demand", "cumulative")
    stock = book["products"].select(F.col("id").alias("product_id"), "storage_quantity")
    fits = cumulative.join(stock, "product_id").withColumn("_fits", F.col("cumulative") <= F.col("storage_quantity"))
    per_invoice = fits.groupBy("invoice_id").agg(F.bool_and("_fits").alias("_all_fit"))
    decided = queue.join(per_invoice, "invoice_id", "left").select(
        "invoice_id", F.coalesce(F.col("_all_fit"), F.lit(True)).alias("released")
    )
    outcome = decided.select(
        "invoice_id", "released", F.when(F.col("released"), ts_literal(as_of)).alias("export_time")
    )
    released = outcome.where("released").select("invoice_id", "export_time")
    new_invoices = update_from(book["invoices"], released, "id", "invoice_id", {"export_time": "export_time"})
    tables = {"invoices": new_invoices}
    if debit:
        used = (
            fits.join(released.select("invoice_id"), "invoice_id", "left_semi")
            .groupBy("product_id")
            .agg(F.sum("demand").alias("_used"))
        )
        products = book["products"]
        tables["products"] = (
            products.join(used, products["id"] == used["product_id"], "left")
            .withColumn(
                "storage_quantity", (F.col("storage_quantity") - F.coalesce(F.col("_used"), F.lit(0))).cast(LONG)
            )
            .select(*PRODUCT_COLUMNS)
        )
    return Change(book.replace(**tables), outcome, tuple(tables))

