"""Billing workflows: cancelling overdue invoices with restocking, settling paid documents against
stock, checking invoices against the buyer's price lists and stock, and pricing the documents due.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import as_timestamp, line_value, ts_literal
from tradebook.operators.changes import update, update_from
from tradebook.operators.relations import entries, line_products
from tradebook.operators.stock_order import greedy_take
from tradebook.session import work_dir
from tradebook.sources.book import Book, Change
from tradebook.sources.schema import ACTIVE, BANK, CANCELLED, CASH, COMPANY, PERSON, SCHEMAS

LONG = "bigint"


def restock(book: Book, invoice_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the quantities of the given invoices' lines to stock.

    Lines are summed per product before they meet the products table (a partial aggregate), so a
    hot product costs one row per task. Returns (per-product report, new products table).
    """
    lines = line_products(book).join(invoice_ids.select(F.col("id").alias("invoice_id")).distinct(), "invoice_id")
    returned = lines.groupBy("product_id").agg(F.sum("quantity").cast(LONG).alias("returned"))
    products = book["products"]
    joined = products.join(returned, products["id"] == returned["product_id"], "left")
    new_products = joined.withColumn(
        "storage_quantity",
        (F.col("storage_quantity") + F.coalesce(F.col("returned"), F.lit(0))).cast(LONG),
    ).select(*[f.name for f in SCHEMAS["products"].fields])
    report = joined.where(F.col("returned").isNotNull()).select(
        F.col("id").alias("product_id"),
        F.col("storage_quantity").alias("storage_before"),
        "returned",
        (F.col("storage_quantity").cast(LONG) + F.col("returned")).alias("storage_after"),
    )
    return report, new_products


def restock_cancelled(book: Book) -> Change:
    """Per product, the units held by lines of cancelled invoices, returned to stock."""
    cancelled = book["invoices"].where(F.col("invoice_status") == CANCELLED).select("id")
    report, products = restock(book, cancelled)
    return Change(book.replace(products=products), report.drop("storage_before"), ("products",))


def cancel_overdue(book: Book, as_of: dt.datetime, return_stock: bool = True) -> Change:
    """Cancel every active unpaid invoice issued before `as_of` and return its lines to stock.

    Only active invoices are touched, so running the job on its own result changes nothing.
    Restocking is right only when stock was debited as lines were entered.
    """
    as_of = as_timestamp(as_of)
    invoices = book["invoices"]
    overdue = (F.col("invoice_status") == ACTIVE) & F.col("payment_date").isNull() & (
        F.col("issue_date") < ts_literal(as_of)
    )
    marked = update(invoices, overdue, {"invoice_status": F.lit(CANCELLED)}, changed="_cancelled")
    cancelled_ids = marked.where("_cancelled").select("id")
    new_invoices = marked.drop("_cancelled")
    if not return_stock:
        report = cancelled_ids.agg(F.count(F.lit(1)).alias("cancelled_invoices"))
        return Change(book.replace(invoices=new_invoices), report, ("invoices",))
    report, products = restock(book, cancelled_ids)
    return Change(book.replace(invoices=new_invoices, products=products), report, ("invoices", "products"))


def cancelled_count(book: Book, as_of: dt.datetime) -> DataFrame:
    """How many invoices `cancel_overdue` would cancel."""
    as_of = as_timestamp(as_of)
    return book["invoices"].where(
        (F.col("invoice_status") == ACTIVE) & F.col("payment_date").isNull() & (F.col("issue_date") < ts_literal(as_of))
    ).agg(F.count(F.lit(1)).alias("cancelled_invoices"))


def _apply_payments(book: Book, payments: DataFrame | None) -> DataFrame:
    documents = book["payment_documents"]
    if payments is None:
        return documents
    return update_from(documents, payments, "id", "document_id", {"payment_date": "payment_date"})


def settlement_demands(book: Book, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates (active, unpaid invoices with lines and a dated document) and their demand per
    (invoice, product), summed before the walk."""
    dated = documents.where(F.col("payment_date").isNotNull()).select(
        F.col("id").alias("document_id"), F.col("payment_date").alias("_doc_paid")
    )
    has_lines = book["deals"].select("invoice_id").distinct()
    candidates = (
        book["invoices"]
        .where((F.col("invoice_status") == ACTIVE) & F.col("payment_date").isNull())
        .select(F.col("id").alias("invoice_id"), "document_id", "issue_date")
        .join(has_lines, "invoice_id", "left_semi")
        .join(dated, "document_id")
    )
    demands = (
        line_products(book)
        .join(candidates.select("invoice_id", "issue_date"), "invoice_id")
        .groupBy("invoice_id", "issue_date", "product_id")
        .agg(F.sum("quantity").alias("demand"))
    )
    return candidates, demands


def _walk(book: Book, demands: DataFrame) -> DataFrame:
    """The walk's decisions, checkpointed: every table a settlement writes depends on them."""
    work_dir(book.spark)
    stock = book["products"].select(F.col("id").alias("product_id"), F.col("storage_quantity").alias("stock"))
    return greedy_take(demands, stock, ["issue_date", "invoice_id"]).checkpoint(eager=True)


def _debit(book: Book, taken: DataFrame) -> DataFrame:
    used = taken.groupBy("product_id").agg(F.sum("demand").alias("_used"))
    products = book["products"]
    return (
        products.join(used, products["id"] == used["product_id"], "left")
        .withColumn("storage_quantity", (F.col("storage_quantity") - F.coalesce(F.col("_used"), F.lit(0))).cast(LONG))
        .select(*[f.name for f in SCHEMAS["products"].fields])
    )


def settle(
    book: Book, payments: DataFrame | None = None, debit: bool = True, on_shortage: str = "drop_invoice"
) -> Change:
    """Settle invoices whose document is paid, walking each product's demands in issue order.

    A candidate with any short demand is deleted with its document, every invoice sharing that
    document, and all their lines. The others get the document's payment date, and stock falls by
    their demands only, so no product is oversold. `payments` (document_id, payment_date), if
    given, are applied to the documents first.

    The decisions (one row per candidate or co-deleted invoice) are checkpointed once; each
    written table is then one join of a stored table against them. With
    `on_shortage="drop_lines"` only the short lines go (see `settle_dropping_lines`).
    """
    if on_shortage == "drop_lines":
        return settle_dropping_lines(book, payments, debit)
    if on_shortage != "drop_invoice":
        raise ValueError(f"on_shortage must be 'drop_invoice' or 'drop_lines', not {on_shortage!r}")
    documents = _apply_payments(book, payments)
    candidates, demands = settlement_demands(book, documents)
    walked = _walk(book, demands)
    short_invoices = walked.where(~F.col("taken")).select("invoice_id").distinct()
    doomed_documents = candidates.join(short_invoices, "invoice_id", "left_semi").select("document_id").distinct()
    invoices = book["invoices"]
    deleted = (
        invoices.join(doomed_documents, invoices["document_id"] == doomed_documents["document_id"], "left_semi")
        .select(F.col("id").alias("invoice_id"), "document_id")
        .distinct()
    )
    settled = candidates.join(deleted.select("invoice_id"), "invoice_id", "left_anti")
    decisions = (
        settled.select(
            "invoice_id", "document_id", F.lit("settled").alias("outcome"), F.col("_doc_paid").alias("payment_date")
        )
        .unionByName(
            deleted.select(
                "invoice_id",
                "document_id",
                F.lit("deleted").alias("outcome"),
                F.lit(None).cast("timestamp_ntz").alias("payment_date"),
            )
        )
        .checkpoint(eager=True)
    )
    gone = decisions.where(F.col("outcome") == "deleted")
    paid = decisions.where(F.col("outcome") == "settled").select("invoice_id", F.col("payment_date").alias("_paid"))
    kept_invoices = invoices.join(gone.select("invoice_id"), invoices["id"] == gone["invoice_id"], "left_anti")
    new_invoices = update_from(kept_invoices, paid, "id", "invoice_id", {"payment_date": "_paid"})
    gone_documents = gone.select(F.col("document_id").alias("_doc")).distinct()
    new_documents = documents.join(gone_documents, documents["id"] == gone_documents["_doc"], "left_anti")
    deals = book["deals"]
    new_deals = deals.join(gone.select(F.col("invoice_id").alias("_inv")), deals["invoice_id"] == F.col("_inv"), "left_anti")
    tables = {"invoices": new_invoices, "payment_documents": new_documents, "deals": new_deals}
    if debit:
        tables["products"] = _debit(book, walked.join(paid.select("invoice_id"), "invoice_id", "left_semi"))
    outcome = decisions.select("invoice_id", "outcome", "payment_date")
    return Change(book.replace(**tables), outcome, tuple(tables))


def settle_dropping_lines(book: Book, payments: DataFrame | None = None, debit: bool = True) -> Change:
    """Settle like `settle`, but on a shortage delete only the candidate's lines of the short
    product; every candidate gets its document's payment date."""
    documents = _apply_payments(book, payments)
    candidates, demands = settlement_demands(book, documents)
    walked = _walk(book, demands)
    dropped = walked.where(~F.col("taken")).select("invoice_id", "product_id")
    lines = line_products(book).join(dropped, ["invoice_id", "product_id"], "left_semi").select("deal_id")
    deals = book["deals"]
    new_deals = deals.join(lines, deals["id"] == lines["deal_id"], "left_anti")
    new_invoices = update_from(book["invoices"], candidates, "id", "invoice_id", {"payment_date": "_doc_paid"})
    tables = {"invoices": new_invoices, "deals": new_deals}
    if debit:
        tables["products"] = _debit(book, walked.where("taken"))
    outcome = walked.select(
        "invoice_id",
        "product_id",
        "demand",
        F.when(F.col("taken"), F.lit("debited")).otherwise(F.lit("dropped")).alias("outcome"),
    )
    return Change(book.replace(**tables), outcome, tuple(tables))


def invoice_violations(book: Book) -> DataFrame:
    """Invoices priced from a list outside the buyer's groups ('list_not_in_groups'), lines priced
    from another list ('line_off_list'), and open lines above their product's stock ('over_stock')."""
    invoices = book["invoices"]
    lists = (book["price_lists"].select(F.col("id").alias("price_number"), F.col("group_id")))
    memberships = (
        book["customers_in_customers_group"].select("customer_id", "group_id").distinct().withColumn("_member", F.lit(True))
    )
    outside = (
        invoices.join(lists, "price_number", "left")
        .join(memberships, ["customer_id", "group_id"], "left")
        .where(F.col("_member").isNull())
        .select(
            F.col("id").alias("invoice_id"),
            F.lit(None).cast(LONG).alias("deal_id"),
            F.lit("list_not_in_groups").alias("violation"),
        )
    )
    lines = book["deals"].select(
        F.col("id").alias("deal_id"), "invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity"
    )
    shaped = lines.join(
        invoices.select(
            F.col("id").alias("invoice_id"), "price_number", "invoice_status", "payment_date"
        ),
        "invoice_id",
    ).join(entries(book), "entry_id")
    off_list = shaped.where(~F.col("price_list_id").eqNullSafe(F.col("price_number"))).select(
        "invoice_id", "deal_id", F.lit("line_off_list").alias("violation")
    )
    products = book["products"].select(F.col("id").alias("product_id"), "storage_quantity")
    over = (
        shaped.where((F.col("invoice_status") == ACTIVE) & F.col("payment_date").isNull())
        .join(products, "product_id")
        .where(F.col("quantity") > F.col("storage_quantity"))
        .select("invoice_id", "deal_id", F.lit("over_stock").alias("violation"))
    )
    return outside.unionByName(off_list).unionByName(over).distinct()


def documents_due(book: Book) -> DataFrame:
    """Each invoice priced from its lines, the document type its buyer should pay with (cash for
    persons, bank for companies), and how the stored document differs."""
    lines = book["deals"].select("invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity")
    due = (
        lines.join(entries(book).select("entry_id", "product_price"), "entry_id")
        .groupBy("invoice_id")
        .agg(F.sum(line_value("quantity", "product_price")).alias("_due"))
    )
    customers = book["customers"].select(F.col("id").alias("customer_id"), "customers_type")
    documents = book["payment_documents"].select(
        F.col("id").alias("document_id"), F.col("document_type").alias("stored_type"), F.col("payment_amount").alias("stored_amount")
    )
    invoices = book["invoices"].select(F.col("id").alias("invoice_id"), "customer_id", "document_id")
    joined = (
        invoices.join(due, "invoice_id", "left")
        .join(customers, "customer_id", "left")
        .join(documents, "document_id", "left")
    )
    due_amount = F.coalesce(F.col("_due"), F.lit(0)).cast("decimal(19,2)")
    expected = F.when(F.col("customers_type") == PERSON, F.lit(CASH)).when(
        F.col("customers_type") == COMPANY, F.lit(BANK)
    )
    return joined.select(
        "invoice_id",
        "document_id",
        due_amount.alias("due_amount"),
        expected.alias("expected_type"),
        "stored_type",
        "stored_amount",
        (F.col("stored_amount") != due_amount).alias("amount_mismatch"),
        (F.col("stored_type") != expected).alias("type_mismatch"),
    )
