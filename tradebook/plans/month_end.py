"""Closing a month: payments are recorded, unpaid invoices cancelled and paid goods released; and what
each payment covers of the invoices that share its document."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import as_timestamp, ts_literal
from tradebook.operators.changes import update, update_from
from tradebook.operators.relations import invoice_totals
from tradebook.operators.stock_order import running_sum
from tradebook.plans.stock import release
from tradebook.session import work_dir
from tradebook.sources.book import Book, Change
from tradebook.sources.schema import ACTIVE, CANCELLED

AMOUNT = "decimal(19,2)"


def close_month(book: Book, as_of: dt.datetime) -> tuple[Change, DataFrame]:
    """Close the month at `as_of`. Open invoices (active, not exported) take the payment date of their
    document; those still unpaid that were issued before are cancelled; the paid ones are released in
    the order of payment as far as stock allows.

    Returns the change, whose outcome has the state of each open invoice, and a report of the customers
    whose paid goods still wait: the number of their invoices and the value.
    """
    as_of = as_timestamp(as_of)
    work_dir(book.spark)
    opened = (F.col("invoice_status") == ACTIVE) & F.col("export_time").isNull()
    unpaid = F.col("payment_date").isNull()
    recorded = update_from(book["invoices"], book["payment_documents"], "document_id", "id", {"payment_date": "payment_date"}, condition=opened & unpaid)
    overdue = opened & unpaid & (F.col("issue_date") < ts_literal(as_of))
    marked = update(recorded.withColumn("_open", F.coalesce(opened, F.lit(False))), overdue, {"invoice_status": F.lit(CANCELLED)}).checkpoint()
    released = release(book.replace(invoices=marked.drop("_open")), as_of)
    decided = released.outcome.select("invoice_id", "released")
    state = (
        F.when(F.col("invoice_status") == CANCELLED, "cancelled")
        .when(F.col("released"), "released")
        .when(~F.col("released"), "waiting")
        .otherwise("unpaid")
    )
    states = (
        marked.where("_open")
        .join(decided, marked["id"] == decided["invoice_id"], "left")
        .select(F.col("id").alias("invoice_id"), "payment_date", state.alias("state"), "customer_id")
        .checkpoint()
    )
    waiting = (
        states.where("state = 'waiting'")
        .join(invoice_totals(book), "invoice_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"), F.coalesce(F.sum("v"), F.lit(0)).cast("decimal(38,4)").alias("value"))
    )
    return Change(released.book, states.drop("customer_id"), released.changed), waiting


def allocate_payments(book: Book) -> DataFrame:
    """What each payment covers of the active invoices that name its document, the oldest first and each
    in full before the next, what they still owe, and a row without invoice for money that is left.

    One document can stand for very many invoices, so what earlier ones take is a parallel prefix sum.
    """
    payments = book["payment_documents"].where("payment_date IS NOT NULL").select(F.col("id").alias("document_id"), F.greatest("payment_amount", F.lit(0)).cast(AMOUNT).alias("amount"))
    due = F.greatest(F.coalesce("v", F.lit(0)).cast(AMOUNT), F.lit(0).cast(AMOUNT))
    covered = (
        book["invoices"]
        .where(F.col("invoice_status") == ACTIVE)
        .select(F.col("id").alias("invoice_id"), "document_id", "issue_date")
        .join(payments.select("document_id"), "document_id", "left_semi")
        .join(invoice_totals(book), "invoice_id", "left")
        .select("document_id", "issue_date", "invoice_id", due.alias("due_amount"))
    )
    placed = running_sum(covered, "document_id", ["issue_date", "invoice_id"], "due_amount", "until").join(payments, "document_id")
    left = F.greatest(F.col("amount") - (F.col("until") - F.col("due_amount")), F.lit(0))
    paid = F.least("due_amount", left).cast(AMOUNT)
    spread = placed.select("document_id", "invoice_id", "due_amount", paid.alias("paid_amount"), (F.col("due_amount") - paid).cast(AMOUNT).alias("owed"))
    needed = placed.groupBy("document_id").agg(F.max("until").alias("needed"))
    none = F.lit(0).cast(AMOUNT)
    excess = payments.join(needed, "document_id", "left").where("needed IS NULL OR amount > needed").select(
        "document_id", F.lit(None).cast("bigint").alias("invoice_id"), none.alias("due_amount"), (F.col("amount") - F.coalesce("needed", none)).cast(AMOUNT).alias("paid_amount"), none.alias("owed")
    )
    return spread.unionByName(excess)
