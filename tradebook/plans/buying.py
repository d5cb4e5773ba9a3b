"""How buyers buy: whether they come back, and what they take together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import MONEY_TOTAL, date_literal, ts_literal
from tradebook.operators.relations import invoice_totals, line_products
from tradebook.plans.buyers import surviving_ids
from tradebook.sources.book import Book
from tradebook.sources.schema import ACTIVE

LEAST_BASKETS = 5


def customer_retention(book: Book, until: dt.date) -> DataFrame:
    """Per month of a first purchase and month from then on, before `until`: how many of the buyers of
    that first month bought again, and for how much. Registrations of one buyer count as one."""
    customers = book["customers"].select(F.col("id").alias("customer_id")).distinct()
    buyer = F.coalesce("surviving_id", "customer_id")
    paid = book["invoices"].where((F.col("invoice_status") == ACTIVE) & (F.col("payment_date") < ts_literal(until)))
    monthly = (
        paid.select(F.col("id").alias("invoice_id"), "customer_id", F.trunc("payment_date", "month").alias("month"))
        .join(customers, "customer_id", "left_semi")
        .join(invoice_totals(book).select("invoice_id", "v"), "invoice_id", "left")
        .join(surviving_ids(book), "customer_id", "left")
        .groupBy(buyer.alias("buyer"), "month")
        .agg(F.sum("v").alias("revenue"))
    )
    first = monthly.groupBy("buyer").agg(F.min("month").alias("cohort"))
    bought = monthly.join(first, "buyer").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_buyers"))
    last = F.add_months(date_literal(until), -1)
    months = sizes.select("cohort", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"), "cohort_buyers")
    return months.join(bought, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_buyers", F.coalesce("buyers", F.lit(0).cast("bigint")).alias("buyers"), F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("revenue")
    )


def bought_together(book: Book, least_baskets: int = LEAST_BASKETS) -> DataFrame:
    """Pairs of products that stand on at least `least_baskets` invoices together, and on more than
    chance would bring together: their lift is above 1.

    Products on fewer invoices than that are in no such pair, and leave before pairs are formed.
    """
    active = book["invoices"].where(F.col("invoice_status") == ACTIVE).select(F.col("id").alias("invoice_id"))
    items = line_products(book).join(active, "invoice_id", "left_semi").select("invoice_id", "product_id").distinct()
    baskets = items.select(F.count_distinct("invoice_id")).scalar()
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least_baskets)
    common = items.join(held.select("product_id"), "product_id", "left_semi")
    one, other = (common.select("invoice_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = one.join(other, "invoice_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    counts_a, counts_b = (held.select(F.col("product_id").alias(f"product_{x}"), F.col("baskets").alias(f"baskets_{x}")) for x in "ab")
    counted = pairs.where(F.col("together") >= least_baskets).join(counts_a, "product_a").join(counts_b, "product_b").withColumn("all", baskets)
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    return counted.where(wide("together") * wide("all") > wide("baskets_a") * wide("baskets_b")).select(
        "product_a", "product_b", "together", "baskets_a", "baskets_b",
        (F.col("together").cast("double") * F.col("all") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )
