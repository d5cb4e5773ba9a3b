"""Buyers registered under several customer ids, and the promotion of those who keep buying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import as_timestamp, in_trailing_months
from tradebook.session import work_dir
from tradebook.sources.book import Book, Change
from tradebook.sources.schema import ACTIVE

RETAIL_GROUP = 1
LOYAL_GROUP = 2
PROMOTION_MONTHS = 3
"""Fewest calendar months with a paid purchase in a year that make a buyer a regular one."""


def surviving_ids(book: Book) -> DataFrame:
    """customer_id and surviving_id of every customer that was registered again under a larger id:
    with the same passport, or the same licence and company name (letter case and outer spaces
    aside), also by way of other registrations.

    Each pass hands the largest id known so far to everyone with the same papers, and then follows
    it one step on, so chains of registrations shorten by more than half in each pass.
    """
    work_dir(book.spark)
    passports = book["persons"].select("id", F.lit("passport").alias("paper"), F.col("passport_series").alias("number"), F.col("passport_id").alias("detail"))
    licences = book["companies"].select("id", F.lit("licence").alias("paper"), F.col("license_id").alias("number"), F.lower(F.trim("company_name")).alias("detail"))
    key = ["paper", "number", "detail"]
    papers = passports.unionByName(licences).dropna().join(book["customers"].select("id"), "id", "left_semi").distinct()
    shared = papers.groupBy(key).agg(F.min("id").alias("_least"), F.max("id").alias("_most")).where("_least < _most").select(key)
    links = papers.join(shared, key).checkpoint()
    labels, before = links.select("id", F.col("id").alias("label")).distinct(), None
    while True:
        largest = links.join(labels, "id").groupBy(key).agg(F.max("label").alias("label"))
        reached = links.join(largest, key).groupBy("id").agg(F.max("label").alias("label"))
        onward = reached.select(F.col("id").alias("label"), F.col("label").alias("_next"))
        labels = reached.join(onward, "label").select("id", F.col("_next").alias("label")).checkpoint()
        # Labels only ever grow, so an equal sum means that none has changed.
        total = labels.agg(F.sum(F.col("label").cast("decimal(20,0)"))).first()[0]
        if total == before:
            return labels.where("id < label").select(F.col("id").alias("customer_id"), F.col("label").alias("surviving_id"))
        before = total


def _under_surviving_id(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    moved = rows.join(pairs, "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("surviving_id", "customer_id")).select(rows.columns)


def merge_duplicates(book: Book) -> Change:
    """Move the invoices and group memberships of repeatedly registered customers to the latest
    registration. The registrations themselves stay; a second run moves nothing."""
    pairs = surviving_ids(book)
    counts = book["invoices"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"))
    outcome = pairs.join(counts, "customer_id", "left").fillna(0, ["invoices"])
    changed = {
        "invoices": _under_surviving_id(book["invoices"], pairs),
        "customers_in_customers_group": _under_surviving_id(book["customers_in_customers_group"], pairs).distinct(),
    }
    return Change(book.replace(**changed), outcome, tuple(changed))


def promote_regulars(book: Book, as_of: dt.datetime) -> Change:
    """Move retail buyers with paid purchases in at least three calendar months of the last year to
    the group for loyal customers. All registrations of a buyer count together; who is in any other
    group than retail stays there."""
    pairs = surviving_ids(book)
    known = book["customers"].select(F.col("id").alias("customer_id"))
    paid = book["invoices"].where((F.col("invoice_status") == ACTIVE) & in_trailing_months("payment_date", as_timestamp(as_of), 12))
    bought = (
        _under_surviving_id(paid.select("customer_id", "payment_date"), pairs)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct(F.trunc("payment_date", "month")).alias("months"))
        .where(F.col("months") >= PROMOTION_MONTHS)
    )
    memberships = book["customers_in_customers_group"]
    in_retail = F.bool_and(F.coalesce(F.col("group_id") == RETAIL_GROUP, F.lit(False)))
    retail = _under_surviving_id(memberships, pairs).groupBy("customer_id").agg(in_retail.alias("retail")).where("retail").select("customer_id")
    outcome = (
        bought.join(retail, "customer_id")
        .join(known, "customer_id", "left_semi")
        .withColumn("group_id", F.lit(LOYAL_GROUP).cast("bigint"))
        .checkpoint()
    )
    promoted = outcome.select(F.col("customer_id").alias("_buyer"))
    buyer = F.coalesce("surviving_id", "customer_id")
    others = memberships.join(pairs, "customer_id", "left").join(promoted, buyer == F.col("_buyer"), "left_anti").select(memberships.columns)
    return Change(
        book.replace(customers_in_customers_group=others.unionByName(outcome.select("customer_id", "group_id"))),
        outcome,
        ("customers_in_customers_group",),
    )
