"""Row-level tests and scalar expressions over single tables: three-valued filters, code lists,
whole-value formats, calendar tests, date parts, line values, percentages and licence numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import (
    as_timestamp,
    in_year_of,
    license_number,
    line_value,
    matches,
    month_from,
    month_until,
    one_of,
    ts_literal,
    whole_percent,
)
from tradebook.operators.relations import entries
from tradebook.sources.book import Book
from tradebook.sources.schema import (
    CANCELLED,
    DISPLAY_LABELS,
    SCHEMAS,
    PACKAGINGS,
    PASSPORT_ID_FORMAT,
    PASSPORT_SERIES_FORMAT,
    PHONE_FORMAT,
)


def unpaid_before(invoices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Invoices with no payment date issued strictly before `as_of`; an unknown test drops the row."""
    return invoices.where(F.col("payment_date").isNull() & (F.col("issue_date") < ts_literal(as_timestamp(as_of)))).select(
        "id", "customer_id", "issue_date", "invoice_status"
    )


def allowed_packaging(products: DataFrame) -> DataFrame:
    """Products whose packaging is exactly one of the allowed codes."""
    return products.where(one_of("packaging", PACKAGINGS)).select("id", "packaging")


def person_formats(persons: DataFrame) -> DataFrame:
    """Whole-value format tests of each person's passport series, number and phone."""
    return persons.select(
        "id",
        matches("passport_series", PASSPORT_SERIES_FORMAT).alias("series_ok"),
        matches("passport_id", PASSPORT_ID_FORMAT).alias("number_ok"),
        matches("phone_number", PHONE_FORMAT).alias("phone_ok"),
    )


def calendar_tests(invoices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Same calendar year as `as_of`, and month numbers from or until six months back, any year."""
    as_of = as_timestamp(as_of)
    return invoices.select(
        "id",
        in_year_of("issue_date", as_of).alias("same_year"),
        month_from("issue_date", as_of).alias("month_from"),
        month_until("payment_date", as_of).alias("month_until"),
    )


def date_parts(invoices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Year and month of issue and payment, with the month of the explicit clock."""
    as_of = as_timestamp(as_of)
    return invoices.select(
        "id",
        F.year("issue_date").alias("issue_year"),
        F.month("issue_date").alias("issue_month"),
        F.year("payment_date").alias("pay_year"),
        F.month("payment_date").alias("pay_month"),
        F.month(ts_literal(as_of)).alias("now_month"),
    )


def line_values(book: Book) -> DataFrame:
    """Exact quantity times entry price per line; NULL when the entry is unknown."""
    lines = book["deals"].select(F.col("id").alias("deal_id"), F.col("product_in_price_id").alias("entry_id"), "quantity")
    return lines.join(entries(book).select("entry_id", "product_price"), "entry_id", "left").select(
        "deal_id", line_value("quantity", "product_price").alias("line_value")
    )


def group_buyer_share(book: Book) -> DataFrame:
    """Per pricing group: distinct members, members who bought anything, and their share rounded
    to two places before it is multiplied by 100."""
    members = book["customers_in_customers_group"].select("group_id", "customer_id").distinct()
    buyers = book["invoices"].select("customer_id").distinct().withColumn("_bought", F.lit(True))
    per_group = (
        members.join(buyers, "customer_id", "left")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("members"), F.count("_bought").alias("buyers"))
    )
    groups = book["customers_groups"].select(F.col("id").alias("group_id"))
    return groups.join(per_group, "group_id", "left").select(
        "group_id",
        F.coalesce(F.col("members"), F.lit(0)).alias("members"),
        F.coalesce(F.col("buyers"), F.lit(0)).alias("buyers"),
        whole_percent(F.col("buyers"), F.coalesce(F.col("members"), F.lit(0))).alias("pct"),
    )


def license_numbers(companies: DataFrame) -> DataFrame:
    """Each company's licence read as a number, as the schema's comparison with zero reads it."""
    return companies.select("id", "license_id", license_number("license_id").alias("license_number"))


def cancelled_marks(invoices: DataFrame) -> DataFrame:
    """Each invoice with its own id when it is cancelled, else NULL.

    The historical queries write this as a left self-join on the id with an extra condition; on a unique key
    that join is this projection, so no shuffle is needed.
    """
    return invoices.select("id", F.when(F.col("invoice_status") == CANCELLED, F.col("id")).alias("cancelled_id"))


def listing(book: Book, table: str) -> DataFrame:
    """Every row and column of a table, under the table's display labels."""
    columns = [f.name for f in SCHEMAS[table].fields]
    return book[table].select(*[F.col(c).alias(label) for c, label in zip(columns, DISPLAY_LABELS[table], strict=True)])
