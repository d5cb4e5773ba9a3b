"""Management reports: price-list usage, customer risk, product sales and the monthly report of
paid but unreleased goods.

Two families exist. The "as computed" reports (price_list_usage, customer_risk, product_sales,
price_list_early_sales, all_cancelled_customers) reproduce the firm's historical queries number for
number, including the way those queries multiply rows by re-joining invoice lines; the
multiplicities are applied as closed-form weights on one row per invoice, so no n-squared rows are
ever built. The "as stated" reports (top_price_categories, least_reliable_customers,
product_sales_half_year, dormant_price_lists, never_paid_customers) answer what the historical
queries were meant to answer: each invoice and line counted once over true date windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.functions.expressions import (
    MONEY_TOTAL,
    as_timestamp,
    count_where,
    date_literal,
    in_trailing_months,
    in_year_of,
    money_mean,
    month_from,
    month_until,
    percent_rounded,
    ts_literal,
    weighted_money_mean,
    whole_percent,
)
from tradebook.operators.relations import entries, invoice_totals, invoices_with_totals
from tradebook.sources.book import Book
from tradebook.sources.schema import ACTIVE, CANCELLED

LONG = T.LongType()


def _lists(book: Book) -> DataFrame:
    return book["price_lists"].select(F.col("id").alias("price_list_id"), "group_id", "category", "creation_date")


def _members_per_group(book: Book) -> DataFrame:
    return (
        book["customers_in_customers_group"]
        .groupBy("group_id")
        .agg(F.count_distinct("customer_id").alias("eligible_buyers"))
    )


def _customer_types(book: Book) -> DataFrame:
    return book["customers"].select(F.col("id").alias("customer_id"), F.col("customers_type").alias("customer_type"))


def price_list_usage(book: Book, as_of: dt.datetime) -> DataFrame:
    """Per price list, this calendar year's invoices, cancellations, buyers, eligible buyers and the
    share of eligible buyers who bought, as the historical query computes it.

    Invoices attach to lists through price_number; buyers need not belong to the list's group, so
    the share can exceed 100. The ratio is rounded to two places before it is multiplied by 100.
    """
    as_of = as_timestamp(as_of)
    lists = (_lists(book))
    invoices = book["invoices"].where(in_year_of("issue_date", as_of))
    counted = invoices.join(lists, invoices["price_number"] == lists["price_list_id"])
    per_list = counted.groupBy("price_list_id", "group_id", "category").agg(
        F.count_distinct("id").alias("invoices"),
        F.count_distinct(F.when(F.col("invoice_status") == CANCELLED, F.col("id"))).alias("cancelled_invoices"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    eligible = F.coalesce(F.col("eligible_buyers"), F.lit(0)).cast(LONG)
    return (
        per_list.join(_members_per_group(book), "group_id", "left")
        .select(
            "price_list_id",
            "category",
            "invoices",
            "cancelled_invoices",
            "buyers",
            eligible.alias("eligible_buyers"),
            whole_percent(F.col("buyers"), eligible).alias("usage_pct"),
        )
        .orderBy(F.desc("invoices"), "price_list_id")
    )


def customer_risk(book: Book) -> DataFrame:
    """Per customer: count and value of all, cancelled and unpaid invoices, with the historical
    query's multiplicities.

    That query joins the lines of an invoice once for the totals and once more for each of the
    cancelled and unpaid branches, so an invoice with n lines is weighted by
    w = (n if cancelled else 1) * (n if unpaid else 1) and adds n*w to the counts and V*w to the
    amounts. An invoice without lines adds 1 to the invoice count only.
    """
    inv = invoices_with_totals(book)
    cancelled = F.col("invoice_status") == CANCELLED
    unpaid = F.col("payment_date").isNull()
    n = F.col("n").cast(LONG)
    has_lines = n > 0
    w = F.when(cancelled, n).otherwise(1) * F.when(unpaid, n).otherwise(1)
    count_weight = F.when(has_lines, n * w).otherwise(0)
    value_weight = F.when(has_lines, F.col("v") * w)
    per_customer = inv.groupBy("customer_id").agg(
        F.sum(F.when(has_lines, n * w).otherwise(1)).alias("invoices"),
        F.sum(value_weight).alias("potential_revenue"),
        F.sum(F.when(cancelled, count_weight).otherwise(0)).alias("cancelled_invoices"),
        F.sum(F.when(cancelled, value_weight)).alias("lost_revenue"),
        F.sum(F.when(unpaid, count_weight).otherwise(0)).alias("unpaid_invoices"),
        F.sum(F.when(unpaid, value_weight)).alias("debt"),
    )
    return (
        per_customer.join(_customer_types(book), "customer_id")
        .select(
            "customer_id",
            "customer_type",
            F.col("invoices").cast(LONG),
            F.col("potential_revenue").cast(MONEY_TOTAL),
            F.col("cancelled_invoices").cast(LONG),
            F.col("lost_revenue").cast(MONEY_TOTAL),
            F.col("unpaid_invoices").cast(LONG),
            F.col("debt").cast(MONEY_TOTAL),
        )
        .orderBy(F.desc("cancelled_invoices"), "customer_id")
    )


def _lines_with_invoice_shape(book: Book) -> DataFrame:
    """Lines carrying their invoice's line count n and total quantity Q.

    The per-invoice totals are a partial aggregate joined back on the invoice id, so even an
    invoice with very many lines never has to sit in one task.
    """
    lines = book["deals"].select(
        F.col("id").alias("deal_id"), "invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity"
    )
    shape = lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q_total"))
    return lines.join(shape, "invoice_id")


def product_sales(book: Book, as_of: dt.datetime) -> DataFrame:
    """Per product sold: lists sold from, mean price, units, revenue, returns and lost revenue, as
    the historical half-year query computes them.

    Its filter keeps invoices whose issue month number is at least as_of's minus six, in any year.
    A line of a cancelled invoice with n lines is weighted by n, and adds its whole invoice's
    quantity Q to returns and Q times its own price to lost revenue.
    """
    as_of = as_timestamp(as_of)
    invoices = book["invoices"].where(month_from("issue_date", as_of)).select(
        F.col("id").alias("invoice_id"), "invoice_status"
    )
    lines = (
        _lines_with_invoice_shape(book)
        .join(invoices, "invoice_id")
        .join(entries(book), "entry_id")
    )
    products = book["products"].select(F.col("id").alias("product_id"), "product_name")
    cancelled = F.col("invoice_status") == CANCELLED
    w = F.when(cancelled, F.col("n")).otherwise(1).cast(LONG)
    q = F.col("quantity").cast(LONG)
    p = F.col("product_price")
    per_product = lines.groupBy("product_id").agg(
        F.count_distinct("price_list_id").alias("price_lists"),
        weighted_money_mean(p * w, w).alias("avg_price"),
        F.sum(w * q).alias("units_sold"),
        F.sum(p * (w * q)).alias("revenue"),
        F.sum(F.when(cancelled, F.col("q_total"))).alias("units_returned"),
        F.sum(F.when(cancelled, p * F.col("q_total"))).alias("lost_revenue"),
    )
    return per_product.join(products, "product_id").select(
        "product_id",
        "product_name",
        "price_lists",
        "avg_price",
        F.col("units_sold").cast(LONG),
        F.col("revenue").cast(MONEY_TOTAL),
        F.col("units_returned").cast(LONG),
        F.col("lost_revenue").cast(MONEY_TOTAL),
    )


def price_list_early_sales(book: Book, as_of: dt.datetime) -> DataFrame:
    """Per price list: units sold and buyers on invoices paid six or more month numbers before
    as_of's month, in any year, reached through the lines' entries, as the historical query does."""
    as_of = as_timestamp(as_of)
    invoices = book["invoices"].where(month_until("payment_date", as_of)).select(
        F.col("id").alias("invoice_id"), "customer_id"
    )
    lines = book["deals"].select("invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity")
    counted = lines.join(invoices, "invoice_id").join(entries(book).select("entry_id", "price_list_id"), "entry_id")
    per_list = counted.groupBy("price_list_id").agg(
        F.sum("quantity").alias("units_sold"), F.count_distinct("customer_id").alias("buyers")
    )
    lists = (_lists(book).select("price_list_id", "category"))
    return per_list.join(lists, "price_list_id").select(
        "price_list_id", "category", F.col("units_sold").cast(LONG), "buyers"
    )


def all_cancelled_customers(book: Book) -> DataFrame:
    """Customers whose every invoice is cancelled and has lines, with the historical query's totals:
    each invoice adds n*n to the counts, n*Q to units and n*V to the three amounts."""
    inv = invoices_with_totals(book)
    n = F.col("n").cast(LONG)
    all_cancelled_with_lines = F.coalesce((F.col("invoice_status") == CANCELLED) & (n > 0), F.lit(False))
    per_customer = (
        inv.groupBy("customer_id")
        .agg(
            F.bool_and(all_cancelled_with_lines).alias("keep"),
            F.sum(n * n).alias("invoices"),
            F.sum(n * F.col("q")).alias("units"),
            F.sum(F.col("v") * n).alias("amount"),
        )
        .where("keep")
    )
    amount = F.col("amount").cast(MONEY_TOTAL)
    return per_customer.join(_customer_types(book), "customer_id").select(
        "customer_id",
        "customer_type",
        F.col("invoices").cast(LONG),
        F.col("units").cast(LONG),
        amount.alias("expected_revenue"),
        F.col("invoices").cast(LONG).alias("cancelled_invoices"),
        amount.alias("lost_revenue"),
        amount.alias("debt"),
    )


def _keep_top(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` equals its maximum, ties kept; none when the maximum is 0.

    The maximum is a one-row aggregate joined back by equality, so no row has to gather in one task.
    """
    top = df.agg(F.max(column).alias("_top")).where(F.col("_top") > 0)
    return df.join(F.broadcast(top), df[column] == top["_top"]).drop("_top")


def top_price_categories(book: Book, as_of: dt.datetime) -> DataFrame:
    """The list categories used for the most invoices over the twelve months up to as_of, with
    buyers, the eligible members of every group holding a list of the category, and their share."""
    as_of = as_timestamp(as_of)
    lists = (_lists(book).select("price_list_id", "group_id", "category"))
    invoices = book["invoices"].where(in_trailing_months("issue_date", as_of, 12))
    per_category = (
        invoices.join(lists, invoices["price_number"] == lists["price_list_id"])
        .groupBy("category")
        .agg(
            F.count_distinct("id").alias("invoices"),
            F.count_distinct(F.when(F.col("invoice_status") == CANCELLED, F.col("id"))).alias("cancelled_invoices"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    category_groups = (lists.select("category", "group_id").distinct())
    eligible = (
        book["customers_in_customers_group"]
        .join(category_groups, "group_id")
        .groupBy("category")
        .agg(F.count_distinct("customer_id").alias("eligible_buyers"))
    )
    eligible_count = F.coalesce(F.col("eligible_buyers"), F.lit(0)).cast(LONG)
    result = per_category.join(eligible, "category", "left").select(
        "category",
        "invoices",
        "cancelled_invoices",
        "buyers",
        eligible_count.alias("eligible_buyers"),
        percent_rounded(F.col("buyers"), eligible_count).alias("usage_pct"),
    )
    return _keep_top(result, "invoices")


def _invoice_values(book: Book) -> DataFrame:
    """Invoices with V (0 without priced lines) and Q (0 without lines), each invoice once."""
    inv = invoices_with_totals(book)
    return inv.withColumn("v", F.coalesce(F.col("v"), F.lit(0).cast(MONEY_TOTAL))).withColumn(
        "q", F.coalesce(F.col("q"), F.lit(0).cast(LONG))
    )


def least_reliable_customers(book: Book, top_only: bool = True) -> DataFrame:
    """Customers with the most cancelled invoices, with the value of all, cancelled and unpaid
    invoices, each invoice counted once. Unpaid excludes cancelled invoices.

    Who they are shows from the invoices alone, so only their lines are priced."""
    cancelled = F.col("invoice_status") == CANCELLED
    if top_only:
        counts = book["invoices"].groupBy("customer_id").agg(count_where(cancelled).alias("cancelled_invoices"))
        known = counts.join(_customer_types(book), "customer_id", "left_semi")
        top = _keep_top(known, "cancelled_invoices").select("customer_id")
        invoices = book["invoices"].join(top, "customer_id", "left_semi")
        lines = book["deals"].join(invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
        book = book.replace(invoices=invoices, deals=lines)
    inv = _invoice_values(book)
    unpaid = ~F.coalesce(cancelled, F.lit(False)) & F.col("payment_date").isNull()
    zero = F.lit(0).cast(MONEY_TOTAL)
    per_customer = inv.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("v").alias("potential_revenue"),
        count_where(cancelled).alias("cancelled_invoices"),
        F.sum(F.when(cancelled, F.col("v")).otherwise(zero)).alias("lost_revenue"),
        count_where(unpaid).alias("unpaid_invoices"),
        F.sum(F.when(unpaid, F.col("v")).otherwise(zero)).alias("debt"),
    )
    return per_customer.join(_customer_types(book), "customer_id").select(
        "customer_id",
        "customer_type",
        "invoices",
        F.col("potential_revenue").cast(MONEY_TOTAL),
        "cancelled_invoices",
        F.col("lost_revenue").cast(MONEY_TOTAL),
        "unpaid_invoices",
        F.col("debt").cast(MONEY_TOTAL),
    )


def product_sales_half_year(book: Book, as_of: dt.datetime) -> DataFrame:
    """Every product's presence in lists created by as_of, its mean entry price, and its sales and
    returns over the true six-month window up to as_of, each line counted once."""
    as_of = as_timestamp(as_of)
    lists = (
        _lists(book).where(F.col("creation_date") <= date_literal(as_of.date())).select("price_list_id")
    )
    presence = (
        entries(book)
        .join(lists, "price_list_id")
        .groupBy("product_id")
        .agg(
            F.count_distinct("price_list_id").alias("price_lists"),
            money_mean("product_price").alias("avg_price"),
        )
    )
    invoices = book["invoices"].where(in_trailing_months("issue_date", as_of, 6)).select(
        F.col("id").alias("invoice_id"), "invoice_status"
    )
    lines = (
        book["deals"]
        .select("invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity")
        .join(invoices, "invoice_id")
        .join(entries(book).select("entry_id", "product_id", "product_price"), "entry_id")
    )
    value = F.col("quantity").cast("decimal(10,0)") * F.col("product_price")
    active = F.col("invoice_status") == ACTIVE
    cancelled = F.col("invoice_status") == CANCELLED
    sales = lines.groupBy("product_id").agg(
        F.sum(F.when(active, F.col("quantity"))).alias("units_sold"),
        F.sum(F.when(active, value)).alias("revenue"),
        F.sum(F.when(cancelled, F.col("quantity"))).alias("units_returned"),
        F.sum(F.when(cancelled, value)).alias("lost_revenue"),
    )
    products = book["products"].select(F.col("id").alias("product_id"), "product_name")
    zero_money = F.lit(0).cast(MONEY_TOTAL)
    return (
        products.join(presence, "product_id", "left")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce(F.col("price_lists"), F.lit(0)).cast(LONG).alias("price_lists"),
            "avg_price",
            F.coalesce(F.col("units_sold").cast(LONG), F.lit(0).cast(LONG)).alias("units_sold"),
            F.coalesce(F.col("revenue").cast(MONEY_TOTAL), zero_money).alias("revenue"),
            F.coalesce(F.col("units_returned").cast(LONG), F.lit(0).cast(LONG)).alias("units_returned"),
            F.coalesce(F.col("lost_revenue").cast(MONEY_TOTAL), zero_money).alias("lost_revenue"),
        )
    )


def dormant_price_lists(book: Book, as_of: dt.datetime) -> DataFrame:
    """Lists that no invoice of the six months up to as_of names, never-used lists included, with
    the distinct products sold and buyers over all invoices naming them up to as_of."""
    as_of = as_timestamp(as_of)
    lists = _lists(book).select("price_list_id", "category")
    recent = (
        book["invoices"]
        .where(in_trailing_months("issue_date", as_of, 6))
        .select(F.col("price_number").alias("price_list_id"))
        .distinct()  # a row for each list and task, however many invoices name a list
    )
    dormant = lists.join(recent, "price_list_id", "left_anti")
    named = book["invoices"].where(F.col("issue_date") <= ts_literal(as_of)).select(
        F.col("id").alias("invoice_id"), F.col("price_number").alias("price_list_id"), "customer_id"
    )
    named = named.join(dormant.select("price_list_id"), "price_list_id")
    buyers = named.groupBy("price_list_id").agg(F.count_distinct("customer_id").alias("buyers"))
    sold = (
        book["deals"]
        .select("invoice_id", F.col("product_in_price_id").alias("entry_id"))
        .join(named.select("invoice_id", "price_list_id"), "invoice_id")
        .join(entries(book).select("entry_id", "product_id"), "entry_id")
        .groupBy("price_list_id")
        .agg(F.count_distinct("product_id").alias("products_sold"))
    )
    return (
        dormant.join(sold, "price_list_id", "left")
        .join(buyers, "price_list_id", "left")
        .select(
            "price_list_id",
            "category",
            F.coalesce(F.col("products_sold"), F.lit(0)).cast(LONG).alias("products_sold"),
            F.coalesce(F.col("buyers"), F.lit(0)).cast(LONG).alias("buyers"),
        )
    )


def never_paid_customers(book: Book) -> DataFrame:
    """Customers with invoices of which none has a payment date, each invoice and line once."""
    inv = _invoice_values(book)
    cancelled = F.col("invoice_status") == CANCELLED
    zero = F.lit(0).cast(MONEY_TOTAL)
    per_customer = (
        inv.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count("payment_date").alias("paid"),
            F.sum("q").alias("units"),
            F.sum("v").alias("expected_revenue"),
            count_where(cancelled).alias("cancelled_invoices"),
            F.sum(F.when(cancelled, F.col("v")).otherwise(zero)).alias("lost_revenue"),
            F.sum(F.when(cancelled, zero).otherwise(F.col("v"))).alias("debt"),
        )
        .where(F.col("paid") == 0)
    )
    return per_customer.join(_customer_types(book), "customer_id").select(
        "customer_id",
        "customer_type",
        "invoices",
        F.col("units").cast(LONG),
        F.col("expected_revenue").cast(MONEY_TOTAL),
        "cancelled_invoices",
        F.col("lost_revenue").cast(MONEY_TOTAL),
        F.col("debt").cast(MONEY_TOTAL),
    )


def paid_not_released(book: Book, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Per month and customer: invoices paid before the month's end whose goods had not left the
    store by then, with their value.

    Each invoice is expanded into the months it was waiting at the month's end, at most the
    length of the report, so the work grows with invoices times months and never with pairs.
    """
    first = date_literal(dt.date(first_month.year, first_month.month, 1))
    last = date_literal(dt.date(last_month.year, last_month.month, 1))
    totals = invoice_totals(book).select("invoice_id", "v")
    invoices = book["invoices"].where(
        (F.col("invoice_status") == ACTIVE) & F.col("payment_date").isNotNull()
    )
    # A month M counts when payment_date < start of M+1 <= export_time (or export_time is NULL).
    start = F.greatest(F.trunc(F.col("payment_date"), "month"), first)
    end = F.when(
        F.col("export_time").isNull(), last
    ).otherwise(F.least(F.add_months(F.trunc(F.col("export_time"), "month"), -1), last))
    waiting = invoices.select(
        F.col("id").alias("invoice_id"), "customer_id", start.alias("start"), end.alias("end")
    ).where(F.col("start") <= F.col("end"))
    # Invoices meet their value once, before they are expanded.
    months = waiting.join(totals, "invoice_id", "left").select(
        "customer_id", "v", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.groupBy("month", "customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY_TOTAL).alias("amount"),
    )


def monthly_revenue_by_category(book: Book) -> DataFrame:
    """Units and revenue of active invoices' lines by month of issue and by category of the list that
    the invoice names, at the price of each line's own entry."""
    lines = book["deals"].select("invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity")
    invoices = book["invoices"].where(F.col("invoice_status") == ACTIVE).select(
        F.col("id").alias("invoice_id"), F.col("price_number").alias("price_list_id"), F.trunc("issue_date", "month").alias("month")
    )
    value = F.col("quantity").cast("decimal(20,0)") * F.col("product_price")
    return (
        lines.join(entries(book).select("entry_id", "product_price"), "entry_id")
        .join(invoices, "invoice_id")
        # Few lists and months: sums are made before categories are looked up.
        .groupBy("month", "price_list_id")
        .agg(F.sum("quantity").alias("units"), F.sum(value).alias("revenue"))
        .join(_lists(book).select("price_list_id", "category"), "price_list_id")
        .groupBy("month", "category")
        .agg(F.sum("units").cast(LONG).alias("units"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    )
