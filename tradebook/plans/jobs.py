"""Runnable jobs: each reads the book under `root` and runs one report, check or workflow with the
firm's standard parameters. Workflows write their changed tables and outcome to a new folder in
the session's shared working folder and return the outcome read back from there.

The standard clock is the close of the book's business period; pass another to the underlying
functions to report on a different day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.functions.expressions import one_of, ts_literal
from tradebook.operators import aggregates, changes, joins, predicates
from tradebook.plans import billing, buyers, buying, corrections, customers, integrity, month_end, planning, reports, sales, stock
from tradebook.session import new_output_dir, work_dir
from tradebook.sources.book import Book, Change, read_book, scan, table_path
from tradebook.sources.schema import ACTIVE, CANCELLED, CUSTOMER_TYPES
from tradebook.streaming import stock_stream

# The reporting clock: the close of the book's business period.
REPORT_AS_OF = dt.datetime(2016, 8, 1, 12, 0)
# The monthly report of paid but unreleased goods spans the whole business period.
REPORT_FIRST_MONTH = dt.date(2013, 9, 1)
REPORT_LAST_MONTH = dt.date(2016, 7, 1)


def price_list_usage(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_list_usage(read_book(spark, root), REPORT_AS_OF)


def customer_risk(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_risk(read_book(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_sales(read_book(spark, root), REPORT_AS_OF)


def price_list_early_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_list_early_sales(read_book(spark, root), REPORT_AS_OF)


def all_cancelled_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.all_cancelled_customers(read_book(spark, root))


def top_price_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_price_categories(read_book(spark, root), REPORT_AS_OF)


def least_reliable_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.least_reliable_customers(read_book(spark, root))


def product_sales_half_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_sales_half_year(read_book(spark, root), REPORT_AS_OF)


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue_by_category(read_book(spark, root))


def dormant_price_lists(spark: SparkSession, root: str) -> DataFrame:
    return reports.dormant_price_lists(read_book(spark, root), REPORT_AS_OF)


def never_paid_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.never_paid_customers(read_book(spark, root))


def paid_not_released(spark: SparkSession, root: str) -> DataFrame:
    return reports.paid_not_released(read_book(spark, root), REPORT_FIRST_MONTH, REPORT_LAST_MONTH)


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    return planning.stock_turnover(read_book(spark, root), REPORT_FIRST_MONTH, REPORT_LAST_MONTH)


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    return planning.price_change_effect(read_book(spark, root), REPORT_AS_OF)


def out_of_stock_periods(spark: SparkSession, root: str) -> DataFrame:
    return planning.out_of_stock_periods(read_book(spark, root))


def plan_receipts(spark: SparkSession, root: str) -> DataFrame:
    return planning.plan_receipts(read_book(spark, root), dt.date(2016, 2, 1), REPORT_AS_OF.date())


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return buying.customer_retention(read_book(spark, root), REPORT_AS_OF.date())


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return buying.bought_together(read_book(spark, root))


# ---------------------------------------------------------------------------------------------
# Writing results. Workflows never overwrite their input: every run writes to a new folder.


def commit(spark: SparkSession, name: str, change: Change, extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write a change to a new folder under the session's working folder; return its outcome."""
    return change.write(new_output_dir(spark, name), extra).outcome


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a result table to a new folder and return it read back from there."""
    path = table_path(new_output_dir(spark, name), name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Integrity.


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "invoices")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.null_violations(read_book(spark, root))


def check_type_limits(spark: SparkSession, root: str) -> DataFrame:
    return integrity.limit_violations(read_book(spark, root))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    return integrity.rule_violations(read_book(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.key_violations(read_book(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphans(read_book(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "integrity_audit", integrity.integrity_violations(read_book(spark, root)))


def load_book(spark: SparkSession, root: str) -> DataFrame:
    return integrity.load_book(read_book(spark, root), new_output_dir(spark, "load_book"))


# ---------------------------------------------------------------------------------------------
# Billing and stock.


def cancel_overdue(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    return commit(
        spark,
        "cancel_overdue",
        billing.cancel_overdue(book, REPORT_AS_OF),
        {"cancelled_invoices": billing.cancelled_count(book, REPORT_AS_OF)},
    )


def restock_cancelled(spark: SparkSession, root: str) -> DataFrame:
    return commit(spark, "restock_cancelled", billing.restock_cancelled(read_book(spark, root)))


def settle_payments(spark: SparkSession, root: str) -> DataFrame:
    return commit(spark, "settle_payments", billing.settle(read_book(spark, root)))


def settle_payments_drop_lines(spark: SparkSession, root: str) -> DataFrame:
    return commit(spark, "settle_payments_drop_lines", billing.settle_dropping_lines(read_book(spark, root)))


def debit_stock(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored lines as one inserted batch against the current stock."""
    book = read_book(spark, root)
    change = stock.debit_lines(book, book["deals"])
    accepted = stock.batch_accepted(change.outcome)
    keep = accepted.first()["accepted"]
    if not keep:
        change = Change(change.book, change.outcome, ())
    return commit(spark, "debit_stock", change, {"accepted": accepted})


def issue_invoices(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    return commit(spark, "issue_invoices", sales.issue_invoices(book, book["sale_requests"], REPORT_AS_OF))


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    return commit(spark, "merge_duplicate_customers", buyers.merge_duplicates(read_book(spark, root)))


def promote_regular_customers(spark: SparkSession, root: str) -> DataFrame:
    return commit(spark, "promote_regular_customers", buyers.promote_regulars(read_book(spark, root), REPORT_AS_OF))


def close_month(spark: SparkSession, root: str) -> DataFrame:
    change, waiting = month_end.close_month(read_book(spark, root), REPORT_AS_OF)
    return commit(spark, "close_month", change, {"waiting_customers": waiting})


def allocate_payments(spark: SparkSession, root: str) -> DataFrame:
    return month_end.allocate_payments(read_book(spark, root))


def correct_prices(spark: SparkSession, root: str) -> DataFrame:
    change, differences = corrections.correct_prices(read_book(spark, root))
    return commit(spark, "correct_prices", change, {"invoice_differences": differences})


def invoice_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return billing.invoice_violations(read_book(spark, root))


def payment_documents_due(spark: SparkSession, root: str) -> DataFrame:
    return billing.documents_due(read_book(spark, root))


def release_goods(spark: SparkSession, root: str) -> DataFrame:
    return commit(spark, "release_goods", stock.release(read_book(spark, root), REPORT_AS_OF))


# ---------------------------------------------------------------------------------------------
# Customers and registration.


def _requests(book: Book) -> DataFrame:
    return book["registration_requests"]


def screen_registrations(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, "screen_registrations", customers.screen(_requests(read_book(spark, root))))


def register_persons(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    return commit(spark, "register_persons", customers.register_persons(book, _requests(book), REPORT_AS_OF))


def register_companies(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    return commit(spark, "register_companies", customers.register_companies(book, _requests(book), REPORT_AS_OF))


def register_customers(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    return commit(spark, "register_customers", customers.register_customers(book, _requests(book), REPORT_AS_OF))


def current_persons(spark: SparkSession, root: str) -> DataFrame:
    return customers.current_persons(read_book(spark, root)["persons"])


def enrol_new_customers(spark: SparkSession, root: str) -> DataFrame:
    return commit(spark, "enrol_new_customers", customers.enrol(read_book(spark, root), customers.RETAIL_GROUP))


def default_fill(spark: SparkSession, root: str) -> DataFrame:
    return customers.person_rows(_requests(read_book(spark, root)))


def identity_assign(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    return customers.new_customer_ids(book, _requests(book))


def bulk_append(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    change = customers.append_persons(book, _requests(book))
    work_dir(spark)
    outcome = change.outcome.checkpoint()
    if not outcome.first()["accepted"]:
        change = Change(change.book, outcome, ())
    return commit(spark, "bulk_append", Change(change.book, outcome, change.changed))


def join_semi_anti(spark: SparkSession, root: str) -> DataFrame:
    return joins.known_passports(read_book(spark, root))


def scalar_subquery(spark: SparkSession, root: str) -> DataFrame:
    return joins.company_lookup(read_book(spark, root))


# ---------------------------------------------------------------------------------------------
# Table changes.


def update_where(spark: SparkSession, root: str) -> DataFrame:
    invoices = read_book(spark, root)["invoices"]
    overdue = (
        (F.col("invoice_status") == ACTIVE)
        & F.col("payment_date").isNull()
        & (F.col("issue_date") < ts_literal(REPORT_AS_OF))
    )
    updated = changes.update(invoices, overdue, {"invoice_status": F.lit(CANCELLED)}, changed="changed")
    written = publish(spark, "invoices", updated)
    return written.select("id", "invoice_status", "changed")


def update_from_join(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    invoices = book["invoices"].withColumn("_old", F.col("payment_date"))
    updated = changes.update_from(
        invoices,
        book["payment_documents"],
        "document_id",
        "id",
        {"payment_date": "payment_date"},
        condition=F.col("invoice_status") == ACTIVE,
    ).withColumn("changed", ~F.col("payment_date").eqNullSafe(F.col("_old")))
    written = publish(spark, "invoices", updated.drop("_old"))
    return written.select("id", "payment_date", "changed")


PURGE_BEFORE = dt.datetime(2015, 1, 1)


def delete_where(spark: SparkSession, root: str) -> DataFrame:
    persons = read_book(spark, root)["persons"]
    return publish(spark, "persons", changes.delete(persons, F.col("edited") < ts_literal(PURGE_BEFORE)))


def delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    book = read_book(spark, root)
    invalid_type = ~F.coalesce(one_of("customers_type", CUSTOMER_TYPES), F.lit(False))
    return commit(spark, "delete_cascade", changes.delete_cascade(book, "customers", invalid_type))


# ---------------------------------------------------------------------------------------------
# Filters, joins, scalar functions and aggregates.


def labelled_listing(spark: SparkSession, root: str) -> DataFrame:
    return predicates.listing(read_book(spark, root), "invoices")


def filter_compare_null(spark: SparkSession, root: str) -> DataFrame:
    return predicates.unpaid_before(read_book(spark, root)["invoices"], REPORT_AS_OF)


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    return predicates.allowed_packaging(read_book(spark, root)["products"])


def filter_pattern(spark: SparkSession, root: str) -> DataFrame:
    return predicates.person_formats(read_book(spark, root)["persons"])


def filter_calendar(spark: SparkSession, root: str) -> DataFrame:
    return predicates.calendar_tests(read_book(spark, root)["invoices"], REPORT_AS_OF)


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    return predicates.date_parts(read_book(spark, root)["invoices"], REPORT_AS_OF)


def money_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    return predicates.line_values(read_book(spark, root))


def decimal_percent(spark: SparkSession, root: str) -> DataFrame:
    return predicates.group_buyer_share(read_book(spark, root))


def implicit_casts(spark: SparkSession, root: str) -> DataFrame:
    return predicates.license_numbers(read_book(spark, root)["companies"])


def join_self_conditional(spark: SparkSession, root: str) -> DataFrame:
    return predicates.cancelled_marks(read_book(spark, root)["invoices"])


def join_inner_chain(spark: SparkSession, root: str) -> DataFrame:
    return joins.open_lines(read_book(spark, root))


def join_left_chain(spark: SparkSession, root: str) -> DataFrame:
    return joins.customer_lines(read_book(spark, root))


def join_nested_outer(spark: SparkSession, root: str) -> DataFrame:
    return joins.attach_cancelled_lines(read_book(spark, root))


def join_derived_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return joins.product_demand(read_book(spark, root))


# The price above which a product counts as expensive in the price review.
EXPENSIVE_PRICE = 1000


def max_price_over(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.max_price_over(read_book(spark, root)["products_in_price_lists"], EXPENSIVE_PRICE)


def price_entry_count(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.price_entry_count(read_book(spark, root)["products_in_price_lists"])


def price_extremes_union(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.price_extremes(read_book(spark, root)["products_in_price_lists"])


def identity_column(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.identity_values(read_book(spark, root), "products_in_price_lists")


def identity_profile(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.identity_profile(read_book(spark, root))


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.distinct_counts(read_book(spark, root)["invoices"])


def agg_count_sum(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.invoice_line_totals(read_book(spark, root))


def agg_avg_money(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.mean_entry_price(read_book(spark, root)["products_in_price_lists"])


def agg_having(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.all_cancelled_buyers(read_book(spark, root)["invoices"])


def sort_result(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.rank_buyers(read_book(spark, root)["invoices"])


# ---------------------------------------------------------------------------------------------
# Streams.


def stream_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored lines through the stock-level query, as if they were arriving."""
    book = read_book(spark, root)
    return stock_stream.stock_levels(spark, table_path(root, "deals"), book, new_output_dir(spark, "stock_levels"))


def stream_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored payment documents through settlement, as if they were being dated."""
    book = read_book(spark, root)
    return stock_stream.settle_stream(
        spark, table_path(root, "payment_documents"), book, new_output_dir(spark, "settlement")
    )
