"""Lines charged from a price list that the buyer had no right to, and their right prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.expressions import MONEY_TOTAL, line_value
from tradebook.operators.relations import entries
from tradebook.plans.buyers import RETAIL_GROUP
from tradebook.session import work_dir
from tradebook.sources.book import Book, Change
from tradebook.sources.schema import ACTIVE


def correct_prices(book: Book) -> tuple[Change, DataFrame]:
    """Re-price active invoices' lines whose list was not the buyer's. A buyer has the lists of their
    groups that existed on the day of the invoice; without a group they buy at retail. The right list
    is the newest of them.

    Returns the change of `deals`, whose outcome has one row for each wrong line, and the summed
    difference of each invoice. A product that the right list lacks keeps its line.
    """
    work_dir(book.spark)
    lists = book["price_lists"].select("group_id", F.struct(F.col("creation_date").alias("since"), F.col("id").alias("list")).alias("held"))
    retail = lists.where(F.col("group_id") == RETAIL_GROUP).select(F.collect_list("held")).scalar()
    # A group has few lists, so a buyer's lists fit one row.
    of_buyer = book["customers_in_customers_group"].distinct().join(lists, "group_id", "left").groupBy("customer_id").agg(F.collect_list("held").alias("lists"))
    invoices = book["invoices"].where(F.col("invoice_status") == ACTIVE).select(F.col("id").alias("invoice_id"), "customer_id", F.to_date("issue_date").alias("day"))
    buyers = invoices.join(of_buyer, "customer_id", "left").select("invoice_id", "day", F.coalesce("lists", retail).alias("lists"))
    entitled = buyers.select("invoice_id", F.filter("lists", lambda held: held["since"] <= F.col("day")).alias("lists")).where(F.size("lists") > 0)
    lines = book["deals"].select(F.col("id").alias("deal_id"), "invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity")
    wrong = (
        lines.join(entries(book), "entry_id")
        .join(entitled, "invoice_id")
        .where(~F.exists("lists", lambda held: held["list"] == F.col("price_list_id")))
        .select("deal_id", "invoice_id", "quantity", "product_id", F.array_max("lists")["list"].alias("price_list_id"), line_value("quantity", "product_price").cast(MONEY_TOTAL).alias("charged"))
    )
    right = entries(book).groupBy("price_list_id", "product_id").agg(F.min(F.struct("entry_id", "product_price")).alias("right"))
    due = line_value(F.col("quantity"), F.col("right.product_price")).cast(MONEY_TOTAL)
    outcome = (
        wrong.join(right, ["price_list_id", "product_id"], "left")
        .select("deal_id", "invoice_id", "charged", F.col("right.entry_id").alias("right_entry_id"), due.alias("due"), (F.col("charged") - due).cast(MONEY_TOTAL).alias("difference"))
        .checkpoint()
    )
    mended = outcome.where("right_entry_id IS NOT NULL").select(F.col("deal_id").alias("_deal"), "right_entry_id")
    deals = book["deals"]
    moved = deals.join(mended, deals["id"] == mended["_deal"], "left").withColumn("product_in_price_id", F.coalesce("right_entry_id", "product_in_price_id"))
    differences = outcome.groupBy("invoice_id").agg(F.sum("difference").alias("difference")).where("difference IS NOT NULL")
    return Change(book.replace(deals=moved.select(deals.columns)), outcome, ("deals",)), differences
