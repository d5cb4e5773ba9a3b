"""Reports for planning: how fast stock turns over, when it ran out, how much to buy in, and what a
change of prices did to sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions.expressions import as_timestamp, date_literal, money_mean
from tradebook.operators.ranking import consecutive_rank
from tradebook.operators.relations import entries, line_products
from tradebook.operators.stock_order import running_sum
from tradebook.sources.book import Book
from tradebook.sources.schema import ACTIVE

LONG = "bigint"
FORECAST_MONTHS = 12


def stock_turnover(book: Book, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Per product and month: units received and released, the stock at both ends of the month, and
    the units released against the average of the two.

    The stored stock is the stock after everything that is recorded, so that of a month is found by
    walking back from it. Movements are summed per product and month before they meet the months.
    """
    first, last = date_literal(first_month.replace(day=1)), date_literal(last_month.replace(day=1))
    later = F.add_months(last, 1)
    holders = book["products"].where("vendor_code IS NOT NULL").groupBy("vendor_code").agg(F.min("id").alias("product_id"))
    none = F.lit(0).cast(LONG)
    received = (
        book["goods_receipts"]
        .groupBy("vendor_code", F.trunc("received_at", "month").alias("month"))
        .agg(F.sum("quantity").alias("received"))
        .join(holders, "vendor_code")
        .select("product_id", "month", "received", none.alias("released"))
    )
    exported = book["invoices"].where(F.col("export_time") >= first.cast("timestamp_ntz")).select(
        F.col("id").alias("invoice_id"), F.trunc("export_time", "month").alias("month")
    )
    released = line_products(book).join(exported, "invoice_id").select(
        "product_id", "month", none.alias("received"), F.col("quantity").cast(LONG).alias("released")
    )
    # Months after the report count as one, which only serves to walk back from the stored stock.
    moved = received.unionByName(released).where(F.col("month") >= first).groupBy(
        "product_id", F.least("month", later).alias("month")
    ).agg(F.sum("received").alias("received"), F.sum("released").alias("released"))
    months = F.explode(F.sequence(first, later, F.expr("INTERVAL 1 MONTH"))).alias("month")
    known = book["products"].select(F.col("id").alias("product_id")).distinct().select("product_id", months)
    # A product has one row for each month here, however much of it moves.
    after = Window.partitionBy("product_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    monthly = (
        known.join(moved, ["product_id", "month"], "left")
        .fillna(0, ["received", "released"])
        .withColumn("gained_later", F.coalesce(F.sum(F.col("received") - F.col("released")).over(after), none))
        .where(F.col("month") <= last)
    )
    stored = book["products"].select(F.col("id").alias("product_id"), F.col("storage_quantity").cast(LONG).alias("stored"))
    closing = F.col("stored") - F.col("gained_later")
    both = F.col("opening_stock") + F.col("closing_stock")
    return (
        stored.join(monthly, "product_id")
        .withColumn("closing_stock", closing)
        .withColumn("opening_stock", closing - F.col("received") + F.col("released"))
        .select(
            "product_id",
            "month",
            "received",
            "released",
            "opening_stock",
            "closing_stock",
            (both.cast("decimal(19,0)") * F.lit("0.5").cast("decimal(1,1)")).cast("decimal(20,1)").alias("average_stock"),
            F.when(both > 0, F.col("released") / (both / 2)).alias("turnover"),
        )
    )


def price_change_effect(book: Book, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """For each list that replaced an older one of its group at least `months` ago, and each product
    in both: the mean price in either list, and the units sold from the older list in the months
    before the change and from the newer one in the months after it.

    Each line is priced once and counted for the list it was sold from; the sums of a list and its
    successor then meet in one aggregation of rows per list and product.
    """
    lists = book["price_lists"].where("group_id IS NOT NULL").select(F.col("id").alias("price_list_id"), "group_id", "creation_date")
    placed = consecutive_rank(lists, [F.col("group_id"), F.col("creation_date"), F.col("price_list_id")], "place")
    following = placed.select(
        "group_id", (F.col("place") - 1).alias("place"), F.col("price_list_id").alias("next_id"), F.col("creation_date").alias("next_start")
    )
    chain = placed.join(following, ["group_id", "place"], "left").select(
        "price_list_id", F.col("creation_date").alias("start"), "next_id", "next_start"
    )
    priced = entries(book).join(chain, "price_list_id")

    def within(begin: Column, end: Column) -> Column:
        return (F.col("issue_date") >= begin.cast("timestamp_ntz")) & (F.col("issue_date") < end.cast("timestamp_ntz"))

    invoices = book["invoices"].where(F.col("invoice_status") == ACTIVE).select(F.col("id").alias("invoice_id"), "issue_date")
    sold = (
        book["deals"]
        .select("invoice_id", F.col("product_in_price_id").alias("entry_id"), "quantity")
        .join(priced.select("entry_id", "price_list_id", "product_id", "start", "next_start"), "entry_id")
        .join(invoices, "invoice_id")
        .groupBy("price_list_id", "product_id")
        .agg(
            F.sum(F.when(within(F.col("start"), F.add_months("start", months)), F.col("quantity"))).alias("after"),
            F.sum(F.when(within(F.add_months("next_start", -months), F.col("next_start")), F.col("quantity"))).alias("before"),
        )
    )
    means = priced.groupBy("price_list_id", "product_id", "start", "next_id", "next_start").agg(money_mean("product_price").alias("price"))
    figures = means.join(sold, ["price_list_id", "product_id"], "left")
    nothing = F.lit(None)
    as_newer = F.struct(
        F.col("price_list_id").alias("list"), F.col("start").alias("changed"), nothing.cast(LONG).alias("previous"),
        nothing.cast("decimal(14,4)").alias("old_price"), F.col("price").cast("decimal(14,4)").alias("new_price"),
        nothing.cast(LONG).alias("before"), F.col("after").alias("after"),
    )
    as_older = F.struct(
        F.col("next_id").alias("list"), F.col("next_start").alias("changed"), F.col("price_list_id").alias("previous"),
        F.col("price").cast("decimal(14,4)").alias("old_price"), nothing.cast("decimal(14,4)").alias("new_price"),
        F.col("before").alias("before"), nothing.cast(LONG).alias("after"),
    )
    last_change = date_literal(as_timestamp(as_of).date())
    return (
        figures.select("product_id", F.explode(F.array(as_newer, as_older)).alias("r"))
        .select("product_id", "r.*")
        .where(F.col("list").isNotNull() & (F.add_months("changed", months) <= last_change))
        .groupBy("list", "product_id")
        .agg(*[F.max(c).alias(c) for c in ("previous", "old_price", "new_price", "before", "after")])
        .where("old_price IS NOT NULL AND new_price IS NOT NULL")
        .select(
            F.col("list").alias("price_list_id"),
            F.col("previous").alias("previous_list_id"),
            "product_id",
            "old_price",
            "new_price",
            F.coalesce("before", F.lit(0)).cast(LONG).alias("units_before"),
            F.coalesce("after", F.lit(0)).cast(LONG).alias("units_after"),
        )
    )


def out_of_stock_periods(book: Book) -> DataFrame:
    """Every period in which a product had nothing in stock: from the movement that emptied it to the one
    that filled it again, with the lowest level (below zero, the book lacks a delivery) and the units
    that buyers paid for meanwhile.

    Movements and payments are put on one time line for each product. Stock after a movement is the
    stored stock less what changed later, and the movements with goods in stock, counted so far, number
    the periods between them: two prefix sums, so a product that moves all the time is spread over tasks.
    """
    holders = book["products"].where("vendor_code IS NOT NULL").groupBy("vendor_code").agg(F.min("id").alias("product_id"))
    none = F.lit(0).cast(LONG)
    received = book["goods_receipts"].where("received_at IS NOT NULL").join(holders, "vendor_code").select(
        "product_id", F.col("received_at").alias("at"), F.col("quantity").cast(LONG).alias("gained"), F.lit(1).alias("moves"), none.alias("sold")
    )
    invoices = book["invoices"].select(F.col("id").alias("invoice_id"), "export_time", F.when(F.col("invoice_status") == ACTIVE, F.col("payment_date")).alias("paid_at"))
    released = F.struct(F.col("export_time").alias("at"), (-F.col("quantity")).cast(LONG).alias("gained"), F.lit(1).alias("moves"), none.alias("sold"))
    paid = F.struct(F.col("paid_at").alias("at"), none.alias("gained"), F.lit(0).alias("moves"), F.col("quantity").cast(LONG).alias("sold"))
    # Each line meets its invoice once, for its release and its payment.
    sold = line_products(book).select("invoice_id", "product_id", "quantity").join(invoices.where("export_time IS NOT NULL OR paid_at IS NOT NULL"), "invoice_id")
    sold = sold.select("product_id", F.inline(F.array(released, paid))).where("at IS NOT NULL")
    line = received.unionByName(sold).groupBy("product_id", "at").agg(F.sum("gained").alias("gained"), F.max("moves").alias("moves"), F.sum("sold").alias("sold"))
    summed = running_sum(line, "product_id", ["at"], ["gained", "moves"], ["so_far", "moved"], total="total")
    stored = book["products"].select(F.col("id").alias("product_id"), F.col("storage_quantity").cast(LONG).alias("stored"))
    level = F.col("stored") - F.col("total") + F.col("so_far")
    levels = summed.join(stored, "product_id").where("moved > 0").select("product_id", "at", "moves", "sold", level.alias("level"))
    filled = F.when((F.col("moves") == 1) & (F.col("level") > 0), 1).otherwise(0)
    numbered = running_sum(levels.withColumn("filled", filled), "product_id", ["at"], "filled", "period")
    # The movement that fills the stock again ends the period before its own.
    empty = F.col("level") <= 0
    return (
        numbered.where(empty | (F.col("filled") == 1))
        .groupBy("product_id", (F.col("period") - F.col("filled")).alias("period"))
        .agg(
            F.min(F.when(empty, F.col("at"))).alias("started_at"),
            F.max(F.when(F.col("filled") == 1, F.col("at"))).alias("ended_at"),
            F.min(F.when(empty, F.col("level"))).alias("lowest_level"),
            F.sum(F.when(empty, F.col("sold"))).alias("units_sold"),
        )
        .where("started_at IS NOT NULL")
        .drop("period")
    )


def plan_receipts(book: Book, first_month: dt.date, next_month: dt.date) -> DataFrame:
    """Per product and month from `first_month` to `next_month`: the units sold, the units expected to be
    sold, and for the last month, which is still to come, how many to buy in: what is expected and what
    buyers have paid for already, less the stock.

    The expected units are the mean of the twelve months before. Sales of single products scatter much
    more than they grow, so this errs by little more than half as much as the month before alone.
    """
    first, last = date_literal(first_month.replace(day=1)), date_literal(next_month.replace(day=1))
    month = F.expr("INTERVAL 1 MONTH")
    lines = line_products(book).select("invoice_id", "product_id", "quantity")
    active = book["invoices"].where(F.col("invoice_status") == ACTIVE).withColumnRenamed("id", "invoice_id")
    recent = active.where(
        (F.col("issue_date") >= F.add_months(first, -FORECAST_MONTHS).cast("timestamp_ntz")) & (F.col("issue_date") < last.cast("timestamp_ntz"))
    ).select("invoice_id", F.trunc("issue_date", "month").alias("issued"))
    sold = lines.join(recent, "invoice_id").groupBy("product_id", "issued").agg(F.sum("quantity").alias("units"))
    # Each month's sum counts for the month itself and for the forecasts of the twelve after it.
    counted = (
        sold.withColumn("month", F.explode(F.sequence("issued", F.add_months("issued", FORECAST_MONTHS), month)))
        .groupBy("product_id", "month")
        .agg(F.sum(F.when(F.col("issued") == F.col("month"), F.col("units"))).alias("sold"), F.sum(F.when(F.col("issued") < F.col("month"), F.col("units"))).alias("earlier"))
    )
    waiting = active.where("payment_date IS NOT NULL AND export_time IS NULL").select("invoice_id")
    owed = lines.join(waiting, "invoice_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("owed"))
    products = book["products"].select(F.col("id").alias("product_id"), "storage_quantity")
    rows = (
        products.withColumn("month", F.explode(F.sequence(first, last, month)))
        .join(counted, ["product_id", "month"], "left")
        .join(owed, "product_id", "left")
        .withColumn("forecast", F.greatest(F.coalesce(F.col("earlier") / F.lit(float(FORECAST_MONTHS)), F.lit(0.0)), F.lit(0.0)))
    )
    coming = F.col("month") == last
    needed = F.ceil("forecast") + F.coalesce("owed", F.lit(0)) - F.col("storage_quantity")
    return rows.select(
        "product_id",
        "month",
        F.when(~coming, F.coalesce("sold", F.lit(0))).cast(LONG).alias("sold"),
        "forecast",
        F.when(coming, F.greatest(needed, F.lit(0))).cast(LONG).alias("to_order"),
    )
