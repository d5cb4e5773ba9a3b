"""The loader splits a book exactly: counts add up, the clean book breaks no rule, and every
rejected row is in the quarantine with its rules."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tradebook.plans import billing, integrity, reports
from tradebook.sources.book import read_book
from tradebook.sources.schema import BOOK_TABLES


def test_load_odd_book(spark, odd):
    out = tempfile.mkdtemp(prefix="load-") + "/run"
    book = read_book(spark, odd)
    summary = {r["table_name"]: r for r in integrity.load_book(book, out).collect()}
    assert set(summary) == set(BOOK_TABLES)
    clean = read_book(spark, f"{out}/clean")
    for table in BOOK_TABLES:
        s = summary[table]
        assert s["rows_read"] == book[table].count()
        assert s["rows_read"] == s["rows_kept"] + s["rows_rejected"]
        assert clean[table].count() == s["rows_kept"]
        quarantine = spark.read.parquet(f"{out}/quarantine/{table}.parquet")
        assert quarantine.count() == s["rows_rejected"]
        assert quarantine.where("array_contains(rules, 'parent_rejected') and size(array_except(rules, array('parent_rejected', 'repeat'))) > 0").isEmpty()
    assert integrity.integrity_violations(clean).count() == 0
    # The odd book repeats memberships exactly; the extra copies are rejected as repeats.
    rules = spark.read.parquet(f"{out}/quarantine/customers_in_customers_group.parquet").select(F.explode("rules").alias("r"))
    assert rules.where(F.col("r") == "repeat").count() > 0


def test_result_does_not_depend_on_partitioning(spark, small):
    book = read_book(spark, small)
    results = []
    for partitions in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        risk = sorted(tuple(r) for r in reports.customer_risk(book).collect())
        change = billing.settle(book)
        settled = sorted(tuple(r) for r in change.outcome.collect())
        stock = sorted(tuple(r) for r in change.book["products"].collect())
        results.append((risk, settled, stock))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_settlement_conserves_stock(spark, small):
    book = read_book(spark, small)
    change = billing.settle(book)
    before = {r["id"]: r["storage_quantity"] for r in book["products"].collect()}
    after = {r["id"]: r["storage_quantity"] for r in change.book["products"].collect()}
    settled = change.outcome.where(F.col("outcome") == "settled").select("invoice_id")
    entries = book["products_in_price_lists"].select(F.col("id").alias("entry"), "product_id")
    demand = (
        book["deals"].join(settled, "invoice_id", "left_semi")
        .join(entries, F.col("product_in_price_id") == F.col("entry"))
        .groupBy("product_id").agg(F.sum("quantity").alias("d"))
    )
    debited = {r["product_id"]: r["d"] for r in demand.collect() if r["product_id"] in before}
    assert {p: before[p] - after[p] for p in before if before[p] != after[p]} == {
        p: d for p, d in debited.items() if d != 0
    }
    assert all(after[p] >= 0 for p in before if before[p] >= 0)
