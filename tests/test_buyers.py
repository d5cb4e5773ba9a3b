"""Merging and promoting buyers writes tables on which a second run has nothing left to do."""

from __future__ import annotations

from tradebook.plans import buyers
from tradebook.plans.jobs import REPORT_AS_OF
from tradebook.sources.book import read_book


def test_second_merge_moves_nothing(spark, small, tmp_path):
    first = buyers.merge_duplicates(read_book(spark, small)).write(str(tmp_path / "merged"))
    second = buyers.merge_duplicates(first.book).outcome
    pairs = {(r["customer_id"], r["surviving_id"]) for r in first.outcome.collect()}
    assert pairs and {tuple(r) for r in second.collect()} == {(a, b, 0) for a, b in pairs}
    assert first.book["invoices"].count() == read_book(spark, small)["invoices"].count()


def test_second_promotion_promotes_nobody(spark, small, tmp_path):
    first = buyers.promote_regulars(read_book(spark, small), REPORT_AS_OF).write(str(tmp_path / "promoted"))
    assert first.outcome.count() > 0
    assert buyers.promote_regulars(first.book, REPORT_AS_OF).outcome.count() == 0
