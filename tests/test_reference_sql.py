"""Every job that has reference SQL returns exactly what DuckDB computes from the same tables,
on the small book and on the odd one (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, reference_names, reference_sql
from tradebook.plans import jobs

NAMES = reference_names()


@pytest.mark.parametrize("name", NAMES)
def test_small_book(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), small, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_book(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference_sql(name))
