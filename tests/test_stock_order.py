"""The ordered stock operators against plain Python: the greedy walk (also of a product
that runs over many ranges), the parallel running sum and consecutive ranks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tradebook.operators import stock_order
from tradebook.operators.ranking import assign_ids_above, consecutive_rank
from tradebook.operators.stock_order import greedy_take, running_sum

DEMANDS = "product_id long, day long, invoice_id long, demand long"


def walk_by_hand(demands, stock):
    taken = {}
    for product in {d[0] for d in demands}:
        remaining = stock.get(product)
        for _, day, invoice, demand in sorted(d for d in demands if d[0] == product):
            if remaining is None:
                continue
            ok = demand <= remaining
            taken[(product, day, invoice)] = ok
            if ok:
                remaining -= demand
    return taken


def random_demands(seed, hot=300):
    rng = random.Random(seed)
    rows = []
    invoice = 0
    for product in range(1, 7):
        # Product 1 is hot: it holds most of the demands.
        count = hot if product == 1 else rng.randint(0, 12)
        for _ in range(count):
            invoice += 1
            rows.append((product, rng.randint(0, 50), invoice, rng.choice([-2, 0, 1, 1, 2, 3, 5, 8, 13])))
    stock = {p: rng.randint(-3, 60) for p in range(1, 7)}
    return rows, stock


def test_fixture_case(spark):
    demands = spark.createDataFrame([(1, 1, 1, 4), (1, 2, 2, 9), (1, 3, 3, 3)], DEMANDS)
    stock = spark.createDataFrame([(1, 8)], "product_id long, stock long")
    got = {r["invoice_id"]: r["taken"] for r in greedy_take(demands, stock, ["day", "invoice_id"]).collect()}
    assert got == {1: True, 2: False, 3: True}


@pytest.mark.parametrize(("seed", "partitions"), [(1, 1), (1, 9), (2, 9), (3, 40)])
def test_walk_matches_hand_walk(spark, seed, partitions):
    rows, stock = random_demands(seed)
    demands = spark.createDataFrame(rows, DEMANDS).repartition(5)
    stock_df = spark.createDataFrame(list(stock.items()), "product_id long, stock long")
    result = greedy_take(demands, stock_df, ["day", "invoice_id"], partitions)
    got = {(r["product_id"], r["day"], r["invoice_id"]): r["taken"] for r in result.collect()}
    assert got == walk_by_hand(rows, stock)
    assert result.count() == len(rows)


def test_walk_of_a_million_demands(spark):
    """One product with a million demands, some of them negative, and stock for a tenth of them."""
    demand = F.when(F.col("id") % 4001 == 0, -40).otherwise(F.col("id") * 7919 % 13 + 1)
    demands = spark.range(1_000_000).select(F.lit(1).cast("long").alias("product_id"), F.col("id").alias("day"), demand.cast("long").alias("demand"))
    stock = spark.createDataFrame([(1, 700_000)], "product_id long, stock long")
    found = greedy_take(demands, stock, ["day"]).select("day", "taken").toPandas().sort_values("day")["taken"].tolist()
    remaining = 700_000
    for day, taken in enumerate(found):
        wanted = -40 if day % 4001 == 0 else day * 7919 % 13 + 1
        assert taken == (wanted <= remaining)
        remaining -= wanted * taken


@pytest.mark.parametrize(("corrections", "most"), [(0, 13), (40, 16)])
def test_walks_depend_on_the_stock_only(spark, monkeypatch, corrections, most):
    """Two products over 300 ranges: no more ranges are walked beforehand than the stock has digits."""
    draw = random.Random(11)
    rows = [(1 + k % 2, k, k, draw.choice([1, 2, 3, 5, 90, 700, 2500])) for k in range(6000)]
    for k in draw.sample(range(6000), corrections):
        rows[k] = (*rows[k][:3], -draw.randint(1, 9))
    stock, walked, walk = {1: 8000, 2: 3000}, [], stock_order._walk_ranges
    monkeypatch.setattr(stock_order, "_walk_ranges", lambda own, order, stocks: walked.append(len(stocks)) or walk(own, order, stocks))
    stock_df = spark.createDataFrame(list(stock.items()), "product_id long, stock long")
    result = greedy_take(spark.createDataFrame(rows, DEMANDS), stock_df, ["day", "invoice_id"], 300).collect()
    assert {(r["product_id"], r["day"], r["invoice_id"]): r["taken"] for r in result} == walk_by_hand(rows, stock)
    assert 1 <= len(walked) <= most


def test_running_sum_with_hot_key(spark):
    rows, _ = random_demands(3)
    df = spark.createDataFrame(rows, DEMANDS)
    got = {
        (r["product_id"], r["day"], r["invoice_id"]): r["running"]
        for r in running_sum(df, "product_id", ["day", "invoice_id"], "demand", partitions=7).collect()
    }
    expected = {}
    for product in {r[0] for r in rows}:
        total = 0
        for row in sorted(r for r in rows if r[0] == product):
            total += row[3]
            expected[row[:3]] = total
    assert got == expected


def test_consecutive_rank_is_gapless(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    ranked = consecutive_rank(df, [F.desc("k")], "pos", partitions=6).collect()
    assert sorted(r["pos"] for r in ranked) == list(range(1, 1001))
    assert all(r["pos"] == 1000 - r["k"] for r in ranked)


def test_identity_seed_and_step(spark):
    rows = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    empty = spark.createDataFrame([], "id long")
    stored = spark.createDataFrame([(7,), (4,)], "id long")
    first = {r["k"]: r["id"] for r in assign_ids_above(rows, [F.col("k")], empty, seed=100, step=10).collect()}
    assert first == {1: 100, 2: 110, 3: 120}
    after = {r["k"]: r["id"] for r in assign_ids_above(rows, [F.col("k")], stored).collect()}
    assert after == {1: 8, 2: 9, 3: 10}


def test_running_sum_with_the_sum_of_each_key(spark):
    """A hot key that fills several ranges has one sum in all of them."""
    rows = spark.range(300).select(F.when(F.col("id") < 280, 1).otherwise(2).alias("key"), "id", F.lit(2).alias("value"))
    found = running_sum(rows, "key", ["id"], "value", "so_far", partitions=5, total="whole").groupBy("key").agg(F.min("whole"), F.max("whole"), F.max("so_far"))
    assert {tuple(r) for r in found.collect()} == {(1, 560, 560, 560), (2, 40, 40, 40)}
