"""Ordered stock allocation per product: running sums of demand, and the greedy walk that takes
each demand that still fits.

Both follow a product's demands in a given order. A window partitioned by product would put a
hot product, which may hold a third of all demands, into one task. Instead the demands are
range-partitioned on (product, order), each range partition sums locally, and a small table of
per-(product, partition) totals gives every partition its offset: an exact parallel prefix sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.session import new_output_dir, work_dir

_LOCAL_BITS = 33
LOW_STOCK = 64
"""Stocks below this are followed one by one through a range that has negative demands."""


def running_sum(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str | list[str],
    name: str | list[str] = "running",
    partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add `name` = sum of `value` over the rows of the same `key` up to and including this row,
    in `order`, which together with `key` must be a total order. Several value columns can be
    summed in the same pass by giving lists of values and names. `total` names a column for the sum
    of the first value over all rows of the key."""
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [key, *order]
    staged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    # Within one range partition and key, rows are summed in order; the group is at most one
    # balanced partition, never a whole hot key.
    local_window = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumns({f"_local{i}": F.sum(v).over(local_window) for i, v in enumerate(values)})
    totals = staged.groupBy(key, "_part").agg(*[F.sum(v).alias(f"_total{i}") for i, v in enumerate(values)])
    # At most one row per (key, range partition): the offset window is bounded by the partition count.
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key,
        "_part",
        *[F.coalesce(F.sum(f"_total{i}").over(before), F.lit(0)).alias(f"_offset{i}") for i in range(len(values))],
        *([F.sum("_total0").over(Window.partitionBy(key)).alias(total)] if total else []),
    )
    joined = local.join(offsets, [key, "_part"])
    return joined.withColumns(
        {nm: F.col(f"_offset{i}") + F.col(f"_local{i}") for i, nm in enumerate(names)}
    ).drop("_part", *[f"_local{i}" for i in range(len(values))], *[f"_offset{i}" for i in range(len(values))])


def _take(demands: list, remaining: float) -> tuple[list, float]:
    """The walk itself: which demands are taken, and what remains."""
    taken: list = []
    for demand in demands:
        if demand != demand or remaining != remaining:  # unknown
            taken.append(None)
        elif demand <= remaining:
            taken.append(True)
            remaining -= demand
        else:
            taken.append(False)
    return taken, remaining


def _numbers(column) -> np.ndarray:
    return column.to_numpy(dtype="float64", na_value=np.nan)


def greedy_take(demands: DataFrame, stock: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Walk each product's demands in `order` from its stock: a demand not above what remains is
    taken and lowers it; a larger one is short, takes nothing, and later demands may still fit.

    `demands` has product_id, the `order` columns and demand; `stock` has product_id and stock.
    Returns product_id, the order columns, demand and `taken`. A NULL demand or stock cannot be
    compared and leaves `taken` NULL; demands of products without a stock row are left out.

    Demands are written in ranges of (product, order), each walked by one task. Only a product that
    runs on from one range into the next has to hand over what remains of its stock, which
    `_handed_over` finds in a number of steps that depends on the size of the stock alone.
    """
    spark = demands.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["product_id", *order]
    known = demands.select(*keys, F.col("demand").cast("bigint").alias("demand")).join(
        stock.select("product_id", F.col("stock").cast("bigint").alias("_stock")), "product_id"
    )
    path = new_output_dir(spark, "demands")
    known.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).write.partitionBy("_part").parquet(path)
    ranged = spark.read.schema(T.StructType([*known.schema.fields, T.StructField("_part", T.IntegerType())])).parquet(path)
    handed = _handed_over(ranged, order)  # at most one entry for each range
    names = [*keys, "demand"]
    schema = T.StructType([*(known.schema[c] for c in names), T.StructField("taken", T.BooleanType())])

    def walk(batches):
        current, remaining = None, np.nan
        for batch in batches:
            products, parts, stocks, wanted = batch["product_id"].to_numpy(), batch["_part"].to_numpy(), _numbers(batch["_stock"]), _numbers(batch["demand"])
            cuts = np.flatnonzero((products[1:] != products[:-1]) | (parts[1:] != parts[:-1])) + 1
            taken = []
            for a, b in zip([0, *cuts], [*cuts, len(products)]):
                if a < b and (parts[a], products[a]) != current:
                    current = (parts[a], products[a])
                    remaining = handed.get((int(parts[a]), int(products[a])), stocks[a])
                found, remaining = _take(wanted[a:b].tolist(), remaining)
                taken += found
            yield batch[names].assign(taken=np.array(taken, dtype=object))

    return ranged.repartition(n, "_part").sortWithinPartitions("_part", *keys).mapInPandas(walk, schema)


def _summary(demands: np.ndarray) -> dict:
    """What a range does to any stock, as far as sums can tell.

    `all` and `peak` are the sum of its demands and their largest running sum. For stock from 2^k up to
    2^(k+1), smaller demands fit and larger ones do not: `taken`, `most` and `least` are the sum and the
    extremes of the running sum of those below 2^k, and `tight` is the smallest stock for which a demand
    of the stock's own size class fits after them. Where demands are negative (corrections), `low` has
    what every stock below LOW_STOCK comes to.
    """
    demands = demands[~np.isnan(demands)]
    running = np.cumsum(demands)
    found = {"all": demands.sum(), "peak": running.max(initial=0), "floor": demands.min(initial=np.inf), "classes": [], "low": []}
    for k in range(int(max(found["peak"], 1)).bit_length()):
        small, middle = demands < 2**k, (demands >= 2**k) & (demands < 2 ** (k + 1))
        sums = np.cumsum(np.where(small, demands, 0))
        found["classes"].append([sums[-1] if len(sums) else 0, sums.max(initial=0), sums.min(initial=0), (demands + sums)[middle].min(initial=np.inf)])
    if found["floor"] < 0:
        stock = np.arange(LOW_STOCK, dtype=float)
        for demand in demands:
            stock -= demand * (demand <= stock)
        found["low"] = stock.tolist()
    return found


def _left(summary: dict, stock: float) -> float | None:
    """What remains of a stock after a range, or None if only a walk can tell."""
    if stock != stock or summary["floor"] > stock:
        return stock
    if summary["peak"] <= stock:
        return stock - summary["all"]
    if 0 <= stock < len(summary["low"]):
        return summary["low"][int(stock)]
    k = int(stock).bit_length() - 1
    if k >= 0:
        taken, most, least, tight = summary["classes"][k]
        if stock - most >= 2**k and stock - least < 2 ** (k + 1) and stock < tight:
            return stock - taken
    return None


def _handed_over(ranged: DataFrame, order: list[str]) -> dict[tuple[int, int], float]:
    """What remains of a product's stock where a range (part) goes on with it.

    Ranges are summed up once, all at the same time. Then every product passes range after range by
    those sums, up to one that must be walked; these ranges, one for each product, are walked together
    in one job. Each walk leaves less than half of the stock's size class, so there are no more of them
    than the largest stock has binary digits, however many ranges a product fills. (Negative demands
    can add some: they raise the stock again.)
    """
    edges = ranged.groupBy("_part").agg(F.min("product_id"), F.max("product_id")).orderBy("_part").collect()
    onward = {a[0]: a[2] for a, b in zip(edges, edges[1:]) if a[2] == b[1]}
    if not onward:
        return {}
    following = {a[0]: b[0] for a, b in zip(edges, edges[1:])}
    pairs = ranged.sparkSession.createDataFrame(list(onward.items()), "_part int, product_id long")
    own = ranged.join(F.broadcast(pairs), ["_part", "product_id"])  # one row for each range at most

    def sum_up(rows: pd.DataFrame) -> pd.DataFrame:
        found = _summary(_numbers(rows.sort_values(order)["demand"]))
        return pd.DataFrame([{"_part": rows["_part"].iloc[0], "stock": _numbers(rows["_stock"])[0], **found}])

    schema = "_part int, stock double, all double, peak double, floor double, classes array<array<double>>, low array<double>"
    summaries = {r["_part"]: r.asDict() for r in own.groupBy("_part").applyInPandas(sum_up, schema).collect()}
    handed: dict[tuple[int, int], float] = {}
    # Where each product stands: the next range to pass, and the stock before it.
    standing = {product: (part, _stock(summaries[part])) for part, product in sorted(onward.items(), reverse=True)}
    while standing:
        walks = {}
        for product, (part, stock) in standing.items():
            while onward.get(part) == product:
                left = _left(summaries[part], stock)
                if left is None:
                    walks[part] = stock
                    break
                part, stock = following[part], left
                handed[part, product] = stock
        left = _walk_ranges(own, order, walks) if walks else {}
        standing = {}
        for part, stock in left.items():
            handed[following[part], onward[part]] = stock
            standing[onward[part]] = (following[part], stock)
    return handed


def _stock(summary: dict) -> float:
    return np.nan if summary["stock"] is None else summary["stock"]


def _walk_ranges(own: DataFrame, order: list[str], stocks: dict[int, float]) -> dict[int, float]:
    """What remains after each of the given ranges, walked side by side."""

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["_part"].iloc[0])
        return pd.DataFrame({"_part": [part], "left": [_take(_numbers(rows.sort_values(order)["demand"]).tolist(), stocks[part])[1]]})

    chosen = own.where(F.col("_part").isin(list(stocks)))
    return {r["_part"]: r["left"] for r in chosen.groupBy("_part").applyInPandas(walk, "_part int, left double").collect()}
