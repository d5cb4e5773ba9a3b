"""Consecutive positions and identity values in a global order, without a single-task window.

A `row_number()` over an unpartitioned window moves every row into one task. Instead the rows are
range-partitioned on the order (balanced by sampling), sorted within each partition, and numbered
locally; a tiny table of per-partition counts gives each partition its offset. The numbered rows
are checkpointed first, so the offsets and the numbers always come from the same materialised
partitioning, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.session import work_dir

_LOCAL_BITS = 33


def consecutive_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add `name` = 1, 2, ... following `order`, which must be a total order (end it with a key).

    Work is spread over `partitions` range partitions (the session's shuffle partitions by
    default); only one row per partition ever meets in a single task.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        # One offset row per range partition: the broadcast is bounded by the partition count.
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_mid", "_part", "_offset")
    )


def assign_ids_above(
    df: DataFrame,
    order: list[Column],
    existing: DataFrame,
    id_column: str = "id",
    name: str = "id",
    seed: int = 1,
    step: int = 1,
) -> DataFrame:
    """Identity values for new rows, in the given order: the first is the largest `id_column` of
    `existing` plus `step` (or `seed` when `existing` is empty), each next one `step` further. The
    maximum is a scalar subquery, evaluated once."""
    base = existing.select(F.coalesce(F.max(id_column), F.lit(seed - step)).cast("bigint")).scalar()
    return consecutive_rank(df, order, "_rank").withColumn(name, base + F.col("_rank") * F.lit(step)).drop("_rank")
