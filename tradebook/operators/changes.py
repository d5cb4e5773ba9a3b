"""Table changes as functions from DataFrames to DataFrames: UPDATE ... WHERE, UPDATE from a join,
DELETE ... WHERE and cascading deletes along the foreign keys.

Parquet tables cannot be changed in place, so a change yields new DataFrames that the caller
writes to a new folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.sources.book import Book, Change
from tradebook.sources.schema import FOREIGN_KEYS, PARENTS_FIRST


def update(df: DataFrame, condition: Column, assignments: Mapping[str, Column], changed: str | None = None) -> DataFrame:
    """Set columns on the rows where `condition` is TRUE, in one projection, so every assignment
    sees the old values; an UNKNOWN condition sets nothing. Optionally add a `changed` flag."""
    hit = F.coalesce(condition, F.lit(False))
    out = df
    if changed:
        out = out.withColumn(changed, hit)
    return out.withColumns({c: F.when(hit, expr).otherwise(F.col(c)) for c, expr in assignments.items()})


def update_from(
    df: DataFrame,
    source: DataFrame,
    left_key: str,
    right_key: str,
    assignments: Mapping[str, str],
    condition: Column | None = None,
) -> DataFrame:
    """Set columns from a key-unique source table, NULLs included, on rows that find a match.

    A match flag decides the assignment, so a NULL in the source clears the target, which a
    coalesce could not express. `assignments` maps target columns to source columns.
    """
    renamed = source.select(
        F.col(right_key).alias("_src_key"),
        F.lit(True).alias("_matched"),
        *[F.col(src).alias(f"_src_{dst}") for dst, src in assignments.items()],
    )
    joined = df.join(renamed, df[left_key] == renamed["_src_key"], "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    return joined.withColumns(
        {dst: F.when(hit, F.col(f"_src_{dst}")).otherwise(F.col(dst)) for dst in assignments}
    ).select(*df.columns)


def delete(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where `condition` is TRUE; UNKNOWN keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_cascade(book: Book, table: str, condition: Column) -> Change:
    """Delete the rows of `table` matching `condition` and, following the cascading foreign keys,
    every row that depends on them, however deep.

    Tables are visited parents first. A child row goes when any of its references names a deleted
    parent key value; each reference is a join against the distinct deleted key values, so no row
    meets more than its own key. The outcome counts the removed rows per visited table, repeated
    rows each counted.
    """
    flagged: dict[str, DataFrame] = {table: book[table].withColumn("_gone", F.coalesce(condition, F.lit(False)))}
    for child in PARENTS_FIRST:
        refs = [fk for fk in FOREIGN_KEYS if fk[0] == child and fk[2] in flagged]
        if child in flagged or not refs:
            continue
        rows = book[child]
        gone = F.lit(False)
        for i, (_, column, parent, parent_column) in enumerate(refs):
            keys = (
                flagged[parent]
                .where("_gone")
                .select(F.col(parent_column).alias(f"_key{i}"), F.lit(True).alias(f"_hit{i}"))
                .where(F.col(f"_key{i}").isNotNull())
                .distinct()
            )
            rows = rows.join(keys, rows[column] == keys[f"_key{i}"], "left").drop(f"_key{i}")
            gone = gone | F.coalesce(F.col(f"_hit{i}"), F.lit(False))
        flagged[child] = rows.withColumn("_gone", gone).drop(*[f"_hit{i}" for i in range(len(refs))])
    order = [t for t in PARENTS_FIRST if t in flagged]
    kept = {name: flagged[name].where(~F.col("_gone")).drop("_gone") for name in order}
    counts = [
        flagged[name]
        .agg(F.count(F.when(F.col("_gone"), F.lit(1))).alias("rows_removed"))
        .select(F.lit(name).alias("table_name"), "rows_removed")
        for name in order
    ]
    outcome = counts[0]
    for frame in counts[1:]:
        outcome = outcome.unionByName(frame)
    return Change(book.replace(**kept), outcome, tuple(order))
