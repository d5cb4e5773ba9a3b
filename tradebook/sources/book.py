"""The book: the firm's tables as DataFrames, read under their declared schemas, and written back
as a new folder so that inputs are never overwritten."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tradebook.session import session_for
from tradebook.sources.schema import BOOK_TABLES, SCHEMAS


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


# Workflows write stock and amounts due in wider types than declared, so that sums always fit.
_WIDENED = {("int", "bigint"), ("decimal(9,2)", "decimal(19,2)")}


def scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table under its declared schema. A column that is missing or of another type is an
    error that names it, but for the wider types that workflows write. Columns that are not declared
    are not read."""
    stored = spark.read.parquet(table_path(root, table))
    types = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    for column in SCHEMAS[table].fields:
        declared, found = column.dataType.simpleString(), types.get(column.name)
        if found is None:
            raise ValueError(f"{table} has no column {column.name}")
        if found != declared and (declared, found) not in _WIDENED:
            raise ValueError(f"{table}.{column.name} is stored as {found}, not as {declared}")
    return stored.select(*SCHEMAS[table].names)


class Book(Mapping[str, DataFrame]):
    """An immutable mapping of table names to DataFrames.

    Tables are read lazily on first use, so a job only scans what it touches.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            if self.root is None or table not in SCHEMAS:
                raise KeyError(table)
            self._tables[table] = scan(self.spark, self.root, table)
        return self._tables[table]

    def __iter__(self) -> Iterator[str]:
        names = set(self._tables)
        if self.root is not None:
            names.update(BOOK_TABLES)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **tables: DataFrame) -> Book:
        """A new book with some tables swapped; this one is unchanged."""
        merged = {name: self[name] for name in self._tables}
        merged.update(tables)
        return Book(self.spark, self.root, merged)


def read_book(spark: SparkSession, root: str) -> Book:
    """The book stored under `root`, in a session of its own that keeps tasks small."""
    return Book(session_for(spark, table_path(root, "{" + ",".join(SCHEMAS) + "}")), root)


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 8) -> list[object]:
    """Run independent Spark actions from several threads, so small jobs share the cluster
    instead of queueing one after another. Errors are raised in the caller."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def write_tables(tables: Mapping[str, DataFrame], out: str) -> dict[str, str]:
    """Write each table to `out/<name>.parquet`, concurrently; `out` must be a new folder."""
    paths = {name: table_path(out, name) for name in tables}
    run_concurrently(
        [lambda df=df, path=paths[name]: df.write.mode("errorifexists").parquet(path) for name, df in tables.items()]
    )
    return paths


@dataclass(frozen=True)
class Change:
    """The result of a workflow: the changed tables, and an outcome table describing the change."""

    book: Book
    outcome: DataFrame
    changed: tuple[str, ...] = field(default=())

    def write(self, out: str, extra: Mapping[str, DataFrame] | None = None) -> Change:
        """Write the changed tables and the outcome to a new folder and re-read them from there.

        Re-reading cuts the lineage, so later steps and the returned outcome do not recompute the
        change, and a lost executor only repeats work from the written files.
        """
        spark = self.book.spark
        to_write = {name: self.book[name] for name in self.changed}
        to_write.update(extra or {})
        to_write["_outcome"] = self.outcome
        write_tables(to_write, out)
        written = {name: spark.read.parquet(table_path(out, name)) for name in to_write if name != "_outcome"}
        book = self.book.replace(**{k: v for k, v in written.items() if k in self.changed})
        return Change(book, spark.read.parquet(table_path(out, "_outcome")), self.changed)

