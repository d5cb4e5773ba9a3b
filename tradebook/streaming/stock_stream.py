"""Streaming forms of the two jobs that react to arriving data: stock levels kept current as
invoice lines arrive, and payment settlement applied batch by batch as documents get dated.

Both use Structured Streaming with a checkpoint folder, so a stopped query resumes where it left
off without counting a row twice. Every batch writes to folders of its own and then commits them: one
small record names all folders that hold the state after the batch. The next batch reads that record
only, so the cost of a batch does not grow with the number of batches before it, and what a failed
batch has written is never read. Folders that later ones replace are left for the operator to delete.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators.changes import update_from
from tradebook.plans.billing import settle
from tradebook.sources.book import Book, table_path, write_tables
from tradebook.sources.schema import SCHEMAS

LEVEL_BUCKETS = 16
"""Parts of the table of current stock levels; a batch rewrites those that hold one of its products."""
SNAPSHOT_EVERY = 8
"""Batches after which the changes made by settlement so far are merged into one table each."""

_COMMIT = "batch long, folders array<string>"


def _commit(spark: SparkSession, out: str, batch_id: int, folders: list[str | None]) -> None:
    """Record the folders that hold the state after a batch. The record is one file, so it is either
    there or not."""
    spark.createDataFrame([(batch_id, folders)], _COMMIT).coalesce(1).write.mode("overwrite").parquet(f"{out}/commits/{batch_id}")


def _committed(spark: SparkSession, out: str, batch_id: int | str) -> list[str | None] | None:
    """The folders recorded for a batch (`*`: for the latest), or None if it has not been committed."""
    try:
        found = spark.read.schema(_COMMIT).parquet(f"{out}/commits/{batch_id}").orderBy(F.desc("batch")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found and found["folders"]


def stream_path(path: str) -> str:
    """A glob matching exactly `path`: a file source watches folders, and a glob lets it watch a
    single stored table file as well as a folder of arriving files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


_LEVELS = "product_id long, demand long, stock_left long, oversold boolean"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("product_id"), F.lit(LEVEL_BUCKETS)).cast("int").alias("bucket")


def stock_levels(spark: SparkSession, lines_path: str, book: Book, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep each product's demand and remaining stock current as lines arrive, flagging oversold
    products, and return the levels after everything available has arrived.

    The running state is one row per product (a streaming sum, updated per batch); lines join the
    fixed entries and products as a stream-static join. The current levels are a table in hash buckets,
    of which each batch replaces those that its products fall into. Running again with the same `out`
    resumes from the checkpoint.
    """
    lines = read_stream(spark, lines_path, "deals", files_per_batch)
    entries = book["products_in_price_lists"].select(F.col("id").alias("entry_id"), "product_id")
    products = book["products"].select(F.col("id").alias("product_id"), "storage_quantity")
    demand = (
        lines.select(F.col("product_in_price_id").alias("entry_id"), "quantity")
        .join(entries, "entry_id")
        .join(products.select("product_id"), "product_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("demand"))
    )

    def write_levels(batch: DataFrame, batch_id: int) -> None:
        if _committed(spark, out, batch_id) is not None:
            return
        left = F.col("storage_quantity").cast("bigint") - F.col("demand")
        levels = batch.join(products, "product_id").select("product_id", "demand", left.alias("stock_left"), (left < 0).alias("oversold"), _bucket()).persist()
        try:
            touched = [r["bucket"] for r in levels.select("bucket").distinct().collect()]
            folders = _committed(spark, out, batch_id - 1) or [None] * LEVEL_BUCKETS
            replaced = [folders[k] for k in touched if folders[k]]
            if replaced:
                old = spark.read.schema(_LEVELS).parquet(*replaced).withColumn("bucket", _bucket())
                levels = levels.unionByName(old.join(levels.select("product_id"), "product_id", "left_anti"))
            written = f"{out}/levels/{batch_id}-{uuid.uuid4().hex[:8]}"
            levels.repartition("bucket").write.partitionBy("bucket").parquet(written)
        finally:
            levels.unpersist()
        _commit(spark, out, batch_id, [f"{written}/bucket={k}" if k in touched else folder for k, folder in enumerate(folders)])

    query = (
        demand.writeStream.outputMode("update")
        .foreachBatch(write_levels)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_levels(spark, out)


def current_levels(spark: SparkSession, out: str) -> DataFrame:
    """The current level of every product: one stored row each."""
    folders = [f for f in _committed(spark, out, "*") or [] if f]
    return spark.read.schema(_LEVELS).parquet(*folders) if folders else spark.createDataFrame([], _LEVELS)


def _changes(spark: SparkSession, folders: list[str]) -> dict[str, DataFrame]:
    """What the batches of these folders changed together: their outcomes, and the latest date of each
    document and stock of each product."""
    outcome, arrived, stock = (spark.read.parquet(*[table_path(f, t) for f in folders]) for t in ("_outcome", "arrived", "stock"))
    return {
        "_outcome": outcome,
        "arrived": arrived.groupBy("document_id").agg(F.max_by("payment_date", "batch").alias("payment_date"), F.max("batch").alias("batch")),
        "stock": stock.groupBy("product_id").agg(F.max_by("storage_quantity", "batch").alias("storage_quantity"), F.max("batch").alias("batch")),
    }


def _settled_book(base: Book, folders: list[str]) -> Book:
    """The base book with the changes in these folders applied. Documents count as dated once they have
    arrived, whatever the base book says."""
    undated = base["payment_documents"].withColumn("payment_date", F.lit(None).cast("timestamp_ntz"))
    if not folders:
        return base.replace(payment_documents=undated)
    changes = _changes(base.spark, folders)
    outcome = changes["_outcome"]
    gone = outcome.where(F.col("outcome") == "deleted").select(F.col("invoice_id").alias("_gone"))
    paid = outcome.where(F.col("outcome") == "settled").select("invoice_id", F.col("payment_date").alias("_paid"))
    arrived = changes["arrived"].select("document_id", F.col("payment_date").alias("_dated"))
    stock = changes["stock"].select("product_id", F.col("storage_quantity").alias("_left"))
    invoices, deals, products = base["invoices"], base["deals"], base["products"]
    lost = invoices.join(gone, invoices["id"] == gone["_gone"], "left_semi").select(F.col("document_id").alias("_document"))
    dated = update_from(undated, arrived, "id", "document_id", {"payment_date": "_dated"})
    return base.replace(
        invoices=update_from(invoices.join(gone, invoices["id"] == gone["_gone"], "left_anti"), paid, "id", "invoice_id", {"payment_date": "_paid"}),
        deals=deals.join(gone, deals["invoice_id"] == gone["_gone"], "left_anti"),
        payment_documents=dated.join(lost, dated["id"] == lost["_document"], "left_anti"),
        products=products.join(stock, products["id"] == stock["product_id"], "left")
        .withColumn("storage_quantity", F.coalesce("_left", F.col("storage_quantity").cast("bigint")))
        .select(products.columns),
    )


def settle_stream(spark: SparkSession, documents_path: str, base: Book, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply settlement to each batch of dated payment documents, in arrival order.

    A batch settles the invoices whose documents have arrived with it or before, against the stock
    that earlier batches left. It writes what it changes only: its outcome, the dates of its
    documents and the new stock of the products it debits. Every few batches these changes are merged
    into a snapshot, so a batch reads one snapshot and the few changes after it. A batch already
    committed is skipped on replay, so a restart never settles a document twice. Returns the outcomes
    of all committed batches.
    """
    documents = read_stream(spark, documents_path, "payment_documents", files_per_batch)
    payments = documents.where(F.col("payment_date").isNotNull()).select(F.col("id").alias("document_id"), "payment_date")

    def settle_batch(batch: DataFrame, batch_id: int) -> None:
        if _committed(spark, out, batch_id) is not None:
            return
        folders = _committed(spark, out, batch_id - 1) or []
        book = _settled_book(base, folders)
        change = settle(book, batch)
        before = book["products"].select(F.col("id").alias("_id"), F.col("storage_quantity").alias("_before"))
        after = change.book["products"].select(F.col("id").alias("product_id"), "storage_quantity")
        stock = after.join(before, F.col("product_id") == F.col("_id")).where("storage_quantity != _before").select("product_id", "storage_quantity")
        name = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        tables = {"_outcome": change.outcome, "arrived": batch, "stock": stock}
        write_tables({table: rows.withColumn("batch", F.lit(batch_id)) for table, rows in tables.items()}, f"{out}/batches/{name}")
        folders = [*folders, f"{out}/batches/{name}"]
        if len(folders) > SNAPSHOT_EVERY:
            write_tables(_changes(spark, folders), f"{out}/snapshots/{name}")
            folders = [f"{out}/snapshots/{name}"]
        _commit(spark, out, batch_id, folders)

    query = (
        payments.writeStream.foreachBatch(settle_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return settlement_outcomes(spark, out)


def settlement_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The outcomes of all committed batches."""
    folders = _committed(spark, out, "*")
    if not folders:
        return spark.createDataFrame([], "invoice_id long, outcome string, payment_date timestamp_ntz, batch int")
    return spark.read.parquet(*[table_path(f, "_outcome") for f in folders])
