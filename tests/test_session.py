"""The session of a stored book keeps tasks small, however large the tables are."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradebook import session
from tradebook.sources.book import read_book
from tradebook.sources.schema import SCHEMAS


def test_tasks_of_a_book_stay_small(spark, tmp_path, monkeypatch):
    """A table of several limits is put together in as many tasks, and other settings stay as they were."""
    rows = spark.range(2_000_000).select(F.col("id"), F.xxhash64("id").alias("invoice_id"), F.lit(1).cast("bigint").alias("product_in_price_id"), F.lit(1).cast("int").alias("quantity"))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["deals"].fields]).write.parquet(f"{tmp_path}/deals.parquet")
    monkeypatch.setattr(session, "TASK_BYTES", 1 << 17)
    monkeypatch.setattr(session, "TASK_LIMITS", {k: 1 << 20 for k in session.TASK_LIMITS})
    before = spark.conf.getAll
    deals = read_book(spark, str(tmp_path))["deals"]
    grouped = deals.groupBy("invoice_id").count().select(F.spark_partition_id().alias("task")).groupBy("task").count()
    assert grouped.agg(F.max("count")).first()[0] < 200_000
    assert spark.conf.getAll == before
    assert deals.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")


def test_smaller_limits_are_kept(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/deals.parquet")
    caller = spark.newSession()
    caller.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    caller.conf.set("spark.sql.shuffle.partitions", "37")
    own = session.session_for(caller, f"{tmp_path}/deals.parquet")
    assert own.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in ("16384", "16384b")
    assert own.conf.get("spark.sql.shuffle.partitions") == "37"
