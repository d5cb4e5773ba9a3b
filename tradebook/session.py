"""Session settings and the shared working folder used for checkpoints and job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution with skew splitting, a fixed session zone
# (book times carry no zone, but conversions must not depend on the host), ANSI arithmetic.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"

TASK_BYTES = 8 << 20
"""Most shuffled bytes that are put together for one task. Rows of the book take about ten bytes there
and some two hundred in a sort or a hash table."""
TASK_LIMITS: dict[str, int] = {
    "spark.sql.files.maxPartitionBytes": 4 * TASK_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * TASK_BYTES,
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(master: str = "local[*]", app_name: str = "tradebook", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _size(text: str) -> int:
    """Bytes of a setting such as 64MB, 16m or 1024b."""
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)i?b?", text.strip().lower()).groups()
    return int(number) << 10 * " kmgt".index(unit or " ")


def session_for(spark: SparkSession, paths: str) -> SparkSession:
    """A session with the settings of `spark` whose tasks stay small however large the tables at
    `paths` (a pattern) are: there are as many shuffle partitions as their files need, and fewer bytes are put
    together for a task. Smaller limits and more partitions that `spark` has are kept, and `spark`
    itself does not change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(paths)
    stored = files.agg(F.sum("length")).first()[0] or 0
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    for key, limit in TASK_LIMITS.items():
        own.conf.set(key, str(min(limit, _size(spark.conf.get(key)))))
    own.conf.set(SHUFFLE_PARTITIONS, str(max(int(spark.conf.get(SHUFFLE_PARTITIONS)), -(-stored // TASK_BYTES))))
    return own


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's `spark.checkpoint.dir`. Only a local session, whose executors share the
    driver's disk, may fall back to a fresh temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster needs a shared folder for checkpoints and outputs"
            )
        configured = tempfile.mkdtemp(prefix="tradebook-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).removeprefix("file:")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared working folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
