"""Session helpers: where jobs keep their working files, and recommended settings.

Jobs that write zones, tables or streaming checkpoints put them under the shared folder the
cluster names in ``spark.checkpoint.dir``, or in the warehouse where none is named. Each run takes a fresh sub-folder, so reruns never
collide and nothing a caller owns is touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the enrollment tables need: the typed layouts have up to 139 columns, more than the
# default whole-stage codegen field limit (100), and AQE sizes shuffles and joins at run time.
# Broadcasts are decided by AQE from measured sizes only: the planner's file-size estimates can
# pick the big side of a join (a compressed line table looks small), so the static threshold is
# kept low and the run-time one carries the size check.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "1MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join whose output feeds an aggregation on other keys (lines joined to deliveries, then
    # de-duplicated) may still split a hot key's partition at the price of one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.maxFields": "400",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def work_root(spark: SparkSession) -> str:
    """The shared folder for working files: ``spark.checkpoint.dir``, or a folder in the warehouse.

    Both are seen by the driver and every executor, so the rule is the same on a laptop and on a
    cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work").rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/lakeward/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/lakeward/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages re-read it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Like ``cut_lineage``, but compressed and columnar, for rows that carry text or are read by
    column. An executor lost later costs no recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def multiplied(df: DataFrame) -> DataFrame:
    """``df``, which has far more data than the planner takes it for, to be joined by sorting both sides.

    The planner sizes rows that ``explode`` made like those they were made from, and stored ones by their
    compressed files, though names that look alike take many times that room in memory.
    Without the hint it may broadcast them through the driver, however many they are.
    """
    return df.hint("merge")


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """What runs meanwhile sends rows to Python in batches of at most about ``size``.

    Spark's own batches may hold 64 MB of text. Each is kept several times over, beside the executor's heap
    and in the Python worker.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
