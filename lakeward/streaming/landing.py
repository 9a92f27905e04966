"""Landing as a stream: route files and keep the typed zone current as deliveries arrive.

Landed lines arrive as files in a landing folder (any file format Spark streams, Parquet by
default). Progress lives in the checkpoint folder: the file source logs which files each
micro-batch read, and every write below is keyed by the micro-batch id, so a restart after a
stop or a lost executor neither skips nor repeats a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.layouts import PARTITION_KEYS, Layout
from lakeward.operators import landing as L
from lakeward.plans.convert import typed_rows
from lakeward.sources.typed import partition_predicate, write_partitioned

LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])
STORED = ["delivery_id", "file_name", "landed_at", "line_no", "line", "layout"] + PARTITION_KEYS


def _landed_stream(spark: SparkSession, landing: str, fmt: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing)


def _with_name(lines: DataFrame) -> DataFrame:
    parsed = L.parse_file_name(F.col("file_name"))
    return lines.select("*", *[v.alias(k) for k, v in parsed.items()])


def route_landing_stream(spark: SparkSession, landing: str, routed: str, rejects: str, checkpoint: str,
                         fmt: str = "parquet", max_files: int | None = None) -> None:
    """Route every newly landed file once: lines of well-formed names go to ``routed`` under
    ``layout=/key=value`` folders, lines of misnamed files to ``rejects``. Runs until the files
    present at start are processed, then stops; call again to pick up later arrivals."""
    named = _with_name(_landed_stream(spark, landing, fmt, max_files))
    good = (named.where("well_formed").select(*STORED).writeStream.format("parquet")
            .option("path", routed).option("checkpointLocation", f"{checkpoint}/routed")
            .partitionBy("layout", *PARTITION_KEYS).trigger(availableNow=True).start())
    bad = (named.where(~F.col("well_formed")).select("delivery_id", "file_name", "landed_at", "line_no")
           .writeStream.format("parquet").option("path", rejects)
           .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start())
    good.awaitTermination()
    bad.awaitTermination()


def current_routed(spark: SparkSession, routed: str) -> DataFrame:
    """The routed lines that are current: the latest delivery of each file, copies once.

    Only files committed to the sink's log are read, so a half-written batch is never seen.
    """
    stored = spark.read.schema(T.StructType(
        [f for f in LANDED_SCHEMA.fields] + [T.StructField(c, T.StringType()) for c in ["layout"] + PARTITION_KEYS]
    )).parquet(routed)
    return L.route_landing(stored.select(*LANDED_SCHEMA.fieldNames()))


def convert_zone_stream(spark: SparkSession, landing: str, store: str, processing: str, checkpoint: str,
                        layout: Layout, fmt: str = "parquet", max_files: int | None = None) -> None:
    """Keep ``layout``'s typed zone current as deliveries land.

    Each micro-batch appends its lines to a store keyed by batch id, then rebuilds only the
    typed partitions the batch touches from all current files of those partitions, replacing
    them in place. Re-running a batch after a restart rewrites the same folders with the same
    rows, so the zone never gains duplicates.
    """
    named = _with_name(_landed_stream(spark, landing, fmt, max_files)).where(
        F.col("well_formed") & (F.col("layout") == layout.name))

    store_schema = T.StructType(LANDED_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ["layout"] + PARTITION_KEYS]
                                + [T.StructField("batch_id", T.LongType())])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select(*STORED)
        rows.write.mode("overwrite").partitionBy(*PARTITION_KEYS).parquet(f"{store}/batch_id={batch_id}")
        spark_ = batch.sparkSession
        stored = (spark_.read.schema(store_schema).option("basePath", store).parquet(store)
                  .where(F.col("batch_id") <= batch_id))
        # A batch touches few partitions. As literals they prune the scan of the store to those folders.
        touched = [r.asDict() for r in spark_.read.schema(store_schema).option("basePath", store)
                   .parquet(f"{store}/batch_id={batch_id}").select(*PARTITION_KEYS).distinct().collect()]
        in_touched = stored.where(partition_predicate(touched)).select(*LANDED_SCHEMA.fieldNames())
        write_partitioned(typed_rows(L.route_landing(in_touched), layout), processing, PARTITION_KEYS)

    (named.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
