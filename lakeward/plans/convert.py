"""The incoming → processing job: raw enrollment text to the typed, partitioned Parquet zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.layouts import PARTITION_KEYS, Layout
from lakeward.operators.conform import conform
from lakeward.sources.delimited import read_delimited, split_routed
from lakeward.sources.typed import partition_predicate, read_typed, write_partitioned


def routed_raw(routed: DataFrame, layout: Layout) -> DataFrame:
    """The raw all-string table of one layout from routed lines (see ``route_landing``)."""
    lines = routed.where(F.col("layout") == F.lit(layout.name))
    return split_routed(lines, layout.raw_columns, PARTITION_KEYS)


def typed_rows(routed: DataFrame, layout: Layout) -> DataFrame:
    """Typed rows of one layout, straight from routed lines, without writing the raw zone."""
    return conform(routed_raw(routed, layout), layout)


def convert_zone(raw: DataFrame, layout: Layout, processing: str,
                 partitions: list[dict[str, str]] | None = None) -> DataFrame:
    """Type ``raw`` rows of ``layout`` and write them to the processing zone folder.

    With ``partitions`` only those partitions are converted and replaced; every other typed
    partition keeps its files. Returns the typed zone read back.
    """
    if partitions is not None:
        raw = raw.where(partition_predicate(partitions))
    write_partitioned(conform(raw, layout), processing, PARTITION_KEYS)
    return read_typed(raw.sparkSession, processing, layout.typed_schema)


def write_incoming(routed: DataFrame, incoming: str) -> None:
    """Write routed lines, unchanged, as text under ``layout=/key=value`` folders."""
    (routed.select("line", "layout", *PARTITION_KEYS)
     .hint("rebalance", "layout", *PARTITION_KEYS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("layout", *PARTITION_KEYS).text(incoming))


def read_incoming(spark: SparkSession, incoming: str, layout: Layout) -> DataFrame:
    """The raw all-string table of one layout over the incoming text zone."""
    return read_delimited(spark, f"{incoming.rstrip('/')}/layout={layout.name}", layout.raw_columns, PARTITION_KEYS)


def convert_incoming(spark: SparkSession, layout: Layout, incoming: str, processing: str,
                     partitions: list[dict[str, str]] | None = None) -> DataFrame:
    """Convert one layout of the incoming text zone, whole or for chosen partitions."""
    return convert_zone(read_incoming(spark, incoming, layout), layout, processing, partitions)
