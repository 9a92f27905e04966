"""Landing zone: route landed files to their layout and partition, and report on deliveries.

Input is a DataFrame of landed lines (file_name, delivery_id, line_no, line, landed_at), one row
per text line of one delivery of one file. Everything about a file is decided once per delivery
on a small per-delivery table and joined back to the lines, so the file-name pattern is evaluated
per delivery, not per line, and the big table is never shuffled by file name (a single file can
hold a large share of all lines).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.layouts import PARTITION_KEYS

# Well-formed landed file names: <layout>_<yyyy>_<term>_<type>_<campus>_<batch>.txt, where the
# third-week layout carries record type 3 and the end-of-term layout record type E.
FILE_NAME_PATTERN = r"^(3wk|eot)_(\d{4})_([1-4])_(3|E)_(\d{2})_\d+\.txt$"
LAYOUT_RECORD_TYPES = {"3wk": "3", "eot": "E"}

ROUTED_COLUMNS = ["file_name", "line_no", "line", "layout"] + PARTITION_KEYS

# Tasks that the lines of one delivery are dealt to.
DELIVERY_SHARES = 16


def parse_file_name(name: Column) -> dict[str, Column]:
    """Layout and partition keys from a landed file name; all NULL when it is misnamed."""
    parts = {
        "layout": F.regexp_extract(name, FILE_NAME_PATTERN, 1),
        "year_registered": F.regexp_extract(name, FILE_NAME_PATTERN, 2),
        "term_registered_code": F.regexp_extract(name, FILE_NAME_PATTERN, 3),
        "record_type": F.regexp_extract(name, FILE_NAME_PATTERN, 4),
        "campus_registered_code": F.regexp_extract(name, FILE_NAME_PATTERN, 5),
    }
    pairing = F.lit(False)
    for lay, rec in LAYOUT_RECORD_TYPES.items():
        pairing = pairing | ((parts["layout"] == lay) & (parts["record_type"] == rec))
    ok = name.rlike(FILE_NAME_PATTERN) & pairing
    return {k: F.when(ok, v) for k, v in parts.items()} | {"well_formed": ok}


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: file_name, delivery_id, landed_at, and its parsed name.

    All lines of a delivery share its file name and landing time, so this is a key-only
    distinct: a hash aggregation combined map-side, shuffling one row per delivery and task.
    """
    # The delivery count metric keeps filters on the parsed name above the distinct, so the
    # name pattern runs once per delivery instead of once per line.
    metric = f"deliveries_{uuid.uuid4().hex[:8]}"
    d = (lines.select("delivery_id", "file_name", "landed_at").distinct()
         .observe(metric, F.count(F.lit(1)).alias("deliveries")))
    parsed = parse_file_name(F.col("file_name"))
    return d.select("file_name", "delivery_id", "landed_at",
                    *[v.alias(k) for k, v in parsed.items()])


def current_deliveries(dels: DataFrame) -> DataFrame:
    """The current delivery of each file name: latest landed_at, ties to the larger id.

    ``dels`` has one row per delivery, so this aggregation is small whatever the line count.
    """
    order = F.struct("landed_at", "delivery_id")
    others = [c for c in dels.columns if c != "file_name"]
    cur = dels.groupBy("file_name").agg(F.max_by(F.struct(*others), order).alias("_cur"))
    return cur.select("file_name", *[F.col("_cur." + c).alias(c) for c in others]).select(*dels.columns)


def route_landing(lines: DataFrame) -> DataFrame:
    """Lines of the current delivery of every well-formed file, with layout and partition keys.

    Repeated identical rows (a landing ingested twice) count once. Line text is unchanged,
    trailing carriage return included; blank lines are kept.
    """
    cur = current_deliveries(deliveries(lines).where("well_formed"))
    # One delivery may hold a large share of all lines. Its lines are dealt to several tasks by their
    # number, and its keys repeated for each.
    keys = (cur.select("delivery_id", "layout", *PARTITION_KEYS)
            .withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(DELIVERY_SHARES - 1)))))
    # Copies are identical rows, so a key-only distinct removes them with a hash aggregation
    # (no sort of the lines, which dropDuplicates would need for its string columns).
    routed = (lines.select("delivery_id", "file_name", "line_no", "line",
                           F.pmod("line_no", F.lit(DELIVERY_SHARES)).cast("int").alias("_share"))
              .join(keys, ["delivery_id", "_share"])
              .distinct())
    return routed.select(*ROUTED_COLUMNS)


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Deliveries whose file name matches no layout, with their distinct line count."""
    bad = deliveries(lines).where(~F.col("well_formed")).select("delivery_id", "file_name", "landed_at")
    counts = (lines.join(bad.select("delivery_id"), "delivery_id", "left_semi")
              .groupBy("delivery_id").agg(F.count_distinct("line_no").alias("line_count")))
    return bad.join(counts, "delivery_id", "left").select(
        "delivery_id", "file_name", "landed_at",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Well-formed files landed more than once: which delivery is current, and what changed.

    changed_lines compares the current delivery with the one before it, line number by line
    number; a line number present in only one of them counts as changed.
    """
    dels = deliveries(lines).where("well_formed").select("file_name", "delivery_id", "landed_at")
    stats = dels.groupBy("file_name").agg(
        F.count("delivery_id").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).where(F.col("deliveries") >= 2)
    # Rank the deliveries of only the re-delivered files; these groups are tiny.
    w = Window.partitionBy("file_name").orderBy(F.desc("landed_at"), F.desc("delivery_id"))
    ranked = (dels.join(stats.select("file_name"), "file_name", "left_semi")
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2))
    pair_lines = (lines.select("delivery_id", "line_no", "line")
                  .join(ranked.select("delivery_id", "file_name", "rank"), "delivery_id"))
    per_line = pair_lines.groupBy("file_name", "line_no").agg(
        F.max(F.when(F.col("rank") == 1, F.col("line"))).alias("cur_line"),
        F.max(F.when(F.col("rank") == 2, F.col("line"))).alias("prev_line"),
        F.max((F.col("rank") == 1).cast("int")).alias("in_cur"),
        F.max((F.col("rank") == 2).cast("int")).alias("in_prev"),
    )
    changed = ~((F.col("in_cur") == 1) & (F.col("in_prev") == 1) & (F.col("cur_line") == F.col("prev_line")))
    line_stats = per_line.groupBy("file_name").agg(
        F.sum("in_cur").cast("bigint").alias("current_lines"),
        F.sum(changed.cast("int")).cast("bigint").alias("changed_lines"),
    )
    current = ranked.where(F.col("rank") == 1).select("file_name", F.col("delivery_id").alias("current_delivery_id"))
    return (stats.join(current, "file_name").join(line_stats, "file_name", "left")
            .select("file_name", F.col("deliveries").cast("bigint").alias("deliveries"),
                    "first_landed_at", "last_landed_at", "current_delivery_id",
                    F.coalesce("current_lines", F.lit(0)).cast("bigint").alias("current_lines"),
                    F.coalesce("changed_lines", F.lit(0)).cast("bigint").alias("changed_lines")))


def late_deliveries(lines: DataFrame, days: int = 180) -> DataFrame:
    """Deliveries landing more than ``days`` days after their partition's first delivery."""
    dels = deliveries(lines).where("well_formed")
    part = ["layout"] + PARTITION_KEYS
    first = dels.groupBy(*part).agg(F.min("landed_at").alias("partition_first_at"))
    gap = F.unix_micros("landed_at") - F.unix_micros("partition_first_at")
    day_us = 86_400 * 1_000_000
    return (dels.join(first, part)
            .where(gap > F.lit(days * day_us))
            .select("delivery_id", "file_name", "landed_at", "partition_first_at",
                    F.floor(gap / F.lit(day_us)).cast("bigint").alias("days_late"), *PARTITION_KEYS))


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, independent of the session time zone."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * 1_000_000)).cast("int"))
    return F.trunc(utc_day, "month")


def landing_volume(lines: DataFrame) -> DataFrame:
    """Monthly deliveries and distinct lines per layout and campus, re-deliveries included."""
    per_delivery = lines.groupBy("delivery_id").agg(F.count_distinct("line_no").alias("lines"))
    dels = deliveries(lines).where("well_formed")
    return (dels.join(per_delivery, "delivery_id")
            .groupBy(month_of(F.col("landed_at")).alias("month"), "layout", "campus_registered_code")
            .agg(F.count("delivery_id").cast("bigint").alias("deliveries"),
                 F.sum("lines").cast("bigint").alias("lines")))


def partition_freshness(lines: DataFrame) -> DataFrame:
    """Per layout partition: current files and lines, all deliveries, and first and last landing.

    Operators use it to see which partitions are complete, re-delivered or stale.
    """
    dels = deliveries(lines).where("well_formed")
    part = ["layout"] + PARTITION_KEYS
    per_delivery = lines.groupBy("delivery_id").agg(F.count_distinct("line_no").alias("_lines"))
    current = current_deliveries(dels).join(per_delivery, "delivery_id")
    landed = dels.groupBy(*part).agg(
        F.count("delivery_id").cast("bigint").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    files = current.groupBy(*part).agg(F.count("file_name").cast("bigint").alias("files"),
                                       F.sum("_lines").cast("bigint").alias("lines"))
    return landed.join(files, part).select(*part, "files", "lines", "deliveries", "first_landed_at", "last_landed_at")
