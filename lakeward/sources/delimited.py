"""Delimited text as a Hive text table sees it: positional, all-string, no quoting.

Spark's CSV reader is not used: it turns empty fields into NULL, drops blank lines and
interprets quotes. These readers split each line with built-in expressions instead, so the
whole scan stays inside whole-stage codegen:

* fields are split on the separator with no quoting or trimming; an empty field stays empty;
* the null marker (``\\N`` by default) reads as NULL;
* short lines pad with NULL and extra fields are dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIVE_NULL = "\\N"
# SQL for a line without one trailing carriage return.
TEXT_OF_LINE = "regexp_replace({}, '\\r\\\\z', '')"


def split_fields(line: Column, columns: list[str], sep: str = "|", null_marker: str | None = HIVE_NULL) -> list[Column]:
    """Columns ``columns`` taken by position from ``line`` split on the literal ``sep``.

    The split happens once per line; Catalyst keeps a single ``split`` for all the fields.
    """
    parts = F.split(line, re.escape(sep), -1)
    out = []
    for i, name in enumerate(columns):
        v = F.get(parts, i)
        if null_marker is not None:
            v = F.when(v != F.lit(null_marker), v)
        out.append(v.alias(name))
    return out


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return, as a text reader does for CRLF line ends."""
    return F.regexp_replace(line, "\r\\z", "")


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _index_sql(parts: str, columns: list[str], null_marker: str | None) -> list[str]:
    """SQL taking each column by position from an array of fields, the null marker as NULL."""
    out = []
    for i, name in enumerate(columns):
        v = f"get({parts}, {i})"
        if null_marker is not None:
            v = f"CASE WHEN {v} != {_sql_string(null_marker)} THEN {v} END"
        out.append(f"{v} AS {_quote(name)}")
    return out


def _split_sql(line: str, sep: str) -> str:
    return f"split({line}, {_sql_string(re.escape(sep))}, -1) AS _parts"


def read_delimited(spark: SparkSession, path: str, columns: list[str], partition_cols: list[str],
                   sep: str = "|", null_marker: str | None = HIVE_NULL) -> DataFrame:
    """Positional all-string scan of partitioned delimited text under ``path``.

    Partition folders are ``key=value``; their values stay strings (no type inference, so a
    campus code ``01`` is never read as 1). The line is split once, in its own projection, and
    every field is an index into that one array.
    """
    schema = T.StructType([T.StructField("value", T.StringType())]
                          + [T.StructField(k, T.StringType()) for k in partition_cols])
    # Only a line feed ends a line; a carriage return before it is dropped, one inside the line stays.
    text = spark.read.schema(schema).option("basePath", path).option("lineSep", "\n").text(path)
    keys = [_quote(k) for k in partition_cols]
    raw = text.selectExpr(_split_sql(TEXT_OF_LINE.format("value"), sep), *keys)
    return raw.selectExpr(*_index_sql("_parts", columns, null_marker), *keys)


def split_routed(routed: DataFrame, columns: list[str], partition_cols: list[str], sep: str = "|") -> DataFrame:
    """The raw table a text reader would give for routed lines, without writing them first.

    The text reader ends lines at LF or CRLF, so one trailing carriage return is dropped here too.
    """
    keys = [_quote(k) for k in partition_cols]
    parts = routed.selectExpr(_split_sql(TEXT_OF_LINE.format("line"), sep), *keys)
    return parts.selectExpr(*_index_sql("_parts", columns, HIVE_NULL), *keys)


def parse_dialect(line: Column, n_fields: int, sep: str = "|", escape: str | None = "\\",
                  null_marker: str | None = "NULL") -> list[Column]:
    """Fields 1..n of ``line`` under an explicit dialect, as ``f1`` .. ``fn``.

    With an escape character, an escaped character is literal and the escape is removed, so an
    escaped separator does not split. A field equal to the null marker (before unescaping) is NULL.
    """
    if escape is None:
        parts = F.split(line, re.escape(sep), -1)
    else:
        # Each field follows a separator, so one is put before the first; an escape takes what follows it.
        e, plain = re.escape(escape), f"[^{re.escape(escape)}{re.escape(sep)}]*+"
        parts = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"(?s){re.escape(sep)}({plain}(?:{e}.?{plain})*+)"), F.lit(1))
    out = []
    for i in range(n_fields):
        raw = F.get(parts, i)
        v = raw if escape is None else F.regexp_replace(raw, f"(?s){e}(.)", "$1")
        if null_marker is not None:
            v = F.when(raw != F.lit(null_marker), v)
        out.append(v.alias(f"f{i + 1}"))
    return out


def read_dialect(lines: DataFrame, n_fields: int, sep: str = "|", escape: str | None = "\\",
                 null_marker: str | None = "NULL", skip_header: int = 1,
                 file_col: str = "file_name", line_no_col: str = "line_no") -> DataFrame:
    """Parse numbered lines of files under a dialect, skipping ``skip_header`` lines per file.

    ``lines`` holds one row per line with its file and 1-based line number; lines end at a
    newline, so a carriage return before it stays in the last field.
    """
    body = lines.where(F.col(line_no_col) > F.lit(skip_header))
    return body.select(file_col, line_no_col, *parse_dialect(F.col("line"), n_fields, sep, escape, null_marker))


def number_file_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read text files as (file_name, line_no, line) with 1-based line numbers per file.

    Line numbers come from each split's position in its file: a split's rows are numbered in
    read order and offset by the line counts of the earlier splits of the same file, so no task
    ever holds a whole file.
    """
    reader = spark.read.option("wholetext", "false")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    text = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    w = Window.partitionBy("file_name", "block_start").orderBy("_row")
    numbered = text.withColumn("_n", F.row_number().over(w))
    sizes = numbered.groupBy("file_name", "block_start").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (numbered.join(offsets.select("file_name", "block_start", "_offset"), ["file_name", "block_start"])
            .select("file_name", (F.col("_offset") + F.col("_n")).cast("bigint").alias("line_no"), "line"))


def _nested(c: Column, dtype: T.DataType, item_sep: str, key_sep: str) -> Column:
    items = F.split(c, re.escape(item_sep), -1)
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        arr = F.transform(items, lambda x: x.cast(elem)) if not isinstance(elem, T.StringType) else items
        return F.when(c.isNull(), F.lit(None).cast(dtype)).when(c == "", F.array().cast(dtype)).otherwise(arr)
    if isinstance(dtype, T.MapType):
        ks = re.escape(key_sep)
        entries = F.transform(items, lambda e: F.struct(
            F.regexp_extract(e, f"^(.*?)(?:{ks}|$)", 1).cast(dtype.keyType).alias("key"),
            F.when(F.instr(e, key_sep) > 0,
                   F.substring(e, F.instr(e, key_sep) + len(key_sep), 1 << 30)).cast(dtype.valueType).alias("value")))
        # A map holds a key once: of repeated keys the last entry counts. Keys that don't convert are left out.
        keys = F.array_compact(F.array_distinct(F.transform(entries, lambda e: e["key"])))
        once = F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1))
        return (F.when(c.isNull(), F.lit(None).cast(dtype)).when(c == "", F.create_map().cast(dtype))
                .otherwise(F.map_from_entries(once)))
    return c.cast(dtype)


def decode_nested(df: DataFrame, schema: dict[str, T.DataType], item_sep: str = "\u0002",
                  key_sep: str = "\u0003") -> DataFrame:
    """Turn delimited string columns into arrays and maps.

    ``schema`` maps a column name to its array or map type. Items split on ``item_sep`` and map
    entries on ``key_sep``. An empty field is an empty collection, and a key with no value maps
    to NULL. Of repeated keys the last entry counts. The defaults are Hive's collection and map-key separators.
    """
    cols = [_nested(F.col(c), schema[c], item_sep, key_sep).alias(c) if c in schema else F.col(c)
            for c in df.columns]
    return df.select(*cols)
