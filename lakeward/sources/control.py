"""Administrators' policy control files: pipe-delimited, one header line, ``#`` comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.sources.delimited import strip_carriage_return


def file_kind(file_name: F.Column) -> F.Column:
    """A control file's kind: its name between ``control/`` and the last ``_``."""
    return F.regexp_extract(file_name, r"control/(.*)_[^_]*$", 1)


def field_named(name: str) -> F.Column:
    """The field of a ``control_records`` row under the header's ``name``; NULL when there is none."""
    return F.get("fields", F.array_position("names", name).cast("int") - 1)


def read_control_file(lines: DataFrame) -> DataFrame:
    """Fields of every record line of every control file: file_name, line_no, kind and fields."""
    return control_records(lines).drop("names")


def control_records(lines: DataFrame) -> DataFrame:
    """Record lines with their fields and, in ``names``, the file's header names.

    ``lines`` holds (file_name, line_no, line). A file's field count is the number of names in
    its header (line 1). Header, blank and ``#`` lines are skipped after dropping one trailing
    carriage return. Each record splits at ``|`` into at most the field count, the last field
    taking the rest of the line with its pipes; missing fields are NULL. Nothing is trimmed.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.split(strip_carriage_return(F.col("line")), r"\|", -1).alias("names"))
               .withColumn("_n", F.size("names")))
    text = strip_carriage_return(F.col("line"))
    body = lines.where((F.col("line_no") > 1)).withColumn("_text", text) \
        .where((F.col("_text") != "") & ~F.col("_text").startswith("#"))
    joined = body.join(headers, "file_name")
    parts = F.split(F.col("_text"), r"\|", F.col("_n"))
    fields = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda i: F.get(parts, i))
    return joined.select("file_name", "line_no", file_kind(F.col("file_name")).alias("kind"), fields.alias("fields"), "names")
