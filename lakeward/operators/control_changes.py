"""Policy changes that administrators submit as control files.

Each function turns the record lines of its file kinds into the change rows that the replays in
:mod:`lakeward.operators.policy` take, and returns beside them the refused lines as
(file_name, line_no, reason). Lines take effect in order of file name and line number, after every
change of the log they build on: ``seq`` is a struct that sorts so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions import json as J
from lakeward.operators import policy as P
from lakeward.operators.grants import grant_target
from lakeward.sources.control import control_records, field_named

REJECT_COLUMNS = ["file_name", "line_no", "reason"]


def _log_order(seq: Column) -> Column:
    """The place of a logged change: before all control files."""
    return F.struct(F.lit(0).alias("part"), seq.cast("bigint").alias("logged"),
                    F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))


def _file_order() -> Column:
    return F.struct(F.lit(1).alias("part"), F.lit(None).cast("bigint").alias("logged"),
                    F.col("file_name").alias("file_name"), F.col("line_no").cast("bigint").alias("line_no"))


def _records(lines: DataFrame, *kinds: str) -> DataFrame:
    return control_records(lines).where(F.col("kind").isin(*kinds))


def assignment_file_changes(lines: DataFrame, logged: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tag attachments and removals: the logged ones followed by those of the control files."""
    columns_type = F.upper(field_named("RESOURCE_TYPE")) == "COLUMNS"
    rows = _records(lines, "add_lf_tags_to_resource", "remove_lf_tags_from_resource").select(
        "file_name", "line_no", _file_order().alias("seq"),
        F.when(F.col("kind") == "add_lf_tags_to_resource", "ADD").otherwise("REMOVE").alias("op"),
        field_named("DB_NAME").alias("db"), field_named("RESOURCE_TYPE").alias("resource_type"),
        field_named("RESOURCE_NAME").alias("resource_name"), field_named("LF_TAG_KEY").alias("tag_key"),
        J.string_array(field_named("LF_TAG_VALUES")).alias("tag_values"),
        F.when(columns_type, J.string_array(field_named("COLUMN_NAMES"))).alias("column_names"))
    reason = (F.when(F.col("tag_values").isNull(), "malformed_values")
              .when((F.upper("resource_type") == "COLUMNS") & F.col("column_names").isNull(), "malformed_columns"))
    rows = rows.withColumn("reason", reason)
    fields = ["seq", "op", "db", "resource_type", "resource_name", "tag_key", "tag_values", "column_names"]
    readable = rows.where("reason is null").select(*fields)
    refused = P.assign_tag_rejects(readable, tags).select("seq.file_name", "seq.line_no", "reason")
    rejects = rows.where("reason is not null").select(*REJECT_COLUMNS).unionByName(refused)
    return logged.withColumn("seq", _log_order(F.col("seq"))).select(*fields).unionByName(readable), rejects


def filter_file_changes(lines: DataFrame, logged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cell filter creations and deletions: the logged ones followed by those of the control files."""
    creates = F.col("kind") == "create_data_cell_filters"
    rows = _records(lines, "create_data_cell_filters", "delete_data_cell_filters").select(
        "file_name", "line_no", _file_order().alias("seq"), F.when(creates, "CREATE").otherwise("DELETE").alias("op"),
        field_named("DB_NAME").alias("db"), field_named("TABLE_NAME").alias("table_name"),
        field_named("FILTER_NAME").alias("filter_name"),
        F.when(creates, J.string_at(J.parse(field_named("FILTER_EXPRESSION")))).alias("filter_expression"),
        F.when(creates, J.string_array(field_named("EXCLUDED_COLUMNS"))).alias("excluded_columns"))
    reason = F.when(F.col("op") == "CREATE", F.when(F.col("filter_expression").isNull(), "malformed_expression")
                    .when(F.col("excluded_columns").isNull(), "malformed_columns"))
    rows = rows.withColumn("reason", reason)
    fields = ["seq", "op", *P.FILTER_KEY, "filter_expression", "excluded_columns"]
    changes = logged.withColumn("seq", _log_order(F.col("seq"))).select(*fields).unionByName(
        rows.where("reason is null").select(*fields))
    return changes, rows.where("reason is not null").select(*REJECT_COLUMNS)


def filters_with_origin(changes: DataFrame) -> DataFrame:
    """Filters in force, each with the control file line that defined it (NULL for logged ones)."""
    return P.define_cell_filters(changes).select(
        *P.FILTER_KEY, "filter_expression", "excluded_columns", "defined_seq.file_name", "defined_seq.line_no")


def grant_file_changes(lines: DataFrame, principals: DataFrame, env: str) -> tuple[DataFrame, DataFrame]:
    """Grants on cell filters, storage locations and tag management for one environment.

    Tag-management lines of other environments are left out; they are no rejects.
    """
    kind = (F.when(F.col("kind") == "data_cell_access", "FILTER").when(F.col("kind") == "data_location_access", "LOCATION")
            .otherwise("TAG_MANAGEMENT"))
    rows = _records(lines, "data_cell_access", "data_location_access", "lf_tag_management_access") \
        .withColumn("grant_kind", kind).where((F.col("grant_kind") != "TAG_MANAGEMENT") | (field_named("ENV") == env))
    rows = rows.select(
        "file_name", "line_no", _file_order().alias("seq"), F.lit("GRANT").alias("op"), "grant_kind",
        F.lit(env).alias("env"), field_named("ROLE_NAME").alias("role_name"),
        field_named("DB_NAME").alias("db"), field_named("TABLE_NAME").alias("table_name"),
        field_named("FILTER_NAME").alias("filter_name"), field_named("RESOURCE_ARN").alias("location"),
        field_named("LF_TAG_KEY").alias("tag_key"), J.string_array(field_named("LF_TAG_VALUES")).alias("tag_values"),
        J.string_array(field_named("PERMS")).alias("permissions"),
        J.string_array(field_named("PERMS_WITH_GRANT")).alias("permissions_with_grant"))
    malformed = (F.col("permissions").isNull() | F.col("permissions_with_grant").isNull()
                 | ((F.col("grant_kind") == "TAG_MANAGEMENT") & F.col("tag_values").isNull()))
    rows = P.with_principals(rows, principals).withColumn(
        "reason", F.when(malformed, "malformed_json").when(F.col("principal_id").isNull(), "unknown_role"))
    term = F.array(F.struct(F.col("tag_key").alias("key"), F.col("tag_values").alias("values")))
    resource = (F.when(F.col("grant_kind") == "FILTER", F.concat_ws(".", *P.FILTER_KEY))
                .when(F.col("grant_kind") == "LOCATION", P.location_resource(F.col("location"), F.col("env")))
                .otherwise(P.tag_resource(term)))
    grants = rows.where("reason is null").withColumn("resource", resource).withColumn("target", grant_target())
    return grants, rows.where("reason is not null").select(*REJECT_COLUMNS)
