"""Deploying declared tables: validate configs, plan against the live catalog, apply the plan.

The live catalog is a ``table_meta`` table, exported from the metastore or read from Spark's
catalog with ``catalog_snapshot``. Applying a plan issues the statements for each object that
changed; unchanged and live-only objects are not touched, and no data file is deleted.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby, islice

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import config as C
from lakeward.operators import drift as D
from lakeward.plans.catalog import (LOCATION_OPTION, SERDE_OPTION, TableSpec, catalog_snapshot, create_database,
                                    publish_table, publish_view)
from lakeward.plans.text_tables import publish_text_table
from lakeward.session import read_table, run_dir, stored

CATALOG_CALLS = 8  # tables that are created at the same time
TABLES_AT_ONCE = 1000  # definitions that the driver holds

# How Spark reads the text of a declared SerDe class: the format, and its names for the SerDe's properties.
SERDE_READERS = {
    "jsonserde": ("json", {}),
    "opencsvserde": ("csv", {"separatorChar": "sep", "quoteChar": "quote", "escapeChar": "escape"}),
}


def invalid_databases(docs: DataFrame, env: str) -> DataFrame:
    """Databases named by configuration documents that fail validation, under both their
    environment name (``name_<env>``) and their base name."""
    bad = C.validate_documents(docs).select("doc_id").distinct()
    v = C.J.parse(F.col("body"))
    named = (docs.join(bad, "doc_id", "left_semi")
             .select(F.explode(F.array(C.database_name(v, env), C.J.string_at(v, "database", "name"))).alias("db")))
    return named.where(F.col("db").isNotNull()).distinct()


def table_spec(row) -> TableSpec:
    """A declared table (one ``table_meta`` row) as a table that Spark can create.

    Declared markers and SerDe class are kept as options, so that a later snapshot reports them.
    """
    stored_as = (row["stored_as"] or "").upper()
    by_class = {classes[0]: name for name, classes in D.FORMAT_CLASSES.items()}
    kind = stored_as or by_class.get(row["input_format"], "TEXTFILE")
    if kind not in ("TEXTFILE", "PARQUET", "ORC"):
        raise ValueError(f"Spark cannot create a table stored as {kind}")
    options = dict(row["serde_params"] or {}) if row["row_format_kind"] else {}
    fmt = "text" if kind == "TEXTFILE" else kind.lower()
    if row["serde"]:
        options[SERDE_OPTION] = row["serde"]
        if fmt == "text":
            fmt, names = SERDE_READERS.get(row["serde"].rsplit(".", 1)[-1].lower(), (fmt, {}))
            options |= {names[k]: v for k, v in options.items() if k in names}
            if fmt == "csv" and (row["properties"] or {}).get("skip.header.line.count") == "1":
                options["header"] = "true"
    return TableSpec(
        db=row["db"], table=row["table_name"], location=row["location"], fmt=fmt,
        columns=[tuple(c) for c in row["columns"]], partition_keys=[tuple(c) for c in row["partition_keys"] or []],
        bucket_columns=list(row["bucket_columns"] or []), num_buckets=row["num_buckets"], comment=row["comment"],
        options=options, properties={k: v for k, v in (row["properties"] or {}).items()
                                     if k not in ("EXTERNAL", "transient_lastDdlTime")})


def publish(spark: SparkSession, spec: TableSpec, lake: str | None = None) -> None:
    """Publish ``spec`` in the form that its format needs; with ``lake``, over a folder below it that stands
    for the declared location."""
    if lake:
        spec.options[LOCATION_OPTION] = spec.location
        spec.location = re.sub("^[A-Za-z0-9]+:/", lambda _: lake, spec.location)
    (publish_text_table if spec.fmt == "text" else publish_table)(spark, spec)


def apply_to_spark(spark: SparkSession, plan: DataFrame, declared: DataFrame, lake: str | None = None) -> DataFrame:
    """Create, re-create or replace every planned object in Spark's catalog.

    Returns (db, table_name, action, error) per attempted object: a failure is reported whole, for
    its object, and does not stop the others. Tables come before the views that may read them, several
    at a time; views follow in the order of their names. Definitions reach the driver one partition at a time.
    """
    todo = (declared.dropDuplicates(["db", "table_name"])
            .join(plan.where(F.col("action").isin("create", "recreate", "replace_view")), ["db", "table_name"])
            .orderBy(F.col("table_type") == D.VIEW, "db", "table_name"))

    def apply(row) -> tuple:
        error = None
        try:
            if row["table_type"] == D.VIEW:
                publish_view(spark, f"{row['db']}.{row['table_name']}", row["view_text"])
            else:
                publish(spark, table_spec(row), lake)
        except (PySparkException, Py4JError, ValueError) as failure:
            error = str(failure)
        return row["db"], row["table_name"], row["action"], error

    results = []
    with ThreadPoolExecutor(CATALOG_CALLS) as pool:
        for is_view, rows in groupby(todo.toLocalIterator(), lambda row: row["table_type"] == D.VIEW):
            while some := list(islice(rows, TABLES_AT_ONCE)):
                results += map(apply, some) if is_view else pool.map(apply, some)
    return spark.createDataFrame(results, "db string, table_name string, action string, error string")


def deploy(docs: DataFrame, declared: DataFrame, live: DataFrame, env: str, out: str,
           lake: str | None = None) -> DataFrame:
    """Validate, plan and apply; returns the plan.

    Under ``out`` it leaves the configuration errors (``violations``), whose databases are skipped,
    and the outcome of each change (``applied``). With ``lake``, folders below it stand for the declared
    locations, for a session that cannot reach those.
    """
    spark = docs.sparkSession
    C.validate_documents(docs).write.parquet(f"{out}/violations")
    plan = stored(D.plan_changes(declared, live), "deploy-plan")
    valid = plan.join(invalid_databases(docs, env), "db", "left_anti")
    for row in valid.where("action = 'create'").select("db").distinct().toLocalIterator():
        create_database(spark, row["db"])
    apply_to_spark(spark, valid, declared, lake).write.parquet(f"{out}/applied")
    return plan


# --- jobs ----------------------------------------------------------------------------------

ENV = "dev"


def _docs(spark, d):
    return read_table(spark, d, "config_docs")


def resolve_table_specs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.resolve_table_specs(_docs(spark, tables_dir), read_table(spark, tables_dir, "zones"), ENV)


def resolve_databases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.resolve_databases(_docs(spark, tables_dir), read_table(spark, tables_dir, "zones"), ENV)


def validate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_documents(_docs(spark, tables_dir))


def validate_configs_job(spark: SparkSession, tables_dir: str, schemas: dict[str, dict] | None = None) -> DataFrame:
    """Every violation by documents of all kinds that ``schemas`` has a JSON schema for."""
    schemas = schemas or {"tables": C.config_schema(), "permissions": C.PERMISSION_SCHEMA}
    docs = _docs(spark, tables_dir)
    return reduce(DataFrame.unionByName, [C.validate_documents(docs, schema, kind) for kind, schema in schemas.items()])


def reconcile_table_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.reconcile_table_lists(_docs(spark, tables_dir))


def _specs(spark, d):
    return read_table(spark, d, "table_specs"), read_table(spark, d, "catalog_tables")


def _facet_job(facet: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        declared, live = _specs(spark, tables_dir)
        return D.drift_facet(declared, live, facet)
    job.__name__ = f"drift_{facet}_job"
    job.__doc__ = f"Declared external tables whose live {facet.replace('_', ' ')} differs."
    return job


drift_columns_job = _facet_job("columns")
drift_comment_job = _facet_job("comment")
drift_partitioning_job = _facet_job("partitioning")
drift_clustering_job = _facet_job("clustering")
drift_serde_job = _facet_job("serde")
drift_delimiters_job = _facet_job("delimiters")
drift_file_format_job = _facet_job("file_format")
drift_location_job = _facet_job("location")
drift_properties_job = _facet_job("properties")


def plan_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.plan_changes(*_specs(spark, tables_dir))


def drift_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.drift_summary(D.plan_changes(*_specs(spark, tables_dir)))


def deploy_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deploy the declared tables to Spark's catalog, with their storage below this run's folder."""
    declared, live = _specs(spark, tables_dir)
    out = run_dir(spark, "deploy_tables")
    return deploy(_docs(spark, tables_dir), declared, live, ENV, out, lake=f"{out}/lake")


def catalog_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All objects of Spark's own catalog, and the exported ones that it does not hold."""
    return catalog_snapshot(spark, exported=read_table(spark, tables_dir, "catalog_tables"))
